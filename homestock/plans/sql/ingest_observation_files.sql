-- The status of every line of the delivered observation files, and the reading on each valid one.
WITH files AS (
    SELECT file_id, regexp_split_to_array(body, '\r?\n') AS lines, string_split(lines[1], ',') AS header,
        coalesce(list_sort(header) = ['date', 'indicator_id', 'region_id', 'value'], false) AS readable
    FROM feed_files WHERE feed = 'observations'
), texts AS (
    SELECT file_id, line_no, line = first_line AS is_header, string_split(line, ',') AS fields,
        fields[list_position(header, 'indicator_id')] AS i, fields[list_position(header, 'region_id')] AS r,
        fields[list_position(header, 'date')] AS d, fields[list_position(header, 'value')] AS v
    FROM (SELECT file_id, header, lines[1] AS first_line, unnest(lines) AS line,
        generate_subscripts(lines, 1) AS line_no FROM files WHERE readable)
    WHERE line_no > 1 AND line != ''
)
SELECT file_id, line_no::BIGINT AS line_no,
    CASE WHEN is_header THEN 'header'
         WHEN len(fields) != 4 THEN 'bad_shape'
         WHEN i = '' OR r = '' THEN 'no_key'
         WHEN NOT regexp_full_match(d, '\d{4}-\d\d-\d\d') OR d < '0001' OR TRY_CAST(d AS DATE) IS NULL THEN 'bad_date'
         WHEN v IN ('', 'NaN') THEN 'ok'
         WHEN regexp_full_match(v, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
             AND isfinite(TRY_CAST(v AS DOUBLE)) THEN 'ok'
         ELSE 'bad_value' END AS status,
    if(status = 'ok', i, NULL) AS indicator_id, if(status = 'ok', r, NULL) AS region_id,
    if(status = 'ok', TRY_CAST(d AS DATE), NULL) AS date,
    if(status = 'ok' AND v != 'NaN', TRY_CAST(v AS DOUBLE), NULL) AS value
FROM texts
UNION ALL BY NAME
SELECT file_id, 1 AS line_no, 'bad_file' AS status FROM files WHERE NOT readable
