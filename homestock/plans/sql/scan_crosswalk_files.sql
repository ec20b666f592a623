-- The crosswalk responses as typed ZIP-to-area rows.
SELECT file_id, position::INT AS position,
    TRY_CAST(regexp_extract(file_path, '(?:^|/)type=([^/]*)/', 1) AS INT) AS crosswalk_type,
    item ->> 'zip' AS zip, item ->> 'geoid' AS geoid, item ->> 'state' AS state,
    TRY_CAST(item ->> 'tot_ratio' AS DOUBLE) AS tot_ratio
FROM (
    SELECT file_id, file_path, unnest(items) AS item, generate_subscripts(items, 1) AS position
    FROM (SELECT *, json_extract(if(json_valid(body), body, NULL), '$.data.results[*]') AS items FROM feed_files
        WHERE feed = 'crosswalk')
)
