-- The household survey responses as one number per place and variable.
WITH places AS (
    SELECT file_id, file_path, document[1] AS header, unnest(document) AS cells,
        generate_subscripts(document, 1) - 1 AS row_no
    FROM (SELECT *, TRY_CAST(if(json_valid(body), body, NULL)::JSON AS VARCHAR[][]) AS document FROM feed_files
        WHERE feed = 'acs')
), named AS (
    SELECT *, cells[list_position(header, variable)] AS cell
    FROM (SELECT *, unnest(list_distinct(header)) AS variable FROM places WHERE row_no > 0)
    WHERE regexp_full_match(variable, 'B25004_00[1-8]E|B25032_0(0[1-9]|1[0-9]|2[0-3])E')
)
SELECT file_id, row_no::INT AS row_no, variable, cells[list_position(header, 'NAME')] AS geo_name,
    nullif(regexp_extract(file_path, '(?:^|/)level=([^/]*)/', 1), '') AS geo_level,
    TRY_CAST(regexp_extract(file_path, '(?:^|/)year=([^/]*)/', 1) AS INT) AS survey_year,
    if(regexp_full_match(cell, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'), TRY_CAST(cell AS DOUBLE), NULL) AS estimate
FROM named
