-- The entries of the price-index responses. A file is accepted only if every entry is readable.
WITH entries AS (
    SELECT file_id, position::INT AS position,
        nullif(regexp_extract(file_path, '(?:^|/)series=([^/]*)/', 1), '') AS series_id,
        if(regexp_full_match(item ->> 'date', '\d{4}-\d\d-\d\d'), TRY_CAST(item ->> 'date' AS DATE), NULL) AS date,
        if(regexp_full_match(item ->> 'value', '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'),
            TRY_CAST(item ->> 'value' AS DOUBLE), NULL) AS value
    FROM (
        SELECT file_id, file_path, unnest(items) AS item, generate_subscripts(items, 1) AS position
        FROM (SELECT *, json_extract(if(json_valid(body), body, NULL), '$.observations[*]') AS items FROM feed_files
            WHERE feed = 'price_index')
    )
)
SELECT *, bool_and(date IS NOT NULL AND value IS NOT NULL) OVER (PARTITION BY file_id) AS accepted FROM entries
