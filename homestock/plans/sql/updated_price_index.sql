-- The price index after the delivery's accepted files, with each entry's `previous_value` as now stored.
-- uses: scan_price_index_files
WITH delivered AS (
    SELECT series_id, date::VARCHAR AS date, value
    FROM scan_price_index_files JOIN feed_files USING (file_id)
    WHERE accepted AND series_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY series_id, date ORDER BY landed_at DESC, file_id DESC, position DESC) = 1
)
SELECT series_id, date, coalesce(d.value, TRY_CAST(p.value AS DOUBLE)) AS value,
    TRY_CAST(p.value AS DOUBLE) AS previous_value
FROM price_index p FULL JOIN delivered d USING (series_id, date)
