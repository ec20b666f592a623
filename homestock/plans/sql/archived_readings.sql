-- uses: ingest_observation_files
SELECT indicator_id, date - CAST(day(date) - 1 AS INTEGER) AS month, region_id, date,
       CASE WHEN isfinite(value) THEN value END AS value, loaded_at
FROM (
    SELECT indicator_id, region_id, date, value, loaded_at FROM observations
    UNION ALL
    SELECT indicator_id, region_id, date, value, landed_at
    FROM ingest_observation_files JOIN feed_files USING (file_id)
    WHERE status = 'ok'
)
