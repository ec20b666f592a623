-- The usable readings together with the delivery's valid lines.
-- uses: ingest_observation_files
SELECT * REPLACE (if(isfinite(value), value, NULL) AS value)
FROM observations WHERE region_id IS NOT NULL AND date IS NOT NULL
UNION ALL BY NAME
SELECT indicator_id, region_id, date, value, landed_at AS loaded_at
FROM ingest_observation_files JOIN feed_files USING (file_id) WHERE status = 'ok'
