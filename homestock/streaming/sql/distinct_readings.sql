-- The distinct readings among the delivery's valid lines.
-- uses: ingest_observation_files
SELECT DISTINCT indicator_id, region_id, date, value FROM ingest_observation_files WHERE status = 'ok'
