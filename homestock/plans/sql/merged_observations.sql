-- The value in force per series and date after the delivery, and the action that led to it.
-- uses: daily_winners, ingest_observation_files
WITH delivered AS (
    FROM ingest_observation_files JOIN (SELECT file_id, landed_at FROM feed_files) USING (file_id) WHERE status = 'ok'
    QUALIFY row_number() OVER (PARTITION BY indicator_id, region_id, date
        ORDER BY landed_at DESC, file_id DESC, line_no DESC) = 1
), judged AS (
    SELECT indicator_id, region_id, date, t.value AS old_value, s.value AS new_value, loaded_at, landed_at,
        CASE WHEN loaded_at IS NULL THEN 'inserted'
             WHEN landed_at >= loaded_at AND s.value IS DISTINCT FROM t.value THEN 'updated' ELSE 'kept' END AS action
    FROM daily_winners t FULL JOIN delivered s USING (indicator_id, region_id, date)
)
SELECT indicator_id, region_id, date, if(action = 'kept', old_value, new_value) AS value,
    if(action = 'kept', loaded_at, landed_at) AS loaded_at, action
FROM judged
