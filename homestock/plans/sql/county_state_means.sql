-- The county and state means that fill gaps, with the number of ZIPs behind each.
-- uses: attach_nearest_units
SELECT 'county' AS level, date, indicator_id, state, county, count(*) AS zip_count, avg(value) AS mean_value
FROM attach_nearest_units WHERE value IS NOT NULL AND state IS NOT NULL AND county IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'state', date, indicator_id, state, NULL, count(*), avg(value)
FROM attach_nearest_units WHERE value IS NOT NULL AND state IS NOT NULL GROUP BY ALL
