-- Which value of each reading was in force when, and how often it was delivered.
-- uses: usable_readings
WITH marked AS (
    SELECT *, row_number() OVER arrivals = 1 OR value IS DISTINCT FROM lag(value) OVER arrivals AS opens
    FROM (SELECT indicator_id, region_id, date, loaded_at, max(value) AS value FROM usable_readings GROUP BY ALL)
    WINDOW arrivals AS (PARTITION BY indicator_id, region_id, date ORDER BY loaded_at)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY indicator_id, region_id, date ORDER BY loaded_at) AS version
    FROM marked
)
SELECT indicator_id, region_id, date, version, value, min(loaded_at) AS valid_from,
    lead(valid_from) OVER (PARTITION BY indicator_id, region_id, date ORDER BY version) AS valid_to,
    count(*) AS deliveries
FROM numbered GROUP BY indicator_id, region_id, date, version, value
