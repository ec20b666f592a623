-- The series that lag their indicator by more than 62 days.
-- uses: usable_readings
SELECT indicator_id, region_id, max(date) AS last_date, max(loaded_at) AS last_loaded_at,
    max(last_date) OVER (PARTITION BY indicator_id) AS indicator_date, (indicator_date - last_date)::INT AS days_behind
FROM usable_readings WHERE value IS NOT NULL AND date <= loaded_at::DATE GROUP BY indicator_id, region_id
QUALIFY days_behind > 62
