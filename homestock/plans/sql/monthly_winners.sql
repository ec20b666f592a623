-- The winning reading of each series and month.
-- uses: usable_readings
SELECT indicator_id, region_id, date_trunc('month', date)::DATE AS month, date, value, loaded_at
FROM usable_readings
QUALIFY row_number() OVER (PARTITION BY indicator_id, region_id, month
    ORDER BY date DESC, loaded_at DESC, value DESC NULLS LAST) = 1
