-- The winning reading of each series and date.
-- uses: usable_readings
FROM usable_readings
QUALIFY row_number() OVER (PARTITION BY indicator_id, region_id, date
    ORDER BY loaded_at DESC, value DESC NULLS LAST) = 1
