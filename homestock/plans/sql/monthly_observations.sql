-- The monthly house and condo values of ZIP regions, with their geography.
-- uses: zip_geography, usable_readings, settings
SELECT date, indicator_id, region_id, zip_code, value, metro, metro_state, region_type, size_rank, state, county, city,
    ruca1
FROM usable_readings JOIN zip_geography USING (region_id), settings
WHERE list_contains(indicator_ids, indicator_id) AND date BETWEEN first_day AND final_day
QUALIFY row_number() OVER (
    PARTITION BY indicator_id, region_id, date_trunc('month', date)
    ORDER BY date DESC, loaded_at DESC, value DESC NULLS LAST
) = 1
