-- The date x indicator x ZIP grid, with gaps filled from the county mean or else the state mean.
-- uses: attach_nearest_units, county_state_means, panel_grid
WITH latest AS (FROM attach_nearest_units QUALIFY row_number() OVER (PARTITION BY zip_code ORDER BY date DESC) = 1)
SELECT date, indicator_id, zip_code, region_id, value, 'observed' AS source,
    metro, metro_state, region_type, size_rank, state, county, city, ruca1, units_sf, units_mf
FROM attach_nearest_units WHERE value IS NOT NULL
UNION ALL BY NAME
SELECT g.date, g.indicator_id, coalesce(c.mean_value, s.mean_value) AS value, coalesce(c.level, s.level) AS source,
    z.* EXCLUDE (date, indicator_id, value, vintage)
FROM panel_grid g
JOIN latest z ON z.zip_code = g.zip_code
JOIN county_state_means s ON s.date = g.date AND s.indicator_id = g.indicator_id AND s.state = z.state
    AND s.level = 'state'
LEFT JOIN county_state_means c ON c.date = g.date AND c.indicator_id = g.indicator_id AND c.state = z.state
    AND c.county = z.county
WHERE g.value IS NULL
