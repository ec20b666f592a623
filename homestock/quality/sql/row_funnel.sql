-- Per indicator, the rows left after each step from the raw feed to the grid, and the fate of the grid's cells.
-- uses: zip_geography, usable_readings, monthly_observations, attach_nearest_units, panel_grid, impute_panel
WITH ranged AS (
    FROM usable_readings WHERE date BETWEEN '1980-01-01' AND '2025-01-01'
), tallies AS (
    SELECT indicator_id, 'raw' AS stage FROM observations
    UNION ALL SELECT indicator_id, 'in_range' FROM ranged
    UNION ALL SELECT indicator_id, 'monthly' FROM ranged GROUP BY indicator_id, region_id, date_trunc('month', date)
    UNION ALL SELECT indicator_id, 'located' FROM monthly_observations
    UNION ALL SELECT indicator_id, 'with_units' FROM attach_nearest_units
    UNION ALL SELECT indicator_id, 'grid' FROM panel_grid
    UNION ALL SELECT indicator_id, source FROM impute_panel
    UNION ALL SELECT indicator_id, if(state IS NULL, 'no_state', 'no_donor')
    FROM panel_grid ANTI JOIN impute_panel USING (date, indicator_id, zip_code) JOIN zip_geography USING (zip_code)
)
SELECT i AS indicator_id, s AS stage,
    (SELECT count(*) FROM tallies t WHERE t.indicator_id = i AND t.stage = s) AS row_count
FROM unnest(['ZSFH', 'ZCON']) AS ids(i),
    unnest(['raw', 'in_range', 'monthly', 'located', 'with_units', 'grid', 'observed', 'county', 'state', 'no_state',
        'no_donor']) AS stages(s)
