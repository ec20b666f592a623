-- Per state, the own-use homes of the last listed survey by whether the estimate reaches their ZIP.
-- uses: own_use_units, zip_geography, monthly_observations
WITH zips AS (
    SELECT coalesce(g.state, (SELECT min(c.state) FROM zip_crosswalk c WHERE c.zip = u.zip_code),
            (SELECT min(r.state) FROM ruca r WHERE r.zip_code = u.zip_code)) AS state,
        greatest(units_sf, 0) + greatest(units_mf, 0) AS zip_homes,
        CASE WHEN g.zip_code IS NULL THEN 'not_in_crosswalk'
             WHEN g.region_id IS NULL THEN 'not_in_catalogue'
             WHEN g.region_id IN (SELECT region_id FROM monthly_observations) THEN 'covered'
             ELSE 'no_readings' END AS coverage
    FROM own_use_units u LEFT JOIN zip_geography g ON g.zip_code = u.zip_code
    WHERE survey_year = 2021 AND u.zip_code IS NOT NULL AND zip_homes > 0
)
SELECT state, coverage, count(*) AS zip_count, sum(zip_homes) AS homes,
    homes / sum(homes) OVER (PARTITION BY state) AS home_share
FROM zips GROUP BY state, coverage
