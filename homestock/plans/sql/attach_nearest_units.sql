-- The monthly values of ZIPs that have homes, with the unit counts of the survey nearest in time.
-- uses: own_use_units, settings, monthly_observations
SELECT m.date, m.indicator_id, zip_code, m.* EXCLUDE (date, indicator_id, zip_code), vintage, units_sf, units_mf
FROM monthly_observations m JOIN own_use_units USING (zip_code), settings
WHERE list_contains(survey_years, survey_year)
QUALIFY row_number() OVER (PARTITION BY date, indicator_id, region_id
    ORDER BY abs(date - vintage), vintage, geo_name) = 1
    AND (units_sf > 0 OR units_mf > 0)
