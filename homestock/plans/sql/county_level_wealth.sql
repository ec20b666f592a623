-- Wealth per county from its published price series.
-- uses: county_regions, own_use_units, deflate_values
SELECT region_id, indicator_id, date, r.county || ', ' || r.state AS geo_name, value, value_inf_adj, units_sf, units_mf,
    coalesce(value_inf_adj * if(indicator_id = 'ZSFH', units_sf, units_mf), 0) AS wealth
FROM deflate_values JOIN county_regions r USING (region_id)
LEFT JOIN own_use_units u ON u.geo_name = r.county || ', ' || r.state AND geo_level = 'county' AND survey_year = 2021
