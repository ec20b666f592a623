-- Wealth per state from its published price series.
-- uses: own_use_units, deflate_values
SELECT region_id, indicator_id, date, region AS geo_name, value, value_inf_adj, units_sf, units_mf,
    coalesce(value_inf_adj * if(indicator_id = 'ZSFH', units_sf, units_mf), 0) AS wealth
FROM deflate_values JOIN regions USING (region_id)
LEFT JOIN own_use_units u ON u.geo_name = region AND geo_level = 'state' AND survey_year = 2021
WHERE region_type = 'state'
