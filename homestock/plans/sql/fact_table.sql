-- The real value of owner-used homes per date, property type and ZIP code.
-- uses: state_divisions, nearest_index, impute_panel
WITH masked AS (
    SELECT * REPLACE (if(indicator_id = 'ZCON', NULL, units_sf) AS units_sf,
        if(indicator_id = 'ZSFH', NULL, units_mf) AS units_mf)
    FROM impute_panel
)
SELECT row_number() OVER series - 1 AS index, p.* EXCLUDE (source),
    value / nullif(lag(value, 12) OVER series, 0) - 1 AS yoy,
    value / nullif(lag(value, 3) OVER series, 0) - 1 AS qoq,
    value / nullif(lag(value, 1) OVER series, 0) - 1 AS mom,
    division AS region, chained_dollar_index, value / nullif(chained_dollar_index, 0) AS value_inf_adj,
    coalesce(if(indicator_id = 'ZSFH', value_inf_adj * units_sf, 0), 0) AS avm_sf,
    coalesce(if(indicator_id = 'ZCON', value_inf_adj * units_mf, 0), 0) AS avm_mf,
    avm_sf + avm_mf AS avm_tot
FROM masked p JOIN nearest_index USING (date) LEFT JOIN state_divisions USING (state)
WINDOW series AS (PARTITION BY region_id, indicator_id ORDER BY date)
