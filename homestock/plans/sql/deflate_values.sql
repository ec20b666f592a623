-- The monthly house and condo values of all regions in real dollars.
-- uses: month_end_values, nearest_index
SELECT indicator_id, region_id, date, value, chained_dollar_index,
    value / nullif(chained_dollar_index, 0) AS value_inf_adj
FROM month_end_values JOIN nearest_index USING (date)
WHERE indicator_id IN ('ZSFH', 'ZCON')
