-- Real wealth per month, indicator and state, from observed values only.
-- uses: nearest_index, attach_nearest_units
SELECT date_trunc('month', date)::DATE AS month, indicator_id, state, count(*) AS zip_count,
    sum(coalesce(value / nullif(chained_dollar_index, 0) * if(indicator_id = 'ZSFH', units_sf, units_mf), 0)) AS wealth
FROM attach_nearest_units JOIN nearest_index USING (date) WHERE value IS NOT NULL GROUP BY ALL
