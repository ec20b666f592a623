-- How strongly each ZIP region's monthly price changes follow the national market.
-- uses: month_end_values
WITH v AS (
    FROM month_end_values JOIN regions USING (region_id)
    WHERE indicator_id IN ('ZSFH', 'ZCON') AND value > 0 AND region_type = 'zip'
), changes AS (
    SELECT v.indicator_id, v.region_id, ln(v.value / p.value) AS y,
        avg(y) OVER (PARTITION BY v.indicator_id, v.month) AS x
    FROM v JOIN v p ON p.indicator_id = v.indicator_id AND p.region_id = v.region_id
        AND p.month = v.month - INTERVAL 1 MONTH
    WHERE abs(y) <= 0.5
)
SELECT indicator_id, region_id, count(*) AS months,
    if(min(x) < max(x), avg(y) - avg(x) * covar_pop(y, x) / var_pop(x), NULL) AS alpha,
    if(min(x) < max(x), covar_pop(y, x) / var_pop(x), NULL) AS beta,
    if(min(x) < max(x) AND min(y) < max(y), pow(corr(y, x), 2), NULL) AS r_squared
FROM changes GROUP BY indicator_id, region_id HAVING count(*) >= 24
