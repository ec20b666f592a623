-- Monthly home values that look like unit slips or placeholders, and would distort means and totals.
-- uses: month_end_values
WITH v AS (FROM month_end_values WHERE indicator_id IN ('ZSFH', 'ZCON') AND value IS NOT NULL)
SELECT v.indicator_id, v.region_id, v.date, v.value, if(count(n.value) >= 3, median(n.value), NULL) AS typical,
    CASE WHEN v.value <= 0 THEN 'nonpositive' WHEN v.value > 3 * typical THEN 'high'
         WHEN 3 * v.value < typical THEN 'low' END AS flag
FROM v LEFT JOIN v n ON n.indicator_id = v.indicator_id AND n.region_id = v.region_id AND n.value > 0
    AND n.month != v.month
    AND n.month >= v.month - INTERVAL 3 MONTH AND n.month <= v.month + INTERVAL 3 MONTH
GROUP BY v.indicator_id, v.region_id, v.date, v.value HAVING flag IS NOT NULL
