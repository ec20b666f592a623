-- The monthly home values more than 20% away from the previous month's.
-- uses: month_end_values
SELECT v.indicator_id, v.region_id, v.month, v.value, p.value AS previous, v.value / p.value - 1 AS change
FROM month_end_values v
JOIN month_end_values p ON p.indicator_id = v.indicator_id AND p.region_id = v.region_id
    AND p.month = v.month - INTERVAL 1 MONTH
WHERE v.indicator_id IN ('ZSFH', 'ZCON') AND p.value > 0 AND (v.value / p.value > 1.2 OR v.value / p.value < 0.8)
