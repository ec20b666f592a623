-- Each region's house and condo value per month, and their ratio.
-- uses: month_end_values
SELECT region_id, month, h.value AS house_value, c.value AS condo_value, c.value / h.value AS ratio
FROM month_end_values h JOIN month_end_values c USING (region_id, month)
WHERE h.indicator_id = 'ZSFH' AND c.indicator_id = 'ZCON' AND h.value > 0 AND c.value > 0
