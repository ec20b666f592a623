-- Each monthly house value beside the nearest weekly sale price, in regions that report sales.
-- uses: daily_winners, month_end_values
SELECT region_id, h.date, h.value, if(abs(s.date - h.date) <= 14, s.date, NULL) AS sale_date,
    if(sale_date IS NULL, NULL, s.value) AS sale_price, h.value / sale_price AS ratio
FROM month_end_values h JOIN daily_winners s USING (region_id)
WHERE h.indicator_id = 'ZSFH' AND h.value > 0 AND s.indicator_id = 'WSAL' AND s.value > 0
QUALIFY row_number() OVER (PARTITION BY region_id, h.date ORDER BY abs(s.date - h.date), s.date) = 1
