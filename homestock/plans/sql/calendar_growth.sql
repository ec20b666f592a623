-- Changes of every series over 1, 3 and 12 calendar months and per year over five; gaps are never bridged.
-- uses: month_end_values
WITH v AS (FROM month_end_values WHERE value > 0)
SELECT v.indicator_id, v.region_id, v.month, v.value,
    v.value / m.value - 1 AS mom, v.value / q.value - 1 AS qoq, v.value / y.value - 1 AS yoy,
    pow(v.value / f.value, 0.2) - 1 AS annual_5y
FROM v
LEFT JOIN v m ON m.indicator_id = v.indicator_id AND m.region_id = v.region_id AND m.month = v.month - INTERVAL 1 MONTH
LEFT JOIN v q ON q.indicator_id = v.indicator_id AND q.region_id = v.region_id AND q.month = v.month - INTERVAL 3 MONTH
LEFT JOIN v y ON y.indicator_id = v.indicator_id AND y.region_id = v.region_id AND y.month = v.month - INTERVAL 12 MONTH
LEFT JOIN v f ON f.indicator_id = v.indicator_id AND f.region_id = v.region_id AND f.month = v.month - INTERVAL 60 MONTH
