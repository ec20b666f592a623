-- Changes of every series over 1, 3 and 12 rows, with values carried forward over nulls.
-- uses: month_end_values
SELECT indicator_id, region_id, date, value, filled,
    filled / nullif(lag(filled, 1) OVER series, 0) - 1 AS mom,
    filled / nullif(lag(filled, 3) OVER series, 0) - 1 AS qoq,
    filled / nullif(lag(filled, 12) OVER series, 0) - 1 AS yoy
FROM (SELECT *, last(value IGNORE NULLS) OVER (PARTITION BY indicator_id, region_id ORDER BY date) AS filled
    FROM month_end_values)
WINDOW series AS (PARTITION BY indicator_id, region_id ORDER BY date)
