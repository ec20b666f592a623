-- Each region's house value in years of rent, and that ratio against its mean over the three years before.
-- uses: month_end_values
WITH ratios AS (
    SELECT region_id, month, h.value AS house_value, r.value AS rent, house_value / (12 * rent) AS ratio
    FROM month_end_values h JOIN month_end_values r USING (region_id, month)
    WHERE h.indicator_id = 'ZSFH' AND r.indicator_id = 'RENT' AND h.value > 0 AND r.value > 0
)
SELECT *, if(count(*) OVER recent >= 12, avg(ratio) OVER recent, NULL) AS norm, ratio / norm AS stretch
FROM ratios WINDOW recent AS (PARTITION BY region_id ORDER BY month
    RANGE BETWEEN INTERVAL 36 MONTH PRECEDING AND INTERVAL 1 MONTH PRECEDING)
