-- A state price index from matched ZIPs, which neither filled values nor changes in coverage can move.
-- uses: attach_nearest_units
WITH r AS (
    SELECT *, date_trunc('month', date)::DATE AS month, if(indicator_id = 'ZSFH', units_sf, units_mf) AS w
    FROM attach_nearest_units WHERE state IS NOT NULL AND value > 0 AND w > 0
), links AS (
    SELECT r.indicator_id, r.state, r.month, count(p.value) AS matched,
        coalesce(sum(r.value * p.w) / sum(p.value * p.w), 1) AS link
    FROM r LEFT JOIN r p ON p.zip_code = r.zip_code AND p.indicator_id = r.indicator_id
        AND p.month = r.month - INTERVAL 1 MONTH
    GROUP BY ALL
)
SELECT *, 100 * product(link) OVER (PARTITION BY indicator_id, state ORDER BY month) AS chained_index FROM links
