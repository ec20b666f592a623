-- Each home-value series' deepest fall in real terms, and when it recovered.
-- uses: deflate_values
WITH falls AS (
    SELECT indicator_id, region_id, date, value_inf_adj AS v,
        max(v) OVER (PARTITION BY indicator_id, region_id ORDER BY date) AS peak, 1 - v / peak AS fall
    FROM deflate_values WHERE v > 0
), worst AS (
    FROM falls QUALIFY row_number() OVER (PARTITION BY indicator_id, region_id ORDER BY fall DESC, date) = 1
)
SELECT indicator_id, region_id, w.fall AS max_fall, min(f.date) FILTER (w.fall > 0 AND f.v = w.peak) AS peak_date,
    if(w.fall > 0, w.date, NULL) AS trough_date,
    min(f.date) FILTER (w.fall > 0 AND f.date > w.date AND f.v >= w.peak) AS recovery_date
FROM worst w JOIN falls f USING (indicator_id, region_id) GROUP BY ALL
