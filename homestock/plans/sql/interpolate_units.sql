-- A smooth monthly count of own-use homes per ZIP, without the jumps where one survey replaces another.
-- uses: own_use_units
WITH anchors AS (
    FROM own_use_units WHERE zip_code IS NOT NULL AND units_sf IS NOT NULL AND units_mf IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY zip_code, vintage ORDER BY geo_name) = 1
), month_ends AS (
    SELECT zip_code, unnest(generate_series(min(vintage) + 1, max(vintage) + 1, INTERVAL 1 MONTH))::DATE - 1 AS date
    FROM anchors GROUP BY zip_code
)
SELECT d.zip_code, date, date = a.vintage AS surveyed,
    a.units_sf + (b.units_sf - a.units_sf) * (date - a.vintage) / greatest(b.vintage - a.vintage, 1) AS units_sf,
    a.units_mf + (b.units_mf - a.units_mf) * (date - a.vintage) / greatest(b.vintage - a.vintage, 1) AS units_mf
FROM month_ends d
ASOF JOIN anchors a ON a.zip_code = d.zip_code AND date >= a.vintage
ASOF JOIN anchors b ON b.zip_code = d.zip_code AND date <= b.vintage
