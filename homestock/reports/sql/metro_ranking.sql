-- The league table of the top metros at each year end.
-- uses: fact_table
WITH ranked AS (
    SELECT year(date)::INT AS year, metro, sum(avm_tot) AS wealth,
        sum(coalesce(units_sf, 0) + coalesce(units_mf, 0)) AS units,
        wealth / nullif(units, 0) AS wealth_per_unit,
        row_number() OVER (PARTITION BY year ORDER BY wealth DESC, metro)::INT AS position
    FROM fact_table WHERE strftime(date, '%m-%d') = '12-31' AND metro IS NOT NULL GROUP BY year, metro
)
SELECT r.*, p.position - r.position AS places_gained FROM ranked r
LEFT JOIN ranked p ON p.metro = r.metro AND p.year = r.year - 1
