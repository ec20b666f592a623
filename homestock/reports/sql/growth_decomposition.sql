-- How much of each state's yearly change is due to home prices, to inflation and to the number of homes.
-- uses: fact_table
WITH r AS (
    SELECT date, indicator_id, state, zip_code, value AS v, chained_dollar_index AS p, coalesce(units_sf, units_mf) AS u
    FROM fact_table WHERE date = last_day(date) AND u IS NOT NULL AND p != 0
)
SELECT b.date, b.indicator_id, b.state, count(*) AS pairs, sum((b.v - a.v) * a.u / a.p) AS price_effect,
    sum(b.v * a.u * (1 / b.p - 1 / a.p)) AS inflation_effect, sum((b.u - a.u) * b.v / b.p) AS units_effect,
    price_effect + inflation_effect + units_effect AS total_change
FROM r b JOIN r a ON a.zip_code = b.zip_code AND a.indicator_id = b.indicator_id
    AND a.date = last_day(b.date - INTERVAL 12 MONTH)
GROUP BY b.date, b.indicator_id, b.state
