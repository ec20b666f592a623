-- The headline report: real own-use home wealth per state and date, its national share and its growth.
-- uses: fact_table
SELECT *, wealth / nullif(sum(wealth) OVER (PARTITION BY date), 0) AS national_share,
    wealth / nullif(lag(wealth, 1) OVER dates, 0) - 1 AS mom,
    wealth / nullif(lag(wealth, 3) OVER dates, 0) - 1 AS qoq,
    wealth / nullif(lag(wealth, 12) OVER dates, 0) - 1 AS yoy
FROM (SELECT state, date, sum(avm_tot) AS wealth FROM fact_table GROUP BY ALL)
WINDOW dates AS (PARTITION BY state ORDER BY date)
