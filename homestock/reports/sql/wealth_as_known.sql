-- State wealth before 2023 from the readings that had arrived by then, and from all of them.
-- uses: fact_table, fact_before_2023
SELECT date, state, count(past) AS rows_then, count(present) AS rows_now,
    sum(past) AS wealth_then, sum(present) AS wealth_now, wealth_now / nullif(wealth_then, 0) AS ratio
FROM (
    SELECT date, state, avm_tot AS past FROM fact_before_2023
    UNION ALL BY NAME
    SELECT date, state, avm_tot AS present FROM fact_table
)
WHERE date < '2023-01-01'
GROUP BY date, state
