-- Each ZIP's wealth per date, and its wealth 1, 3 and 12 dates earlier.
-- uses: fact_table
SELECT *, lag(now, 1) OVER dates AS back_1, lag(now, 3) OVER dates AS back_3, lag(now, 12) OVER dates AS back_12
FROM (SELECT zip_code, date, state, {sf: sum(avm_sf), mf: sum(avm_mf), tot: sum(avm_tot)} AS now FROM fact_table
    GROUP BY ALL)
WINDOW dates AS (PARTITION BY zip_code ORDER BY date)
