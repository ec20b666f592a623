-- Rows and wealth per date and indicator.
-- uses: fact_table
SELECT date, indicator_id, count(*) AS row_count, sum(avm_tot) AS avm_tot FROM fact_table GROUP BY ALL
