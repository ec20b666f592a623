-- What each date partition of the fact table holds.
-- uses: fact_table
SELECT date, count(*) AS row_count, count(DISTINCT zip_code) AS zip_count, min(zip_code) AS first_zip,
    max(zip_code) AS last_zip,
    sum(avm_tot) AS avm_tot
FROM fact_table GROUP BY date
