-- Rows, ZIPs and wealth per year, which every output of the refresh must show.
-- uses: fact_table
SELECT unnest(['fact', 'lake', 'warehouse', 'partitioned', 'staging', 'core']) AS output, *
FROM (
    SELECT year(date)::INT AS year, count(*) AS row_count, count(DISTINCT zip_code) AS zip_count,
        sum(avm_tot) AS avm_tot
    FROM fact_table GROUP BY ALL
)
