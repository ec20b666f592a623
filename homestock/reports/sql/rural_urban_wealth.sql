-- Wealth by Census division and degree of rurality over time.
-- uses: fact_table
SELECT date, region,
    sum(if(ruca1 IN (1, 2, 3), avm_tot, 0)) AS metropolitan, sum(if(ruca1 IN (4, 5, 6), avm_tot, 0)) AS micropolitan,
    sum(if(ruca1 IN (7, 8, 9), avm_tot, 0)) AS small_town, sum(if(ruca1 = 10, avm_tot, 0)) AS rural,
    sum(if(ruca1 BETWEEN 1 AND 10, 0, avm_tot)) AS uncoded, sum(avm_tot) AS total,
    rural / nullif(total, 0) AS rural_share
FROM fact_table GROUP BY date, region
