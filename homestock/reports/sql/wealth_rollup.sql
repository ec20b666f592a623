-- ZIP wealth summed up to county, metro, state, Census division and nation on every date.
-- uses: fact_table
SELECT CASE WHEN grouping(county) = 0 THEN 'county' WHEN grouping(metro) = 0 THEN 'metro'
            WHEN grouping(state) = 0 THEN 'state' WHEN grouping(region) = 0 THEN 'division' ELSE 'nation' END AS level,
    date, region, state, county, metro, count(DISTINCT zip_code) AS zip_count,
    sum(avm_sf) AS avm_sf, sum(avm_mf) AS avm_mf, sum(avm_tot) AS avm_tot
FROM fact_table GROUP BY GROUPING SETS ((date, state, county), (date, metro), (date, state), (date, region), (date))
