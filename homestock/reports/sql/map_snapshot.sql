-- Each ZIP on the last date, with a map label, its wealth and that wealth's yearly growth.
-- uses: core_table
SELECT zip_code, date::DATE AS date, zip_code || ', United States' AS geo_label, state, county, city, metro, region,
    sum(agg_AVM_sf) AS avm_sf, sum(agg_AVM_mf) AS avm_mf, sum(agg_AVM_tot) AS avm_tot, max(YoY_change_AVM_tot) AS yoy
FROM core_table WHERE date = (SELECT max(date) FROM core_table) GROUP BY ALL
