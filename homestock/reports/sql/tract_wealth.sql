-- Each ZIP's wealth spread over its census tracts by home addresses, keeping the national total.
-- uses: fact_table
WITH shares AS (
    SELECT zip AS zip_code, geoid AS tract, res_ratio / sum(res_ratio) OVER (PARTITION BY zip) AS part
    FROM (SELECT DISTINCT * FROM zip_crosswalk WHERE crosswalk_type = 1 AND isfinite(res_ratio) AND res_ratio > 0)
)
SELECT date, tract, count(DISTINCT zip_code) AS zip_count, sum(avm_sf * coalesce(part, 1)) AS avm_sf,
    sum(avm_mf * coalesce(part, 1)) AS avm_mf, sum(avm_tot * coalesce(part, 1)) AS avm_tot
FROM fact_table LEFT JOIN shares USING (zip_code) GROUP BY date, tract
