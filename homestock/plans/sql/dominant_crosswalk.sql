-- The one tract, county and metro area that holds most of each ZIP's addresses.
SELECT zip, crosswalk_type, geoid, state, ratio AS tot_ratio,
    count(DISTINCT geoid) OVER (PARTITION BY zip, crosswalk_type) AS candidates
FROM (SELECT *, if(isnan(tot_ratio), NULL, tot_ratio) AS ratio FROM zip_crosswalk)
QUALIFY row_number() OVER (PARTITION BY zip, crosswalk_type ORDER BY ratio DESC NULLS LAST, geoid DESC) = 1
