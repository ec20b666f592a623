-- The mean observed value per state, with each ZIP weighted by its homes.
-- uses: attach_nearest_units
SELECT date, indicator_id, state, count(*) AS row_count, count(w * value) AS complete_count,
    sum(w * value) / nullif(sum(w) FILTER (value IS NOT NULL), 0) AS known_mean,
    if(row_count = complete_count, known_mean, NULL) AS strict_mean
FROM (SELECT *, if(indicator_id = 'ZSFH', units_sf, units_mf) AS w FROM attach_nearest_units)
GROUP BY date, indicator_id, state
