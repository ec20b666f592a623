-- County averages built from ZIPs, weighted by homes, beside the feed's own county series.
-- uses: county_regions, month_end_values, impute_panel
WITH built AS (
    SELECT date, indicator_id, state, county, count(*) AS zip_count, sum(w * value) / sum(w) AS zip_mean
    FROM (SELECT *, if(indicator_id = 'ZSFH', units_sf, units_mf) AS w FROM impute_panel) WHERE w > 0 GROUP BY ALL
)
SELECT region_id, indicator_id, date, state, county, zip_count, zip_mean, value AS published, zip_mean / value AS ratio
FROM month_end_values JOIN county_regions USING (region_id) JOIN built USING (date, indicator_id, state, county)
WHERE value > 0
