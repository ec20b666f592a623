-- ZIP unit counts split among counties by home addresses, beside the counties' own survey counts.
-- uses: own_use_units
WITH places AS (
    SELECT *, units_sf + units_mf AS units FROM own_use_units WHERE units IS NOT NULL
), from_zips AS (
    SELECT geoid AS county_code, survey_year, count(DISTINCT zip) AS zips, sum(units * res_ratio) AS apportioned
    FROM places JOIN (SELECT DISTINCT * FROM zip_crosswalk) ON zip = zip_code
    WHERE crosswalk_type = 2 AND isfinite(res_ratio) AND res_ratio > 0 GROUP BY ALL
), from_counties AS (
    SELECT geo_code AS county_code, survey_year, sum(units) AS surveyed FROM places WHERE geo_level = 'county'
    GROUP BY ALL
)
SELECT county_code, survey_year, coalesce(zips, 0) AS zip_count, apportioned, surveyed,
    apportioned / nullif(surveyed, 0) AS ratio
FROM from_zips FULL JOIN from_counties USING (county_code, survey_year)
