-- Each ZIP with its state and the names of its main metro area and county.
-- uses: dominant_crosswalk
SELECT m.zip AS zip_code, m.state, m.geoid AS cbsa_code,
    (SELECT min(d.cbsa_title) FROM cbsa_delineation d
        WHERE d.cbsa_code = m.geoid AND central_outlying = 'Central') AS cbsa_title,
    c.geoid AS county_code,
    (SELECT min(f.county) FROM county_fips f WHERE state_fp || county_fp = c.geoid) AS county
FROM dominant_crosswalk m
LEFT JOIN dominant_crosswalk c ON c.zip = m.zip AND c.crosswalk_type = 2
WHERE m.crosswalk_type = 3
