-- One row per disagreement between the region catalogue and the crosswalks; each loses or misplaces wealth.
-- uses: parse_region_labels, zip_area_names
WITH r AS (FROM parse_region_labels WHERE region_type = 'zip')
SELECT 'state_differs' AS issue, region_id, zip_code, r.state AS label_value, a.state AS crosswalk_value
FROM r JOIN zip_area_names a USING (zip_code) WHERE r.state != a.state
UNION ALL SELECT 'county_differs', region_id, zip_code, r.county, a.county FROM r JOIN zip_area_names a USING (zip_code)
WHERE r.county != a.county
UNION ALL SELECT 'no_zip', region_id, zip_code, NULL, NULL FROM r WHERE zip_code IS NULL
UNION ALL SELECT 'shared_zip', region_id, zip_code, NULL, NULL FROM r
QUALIFY count(zip_code) OVER (PARTITION BY zip_code) > 1
UNION ALL SELECT 'not_in_crosswalk', region_id, zip_code, NULL, NULL FROM r ANTI JOIN zip_area_names USING (zip_code)
WHERE zip_code IS NOT NULL
UNION ALL SELECT 'not_in_catalogue', NULL, zip_code, NULL, NULL FROM zip_area_names ANTI JOIN r USING (zip_code)
