-- Every date, indicator and ZIP of the sparse panel, with its observed value if it has one.
-- uses: attach_nearest_units
SELECT date, indicator_id, zip_code, value
FROM (SELECT DISTINCT date FROM attach_nearest_units)
CROSS JOIN (SELECT DISTINCT indicator_id FROM attach_nearest_units)
CROSS JOIN (SELECT DISTINCT zip_code FROM attach_nearest_units)
LEFT JOIN attach_nearest_units USING (date, indicator_id, zip_code)
