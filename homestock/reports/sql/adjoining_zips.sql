-- The pairs of ZIPs that share a census tract, each ZIP with itself included.
SELECT DISTINCT a.zip, b.zip AS neighbour
FROM zip_crosswalk a JOIN zip_crosswalk b USING (crosswalk_type, geoid) WHERE crosswalk_type = 1
