-- The ten-column ZIP dimension, unmatched entries of every input included.
-- uses: parse_region_labels, zip_area_names, top_metro_keys
WITH labelled AS (
    SELECT region_id, city, if(region_id = min(region_id) OVER (PARTITION BY zip_code), zip_code, NULL) AS owned_zip
    FROM parse_region_labels WHERE region_type = 'zip'
), paired AS (
    SELECT *, 'zip' AS region_type, regexp_extract(cbsa_title, '^[^-,]*') AS town
    FROM labelled FULL JOIN zip_area_names ON owned_zip = zip_code
)
SELECT region_id, metro, metro_state, region_type, size_rank, p.zip_code, p.state, county, city, ruca1
FROM paired p
FULL JOIN top_metro_keys m ON m.match_name = p.town AND m.state = p.state
LEFT JOIN ruca r ON r.zip_code = p.zip_code
