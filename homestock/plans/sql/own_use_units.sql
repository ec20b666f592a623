-- Single- and multi-family homes kept for own use, per place and year.
-- uses: acs_counts
SELECT geo_name, survey_year, geo_level, geo_code,
    if(geo_level = 'zip', string_split(geo_name, ' ')[2], NULL) AS zip_code,
    vintage,
    (coalesce(own_sf, 0) + coalesce(own_mf, 0)) / occupied AS owner_share,
    (coalesce(own_sf, 0) + coalesce(rent_sf, 0)) / occupied AS sf_share,
    vacant_sale + vacant_other * owner_share AS vacant_own,
    own_sf + vacant_own * sf_share AS units_sf,
    own_mf + vacant_own * (1 - sf_share) AS units_mf
FROM (
    SELECT *, nullif(coalesce(own_sf, 0) + coalesce(own_mf, 0) + coalesce(rent_sf, 0) + coalesce(rent_mf, 0),
        0) AS occupied
    FROM acs_counts
)
