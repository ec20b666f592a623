-- How far the units move if each property type has its own owner share instead of the pooled one.
-- uses: acs_counts, own_use_units
WITH places AS (
    FROM acs_counts JOIN own_use_units USING (geo_name, survey_year)
), typed AS (
    SELECT *, 'sf' AS property_type, own_sf AS own, rent_sf AS rent, sf_share AS s, units_sf AS pooled_units FROM places
    UNION ALL
    SELECT *, 'mf', own_mf, rent_mf, 1 - sf_share, units_mf FROM places
)
SELECT geo_name, survey_year, property_type, own / nullif(own + rent, 0) AS type_owner_share,
    own + s * (vacant_sale + vacant_other * type_owner_share) AS typed_units, pooled_units,
    typed_units / nullif(pooled_units, 0) AS ratio
FROM typed
