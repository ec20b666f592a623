-- Own-use units when places without occupied homes borrow their survey's average shares.
-- uses: acs_counts, own_use_units
WITH weighted AS (
    SELECT c.*, u.owner_share, u.sf_share,
        if(occupied_total > 0 AND u.owner_share IS NOT NULL, occupied_total, NULL) AS w
    FROM acs_counts c JOIN own_use_units u USING (geo_name, survey_year)
), mended AS (
    SELECT *, coalesce(owner_share, sum(w * owner_share) OVER peers / sum(w) OVER peers) AS owned,
        coalesce(sf_share, sum(w * sf_share) OVER peers / sum(w) OVER peers) AS single
    FROM weighted WINDOW peers AS (PARTITION BY geo_level, survey_year)
)
SELECT geo_name, survey_year, geo_level, m.owner_share IS NULL AND owned IS NOT NULL AS repaired,
    owned AS owner_share, single AS sf_share,
    own_sf + (vacant_sale + vacant_other * owned) * single AS units_sf,
    own_mf + (vacant_sale + vacant_other * owned) * (1 - single) AS units_mf
FROM mended m
