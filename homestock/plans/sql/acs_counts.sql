-- The vacancy and tenure surveys combined into numeric counts per place and year.
-- uses: survey_cells
SELECT geo_name, survey_year, coalesce(t.geo_level, v.geo_level) AS geo_level,
    coalesce(t.geo_code, v.geo_code) AS geo_code,
    make_date(survey_year, 12, 31) AS vintage,
    t.n[1] AS occupied_total,
    t.n[3] + t.n[4] AS own_sf,
    t.n[5] + t.n[6] + t.n[7] + t.n[8] + t.n[9] + t.n[10] AS own_mf,
    t.n[14] + t.n[15] AS rent_sf,
    t.n[16] + t.n[17] + t.n[18] + t.n[19] + t.n[20] + t.n[21] AS rent_mf,
    v.n[4] + v.n[5] AS vacant_sale,
    v.n[6] + v.n[7] + v.n[8] AS vacant_other
FROM (FROM survey_cells WHERE kind = 'tenure') t
FULL JOIN (FROM survey_cells WHERE kind = 'vacancy') v USING (geo_name, survey_year)
