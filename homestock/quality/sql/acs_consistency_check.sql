-- One row per place, year and survey total that is unreadable, negative or not the sum of its parts.
-- uses: survey_cells
WITH totals AS (
    SELECT geo_name, survey_year, 'vacant' AS rule, n[1] AS stated, n[2:8] AS terms FROM survey_cells
    WHERE kind = 'vacancy'
    UNION ALL SELECT geo_name, survey_year, 'occupied', n[1], [n[2], n[13]] FROM survey_cells WHERE kind = 'tenure'
    UNION ALL SELECT geo_name, survey_year, 'owned', n[2], n[3:12] FROM survey_cells WHERE kind = 'tenure'
    UNION ALL SELECT geo_name, survey_year, 'rented', n[13], n[14:23] FROM survey_cells WHERE kind = 'tenure'
)
SELECT geo_name, survey_year, rule,
    CASE WHEN stated + summed IS NULL THEN 'unreadable' WHEN stated < 0 OR list_min(terms) < 0 THEN 'negative'
         WHEN abs(stated - summed) > 0.5 THEN 'mismatch' END AS problem, stated, summed
FROM (SELECT *, if(list_count(terms) = len(terms), list_sum(terms), NULL) AS summed FROM totals)
WHERE problem IS NOT NULL
