-- The distinct rows of both survey tables, with their cells as a list of numbers.
WITH texts AS (
    SELECT DISTINCT 'tenure' AS kind, geo_name, survey_year, geo_level, geo_code, [*COLUMNS('b25032')] AS texts
    FROM acs_tenure
    UNION ALL
    SELECT DISTINCT 'vacancy', geo_name, survey_year, geo_level, geo_code, [*COLUMNS('b25004')] FROM acs_vacancy
)
SELECT * EXCLUDE (texts), [
    if(regexp_full_match(t, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *') AND isfinite(TRY_CAST(t AS DOUBLE)),
        TRY_CAST(t AS DOUBLE), NULL)
    FOR t IN texts
] AS n
FROM texts
