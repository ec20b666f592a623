-- The default parameters with the end moved to April 2025.
SELECT ['ZSFH', 'ZCON'] AS indicator_ids, DATE '1980-01-01' AS first_day, DATE '2025-04-30' AS final_day,
    [2013, 2017, 2021] AS survey_years, 'PCEPI' AS index_series
