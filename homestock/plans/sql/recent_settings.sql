-- The parameters of the run for 2018 to 2023 with rents.
SELECT ['ZSFH', 'ZCON', 'RENT'] AS indicator_ids, DATE '2018-01-01' AS first_day, DATE '2023-12-31' AS final_day,
    [2019, 2021] AS survey_years, 'DEFLQ' AS index_series
