-- The bias and exact median error of county and state filling, found by hiding each observed value in turn.
-- uses: attach_nearest_units
WITH others AS (
    SELECT *, if(county IS NULL, NULL, avg(value) OVER (
            PARTITION BY date, indicator_id, state, county ROWS BETWEEN UNBOUNDED PRECEDING
                AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
        )) AS in_county,
        coalesce(in_county, avg(value) OVER (
            PARTITION BY date, indicator_id, state ROWS BETWEEN UNBOUNDED PRECEDING
                AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
        )) AS estimate
    FROM attach_nearest_units WHERE value IS NOT NULL AND state IS NOT NULL
)
SELECT indicator_id, state, year(date)::INT AS year,
    CASE WHEN in_county IS NOT NULL THEN 'county' WHEN estimate IS NOT NULL THEN 'state' ELSE 'none' END AS tier,
    count(*) AS tested, avg(estimate / value) AS mean_ratio, median(abs(estimate - value) / value) AS median_error
FROM others WHERE value > 0 GROUP BY ALL
