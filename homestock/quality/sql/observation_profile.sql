-- Size, span, repeats and bad fields of every indicator that is in the feed or in its catalogue.
WITH seen AS (
    SELECT indicator_id, count(*) AS row_count,
        count(*) - count(DISTINCT (o.region_id, date, value, loaded_at)) AS repeated_rows,
        count(DISTINCT o.region_id) AS region_count, count(*) FILTER (o.region_id IS NULL OR date IS NULL) AS null_keys,
        count(o.region_id) - count(r.region_id) AS unknown_regions,
        count(*) FILTER (value IS NULL OR NOT isfinite(value)) AS missing_values,
        count(*) FILTER (isfinite(value) AND value <= 0) AS nonpositive_values, min(date) AS first_date,
        max(date) AS last_date
    FROM observations o LEFT JOIN regions r ON r.region_id = o.region_id GROUP BY indicator_id
)
SELECT indicator_id, i.indicator_id IS NOT NULL AS catalogued, category,
    coalesce(COLUMNS('_(count|rows|keys|regions|values)$'), 0), first_date, last_date
FROM seen FULL JOIN indicators i USING (indicator_id)
