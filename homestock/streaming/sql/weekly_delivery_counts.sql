-- Rows, late rows, missing values and null keys per indicator and sliding week of arrival.
SELECT (loaded_at::DATE - back::INT)::TIMESTAMP AS window_start, indicator_id, count(*) AS row_count,
    count(*) FILTER (loaded_at::DATE - date > 31) AS late_rows,
    count(*) FILTER (value IS NULL OR NOT isfinite(value)) AS missing_values,
    count(*) FILTER (region_id IS NULL OR date IS NULL) AS null_keys
FROM observations, range(7) AS offsets(back) GROUP BY ALL
