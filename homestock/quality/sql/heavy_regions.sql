-- The regions that hold at least 1% of the feed's rows.
SELECT region_id, count(*) AS row_estimate, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM observations WHERE region_id IS NOT NULL GROUP BY region_id QUALIFY row_estimate * 100 >= total_rows
