-- The usable readings that had arrived before 2023.
SELECT * REPLACE (if(isfinite(value), value, NULL) AS value)
FROM observations WHERE region_id IS NOT NULL AND date IS NOT NULL AND loaded_at < '2023-01-01'
