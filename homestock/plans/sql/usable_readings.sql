-- The readings that have a region and a date, with NaN and infinite values as null.
SELECT * REPLACE (if(isfinite(value), value, NULL) AS value)
FROM observations WHERE region_id IS NOT NULL AND date IS NOT NULL
