-- Each unbroken stretch of grid dates on which a ZIP lacks a value, before any filling.
-- uses: panel_grid
SELECT indicator_id, zip_code, min(date) AS first_date, max(date) AS last_date, count(*) AS cells,
    CASE WHEN first_date = opening AND last_date = closing THEN 'whole' WHEN first_date = opening THEN 'leading'
         WHEN last_date = closing THEN 'trailing' ELSE 'inner' END AS kind
FROM (
    SELECT *, count(value) OVER (PARTITION BY indicator_id, zip_code ORDER BY date) AS run,
        min(date) OVER () AS opening, max(date) OVER () AS closing
    FROM panel_grid
)
WHERE value IS NULL GROUP BY indicator_id, zip_code, run, opening, closing
