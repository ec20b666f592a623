-- An extract of the raw feed; by default the valuations and rents of counties, metros and states.
-- uses: usable_readings
SELECT indicator_id, indicator, region_id, region_type, date, value, loaded_at
FROM usable_readings JOIN regions USING (region_id) JOIN indicators USING (indicator_id)
WHERE region_type IN ('county', 'metro', 'state') AND category IN ('Valuations', 'Rents')
    AND date BETWEEN '1980-01-01' AND '2025-01-01'
