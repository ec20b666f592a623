-- The price index nearest in time to each date of the feed.
-- uses: usable_readings, settings
SELECT date, (
    SELECT p.value::DOUBLE / 100 FROM price_index p JOIN settings ON series_id = index_series
    ORDER BY abs(p.date::DATE - d.date), p.date LIMIT 1
) AS chained_dollar_index
FROM (SELECT DISTINCT date FROM usable_readings) d
