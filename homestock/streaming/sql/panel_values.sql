-- The values, sources and units of the filled panel.
-- uses: impute_panel
SELECT date, indicator_id, zip_code, value, source, units_sf, units_mf FROM impute_panel
