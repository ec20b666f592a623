-- How many of each state's rows, and how much of its wealth, rest on filled rather than observed values.
-- uses: impute_panel, fact_table
SELECT date, indicator_id, f.state, count(*) FILTER (source = 'observed') AS observed_rows,
    count(*) FILTER (source = 'county') AS county_rows,
    count(*) FILTER (source = 'state') AS state_rows, sum(avm_tot) AS wealth,
    coalesce(sum(avm_tot) FILTER (source != 'observed'), 0) AS filled_wealth,
    filled_wealth / nullif(wealth, 0) AS filled_share
FROM fact_table f JOIN impute_panel USING (date, indicator_id, zip_code) GROUP BY date, indicator_id, f.state
