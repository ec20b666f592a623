-- The wealthiest ZIPs of each state on each date.
-- uses: zip_totals
SELECT date, state, row_number() OVER (PARTITION BY date, state ORDER BY now.tot DESC, zip_code)::INT AS position,
    zip_code, now.tot AS wealth, now.tot / sum(now.tot) OVER (PARTITION BY date, state) AS state_share
FROM zip_totals WHERE state IS NOT NULL AND now.tot > 0 QUALIFY position <= 10
