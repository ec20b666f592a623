-- Every series, monthly or weekly, reduced to its last reading of each month.
-- uses: monthly_winners
SELECT * EXCLUDE (loaded_at) FROM monthly_winners
