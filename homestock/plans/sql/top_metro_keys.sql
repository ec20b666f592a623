-- The keys by which ZIPs are matched to the hundred largest metros.
WITH listed AS (
    SELECT *, CASE
        WHEN regexp_full_match(msa_state_name, $$\s*\[\s*('[^']*'|"[^"]*")(\s*,\s*('[^']*'|"[^"]*"))*\s*\]\s*$$)
        THEN [item[2:-2] FOR item IN regexp_extract_all(msa_state_name, $$'[^']*'|"[^"]*"$$)]
        ELSE [NULL] END AS states
    FROM metro_map WHERE region_name IS NOT NULL AND size_rank <= 100
)
SELECT match_name, state, region_name AS metro, state_name AS metro_state, size_rank
FROM (SELECT *, split_part(region_name, ',', 1) AS match_name, unnest(states) AS state FROM listed)
QUALIFY row_number() OVER (PARTITION BY match_name, state ORDER BY size_rank, region_name, state_name NULLS LAST) = 1
