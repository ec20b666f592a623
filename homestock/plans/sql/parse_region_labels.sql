-- Each catalogue label unpacked into ZIP code, state, county, city and metro.
-- uses: state_divisions
WITH tokenized AS (
    SELECT *, [regexp_replace(t, '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g')
        FOR t IN string_split(region, ';')] AS tokens
    FROM regions
), postal AS (
    SELECT list(state) || ['AS', 'FM', 'GU', 'MH', 'MP', 'PR', 'PW', 'VI'] AS codes FROM state_divisions
)
SELECT region_id, region_type,
    CASE region_type WHEN 'zip' THEN len(tokens)::INT END AS region_str_len,
    CASE region_type WHEN 'zip' THEN nullif(regexp_extract(region, '[0-9]{5,}'), '') END AS zip_code,
    CASE WHEN region_type = 'zip' THEN [t FOR t IN tokens IF list_contains(codes, t)][1]
         WHEN region_type = 'state' THEN region
         WHEN region_type = 'metro' AND len(tokens) = 2 THEN tokens[2] END AS state,
    CASE region_type WHEN 'zip' THEN [t FOR t IN tokens IF t ILIKE '%county%'][1] END AS county,
    CASE WHEN region_type = 'zip' AND len(tokens) IN (4, 5) THEN tokens[-1] END AS city,
    CASE WHEN region_type = 'zip' AND len(tokens) > 3 AND tokens[3] NOT ILIKE '%county%' THEN tokens[3]
         WHEN region_type = 'metro' THEN tokens[1] END AS metro
FROM tokenized, postal
