-- The county and state in each county's catalogue label.
SELECT region_id, tokens[1] AS county, tokens[2] AS state
FROM (
    SELECT *, [regexp_replace(t, '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g')
        FOR t IN string_split(region, ';')] AS tokens
    FROM regions WHERE region_type = 'county'
)
