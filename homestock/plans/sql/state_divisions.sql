-- The Census division of the 50 states and DC.
SELECT unnest(string_split(states, ' ')) AS state, division
FROM (VALUES
    ('New England', 'CT ME MA NH RI VT'),
    ('Middle Atlantic', 'NJ NY PA'),
    ('East North Central', 'IL IN MI OH WI'),
    ('West North Central', 'IA KS MN MO NE ND SD'),
    ('South Atlantic', 'DE DC FL GA MD NC SC VA WV'),
    ('East South Central', 'AL KY MS TN'),
    ('West South Central', 'AR LA OK TX'),
    ('Mountain', 'AZ CO ID MT NV NM UT WY'),
    ('Pacific', 'AK CA HI OR WA')
) AS divisions(division, states)
