-- The ZIPs whose shares of addresses across one kind of area are unknown or don't add up to 1.
SELECT zip, crosswalk_type, count(*) AS areas, count(*) - count(ratio) AS unknown_ratios, sum(ratio) AS ratio_sum
FROM (SELECT DISTINCT *, if(isfinite(tot_ratio), tot_ratio, NULL) AS ratio FROM zip_crosswalk)
GROUP BY zip, crosswalk_type
HAVING unknown_ratios > 0 OR abs(ratio_sum - 1) > 0.01
