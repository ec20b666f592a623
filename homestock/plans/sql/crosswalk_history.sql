-- Each ZIP's main areas over time, after the delivered release.
-- uses: dominant_crosswalk, scan_crosswalk_files
WITH release AS (
    SELECT zip, crosswalk_type, geoid, landed_at FROM scan_crosswalk_files JOIN feed_files USING (file_id)
    WHERE zip IS NOT NULL AND crosswalk_type IS NOT NULL AND geoid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY zip, crosswalk_type
        ORDER BY landed_at DESC, file_id DESC, tot_ratio DESC NULLS LAST, geoid DESC) = 1
)
SELECT zip, crosswalk_type, 1 AS version, d.geoid, NULL::TIMESTAMP AS valid_from,
    if(r.geoid != d.geoid, landed_at, NULL) AS valid_to
FROM dominant_crosswalk d LEFT JOIN release r USING (zip, crosswalk_type)
UNION ALL
SELECT zip, crosswalk_type, if(d.geoid IS NULL, 1, 2), r.geoid, landed_at, NULL
FROM release r LEFT JOIN dominant_crosswalk d USING (zip, crosswalk_type) WHERE r.geoid IS DISTINCT FROM d.geoid
