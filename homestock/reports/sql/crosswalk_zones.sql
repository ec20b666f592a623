-- ZIPs grouped into zones that no tract crosses, within which ZIP and tract totals compare without splitting.
-- uses: adjoining_zips
WITH RECURSIVE reach(zip, other) AS (
    SELECT zip, neighbour FROM adjoining_zips
    UNION
    SELECT r.zip, a.neighbour FROM reach r JOIN adjoining_zips a ON a.zip = r.other
), zones AS (
    SELECT zip, min(other) AS zone FROM reach GROUP BY zip
)
SELECT DISTINCT zip, zone, count(DISTINCT zip) OVER (PARTITION BY zone) AS zone_zips,
    count(DISTINCT geoid) OVER (PARTITION BY zone) AS zone_tracts
FROM zones JOIN zip_crosswalk USING (zip) WHERE crosswalk_type = 1
