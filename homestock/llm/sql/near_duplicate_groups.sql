-- Each document's group of near duplicates, at 85% similarity of three-word shingles.
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), sets AS (
    SELECT doc_id, list_distinct(list_transform(
        range(greatest(len(words) - 2, sign(len(words)))), lambda start: array_to_string(words[start + 1:start + 3], ' ')
    )) AS shingles
    FROM worded
), entries AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS (
    SELECT one.doc_id, other.doc_id AS partner
    FROM entries one JOIN entries other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 85 * (one.size + other.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS member FROM sets
    UNION
    SELECT reached.doc_id, partner FROM reached JOIN links ON links.doc_id = member
)
SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id = component_id AS kept
FROM sets JOIN (SELECT doc_id, min(member) AS component_id FROM reached GROUP BY doc_id) USING (doc_id)
