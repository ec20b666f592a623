-- Every text without the runs of lines, of at least three lines or 50 words, that came earlier in the corpus.
WITH split AS (
    SELECT doc_id, text, string_split(text, chr(10)) AS lines FROM documents
), filled AS (
    SELECT doc_id, number, trim(line, ' ' || chr(9) || chr(13)) AS content,
        len(regexp_extract_all(line, '[^\x20\x09-\x0D]+')) AS words
    FROM (SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) - 1 AS number FROM split)
    WHERE content != ''
), runs AS (
    SELECT doc_id, number, max(number) OVER ahead AS last_number, list(content) OVER ahead AS run,
        sum(words) OVER ahead AS run_words, width
    FROM filled, (VALUES (1), (2), (3)) AS widths(width)
    WINDOW ahead AS (PARTITION BY doc_id, width ORDER BY number ROWS BETWEEN CURRENT ROW AND width - 1 FOLLOWING)
), later AS (
    SELECT * FROM runs WHERE len(run) = width AND (width = 3 OR run_words >= 50)
    QUALIFY row_number() OVER (PARTITION BY run ORDER BY doc_id, number) > 1
), removed AS (
    SELECT doc_id, list_sort(list_distinct(flatten(list(range(number, last_number + 1))))) AS numbers
    FROM later GROUP BY doc_id
)
SELECT doc_id, if(text != '', len(lines), 0) AS n_lines, len(removed_lines) AS n_removed, removed_lines,
    CASE WHEN n_removed = 0 THEN text ELSE coalesce(
        array_to_string(list_filter(lines, lambda line, place: place - 1 NOT IN removed_lines), chr(10)), '') END AS text
FROM (SELECT *, coalesce(numbers, [])::INT[] AS removed_lines FROM split LEFT JOIN removed USING (doc_id))
