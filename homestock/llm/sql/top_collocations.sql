WITH pieces AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM (
        SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]')) AS piece
        FROM documents
    )
), totals AS (
    SELECT lang, CAST(sum(len(words)) AS BIGINT) AS n FROM pieces GROUP BY lang
), frequent AS (
    SELECT lang, array_to_string(suffix[:size], ' ') AS phrase, size, count(*) AS f
    FROM (SELECT lang, unnest(list_transform(words, lambda w, i: words[i:i + 4])) AS suffix FROM pieces)
    JOIN range(1, 6) sizes(size) ON size <= len(suffix)
    GROUP BY ALL HAVING f >= 100
), cuts AS (
    SELECT lang, phrase, f AS a, string_split(phrase, ' ') AS words, unnest(range(1, size)) AS k
    FROM frequent c
    WHERE NOT EXISTS (
        FROM frequent longer
        WHERE longer.lang = c.lang AND longer.size > c.size AND longer.f >= c.f
          AND contains(' ' || longer.phrase || ' ', ' ' || c.phrase || ' ')
    )
), weakest AS (
    SELECT cuts.lang, cuts.phrase, a, one.f AS l, other.f AS r, n,
           CAST(1000 * CAST(a AS HUGEINT) * n // (CAST(l AS HUGEINT) * r) AS BIGINT) AS score
    FROM cuts JOIN totals USING (lang)
    JOIN frequent one ON one.lang = cuts.lang AND one.phrase = array_to_string(words[:k], ' ')
    JOIN frequent other ON other.lang = cuts.lang AND other.phrase = array_to_string(words[k + 1:], ' ')
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, cuts.phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank, phrase, a, l, r, n, score
FROM weakest
QUALIFY rank <= 2000
