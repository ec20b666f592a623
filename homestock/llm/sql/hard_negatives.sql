-- uses: integer_vectors
WITH scores AS (
    SELECT a.vec_id AS anchor_id, c.vec_id, a.label = c.label AS same_label,
           coalesce(list_sum(list_transform(a.vector, lambda x, i: x * c.vector[i])), 0) AS score
    FROM integer_vectors a JOIN integer_vectors c ON a.vec_id != c.vec_id
    WHERE a.vec_id % 100 = 0
), positives AS (
    FROM scores WHERE same_label
    QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, vec_id) <= 5
)
SELECT anchor_id, p.vec_id AS positive_id,
       CAST(row_number() OVER (PARTITION BY anchor_id, p.vec_id ORDER BY n.score DESC, n.vec_id) AS INTEGER) AS rank,
       n.vec_id AS negative_id, CAST(p.score AS BIGINT) AS positive_score, CAST(n.score AS BIGINT) AS negative_score
FROM positives p JOIN scores n USING (anchor_id)
WHERE NOT n.same_label AND 100 * n.score BETWEEN 30 * p.score AND 90 * p.score
QUALIFY rank <= 10
