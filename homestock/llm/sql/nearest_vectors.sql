-- uses: integer_vectors
SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS INTEGER) AS rank,
       vec_id, score
FROM (
    SELECT q.vec_id AS query_id, c.vec_id,
           CAST(coalesce(list_sum(list_transform(q.vector, lambda x, i: x * c.vector[i])), 0) AS BIGINT) AS score
    FROM integer_vectors q JOIN integer_vectors c ON q.vec_id != c.vec_id
    WHERE q.vec_id % 50 = 0
)
QUALIFY rank <= 5
