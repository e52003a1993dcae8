WITH signs AS (
    SELECT vec_id, list_transform(embedding, lambda x: coalesce(x > 0 AND NOT isnan(x), false)::INTEGER) AS bits
    FROM embeddings WHERE len(embedding) > 0
), distances AS (
    SELECT q.vec_id AS query_id, r.vec_id AS neighbor_id,
           (list_sum(q.bits) + list_sum(r.bits) - 2 * list_dot_product(q.bits, r.bits))::INTEGER AS distance
    FROM signs q JOIN signs r ON q.vec_id % 100 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY distance, neighbor_id)::INTEGER AS rank,
       neighbor_id, distance
FROM distances QUALIFY rank <= 10
