-- Every hundredth embedding multiplied with all others, and the ten highest products of each.
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)::BIGINT) AS weights
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
),
products AS (
    SELECT
        asked.vec_id AS query_id,
        other.vec_id,
        list_sum([pair[1] * pair[2] FOR pair IN list_zip(asked.weights, other.weights)]) AS total
    FROM vectors AS asked JOIN vectors AS other ON asked.vec_id <> other.vec_id
    WHERE asked.vec_id % 100 = 0
)
SELECT
    query_id,
    row_number() OVER (PARTITION BY query_id ORDER BY coalesce(total, 0) DESC, vec_id)::INT AS rank,
    vec_id,
    coalesce(total, 0)::BIGINT AS score
FROM products
QUALIFY rank <= 10
