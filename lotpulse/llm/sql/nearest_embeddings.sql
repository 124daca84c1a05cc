WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)::BIGINT) AS impacts
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
),
scored AS (
    SELECT
        queries.vec_id AS query_id,
        vectors.vec_id,
        coalesce(
            list_sum(list_transform(list_zip(queries.impacts, vectors.impacts), lambda x: x[1] * x[2])),
            0
        )::BIGINT AS score
    FROM vectors AS queries
    JOIN vectors ON vectors.vec_id <> queries.vec_id
    WHERE queries.vec_id % 50 = 0
)
SELECT
    query_id,
    row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank,
    vec_id,
    score
FROM scored
QUALIFY rank <= 5
