WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * CAST(x AS DOUBLE))) AS components
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), padded AS (
    SELECT vec_id, list_resize(components, (SELECT max(len(components)) + 1 FROM vectors), 0) AS components
    FROM vectors
), scored AS (
    SELECT asked.vec_id AS query_id, other.vec_id,
        CAST(list_dot_product(asked.components, other.components) AS BIGINT) AS score
    FROM padded AS asked
    JOIN padded AS other ON asked.vec_id != other.vec_id
    WHERE asked.vec_id % 20 = 0
)
SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS INT) AS rank,
    vec_id, score
FROM scored
QUALIFY rank <= 20
