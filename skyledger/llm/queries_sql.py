"""Brute-force reference implementations of the exact corpus queries in DuckDB SQL."""

EXACT_TOP_SCORES = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS steps
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT asked.vec_id AS query_id, found.vec_id,
           coalesce(list_sum([pair[1]::HUGEINT * pair[2]::HUGEINT FOR pair IN list_zip(asked.steps, found.steps)]), 0)
               AS score
    FROM vectors asked JOIN vectors found ON asked.vec_id != found.vec_id
    WHERE asked.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
       vec_id, score::BIGINT AS score
FROM scores
QUALIFY rank <= 5
"""
