"""DuckDB reference SQL for the queries in :mod:`cohortline.llm.queries` that can be expressed in SQL."""

EXACT_NEIGHBOURS_SQL = """
WITH quantised AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS point
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.point, c.point)::BIGINT AS score
    FROM quantised q JOIN quantised c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 100 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scored
QUALIFY rank <= 10
"""
