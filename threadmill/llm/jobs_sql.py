"""DuckDB reference queries for the results that some corpus jobs return or approximate."""

_TOP_K_SQL = """
SELECT q.vec_id AS query_id, row_number() OVER (PARTITION BY q.vec_id ORDER BY score DESC, v.vec_id) AS rank,
       v.vec_id, score
FROM usable q JOIN usable v ON q.vec_id != v.vec_id,
     LATERAL (SELECT list_sum(list_transform(list_zip(q.vector, v.vector), lambda xy: xy[1] * xy[2])) AS score)
WHERE q.vec_id % {every} = 0
QUALIFY rank <= {k}"""
_IS_FINITE_SQL = "len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)"

BEST_INTEGER_PRODUCTS_SQL = f"""
WITH usable AS (
    SELECT vec_id, list_transform(embedding, lambda x: TRY_CAST(floor(1024 * x::DOUBLE) AS BIGINT)) AS vector
    FROM embeddings WHERE {_IS_FINITE_SQL}
){_TOP_K_SQL.format(every=100, k=10)}"""

BEST_INNER_PRODUCTS_SQL = f"""
WITH usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector
    FROM embeddings WHERE {_IS_FINITE_SQL} AND len(list_filter(embedding, lambda x: x != 0)) > 0
){_TOP_K_SQL.format(every=20, k=20)}"""
