"""DuckDB reference queries for the indexing jobs."""

DOCUMENTS_SQL = "SELECT DISTINCT article_id AS id, content FROM kb_articles WHERE content IS NOT NULL"

_VERSIONS_CTE = """
WITH exported AS (SELECT DISTINCT article_id, content FROM kb_articles WHERE content IS NOT NULL),
latest AS (
    SELECT DISTINCT ON (article_id) article_id, commit_version, if(change_type = 'delete', NULL, content) AS content
    FROM kb_changes ORDER BY article_id, commit_version DESC),
versions AS (
    SELECT article_id, commit_version, exported.content AS old_content,
           if(commit_version IS NULL, exported.content, latest.content) AS content
    FROM exported FULL JOIN latest USING (article_id))"""


def _build_index_sql(source_cte: str, digest: str = "md5", columns: str = "") -> str:
    return rf"""{_VERSIONS_CTE},
    hashed AS (
        SELECT article_id, {digest}(unnest(list_distinct(regexp_extract_all(lower(content), '[\pL\pN]+')))) AS h
        FROM {source_cte}),
    components AS (
        SELECT article_id, ('0x' || h[:8])::BIGINT % 1024 AS place, sum(if(h[9] < '8', 1, -1)) AS weight
        FROM hashed GROUP BY ALL HAVING weight <> 0),
    vectors AS (
        SELECT article_id, sum(weight * weight) AS squares,
               string_agg(place || ':' || weight, ',' ORDER BY place) AS listed
        FROM components GROUP BY ALL)
    SELECT article_id, {columns} sha256(content) AS content_hash, coalesce(squares, 0)::BIGINT AS norm_sq,
           coalesce(listed, '') AS entries
    FROM {source_cte} LEFT JOIN vectors USING (article_id) WHERE content IS NOT NULL"""


BUILT_INDEX_SQL = _build_index_sql("exported")
REBUILT_INDEX_SQL = _build_index_sql("exported", digest="sha256")
SYNCED_INDEX_SQL = _build_index_sql(
    "versions",
    columns="commit_version, old_content IS DISTINCT FROM content AS embedded,",
)
STREAMED_INDEX_SQL = _build_index_sql("versions", columns="commit_version,")

NET_CHANGES_SQL = f"""{_VERSIONS_CTE}
SELECT article_id,
       CASE WHEN old_content IS NULL THEN 'insert' WHEN content IS NULL THEN 'delete' ELSE 'update' END AS change_type,
       old_content, content, commit_version
FROM versions WHERE old_content IS DISTINCT FROM content"""

INDEX_STATUS_SQL = f"""{_VERSIONS_CTE}
SELECT 'before_sync' AS stage, count(content) AS n_source, count(old_content) AS n_indexed,
       count(content) FILTER (old_content IS NULL) AS n_missing, count(*) FILTER (old_content <> content) AS n_stale,
       count(old_content) FILTER (content IS NULL) AS n_orphaned, n_missing + n_stale + n_orphaned = 0 AS ready
FROM versions
UNION ALL SELECT 'after_sync', count(content), count(content), 0, 0, 0, true FROM versions"""

ARTICLE_REVISIONS_SQL = """
WITH states AS (
    SELECT article_id, NULL AS from_version, content FROM kb_articles
    UNION SELECT article_id, commit_version, if(change_type = 'delete', NULL, content) FROM kb_changes),
turns AS (
    FROM states
    QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY article_id ORDER BY from_version NULLS FIRST))
SELECT article_id, count(content) OVER history AS revision, from_version, lead(from_version) OVER history AS to_version,
       sha256(content) AS content_hash
FROM turns WINDOW history AS (PARTITION BY article_id ORDER BY from_version NULLS FIRST) QUALIFY content IS NOT NULL"""
