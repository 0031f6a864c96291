"""DuckDB SQL reference queries for the trace jobs."""

_SPANS_CTE = """
spans AS (
    SELECT DISTINCT ON (span_id) *, coalesce(input_tokens, 0) + coalesce(output_tokens, 0) AS own_tokens,
           make_timestamp(epoch_us(started_at)) AS utc_start
    FROM trace_spans)"""

_FETCHES_CTE = (
    "fetches AS (FROM spans WHERE span_type = 'FETCH' AND article_id IS NOT NULL)"
)

_USAGE_AGGREGATES = """
    count(*) FILTER (span_type = 'CHAT_MODEL') AS n_model_calls, count(*) FILTER (span_type = 'TOOL') AS n_tool_calls,
    count(*) FILTER (status = 'ERROR') AS n_errors, sum(own_tokens)::BIGINT AS tokens"""

SESSION_TOTALS_SQL = f"""WITH {_SPANS_CTE}
SELECT session_id, count(DISTINCT request_id) AS n_traces, {_USAGE_AGGREGATES},
       coalesce(sum(latency_ms) FILTER (parent_span_id IS NULL), 0)::BIGINT AS latency_ms,
       min(utc_start) AS first_at, max(utc_start) AS last_at
FROM spans GROUP BY session_id"""

HOURLY_USAGE_SQL = f"""WITH {_SPANS_CTE}
SELECT date_trunc('hour', utc_start) AS window_start, agent_version,
       count(*) FILTER (parent_span_id IS NULL) AS n_requests,
       {_USAGE_AGGREGATES}, max(latency_ms) FILTER (parent_span_id IS NULL) AS max_latency_ms
FROM spans GROUP BY ALL"""

DAILY_TOOL_USAGE_SQL = f"""WITH {_SPANS_CTE}
SELECT utc_start::DATE AS utc_day, span_name AS tool, count(*) AS n_calls,
       count(*) FILTER (status = 'ERROR') AS n_errors,
       count(*) - count(latency_ms) AS n_unfinished, count(DISTINCT session_id) AS n_sessions,
       avg(latency_ms) AS mean_latency_ms, max(latency_ms) AS max_latency_ms,
       n_calls / sum(n_calls) OVER (PARTITION BY utc_day) AS call_share
FROM spans WHERE span_type = 'TOOL' GROUP BY utc_day, tool"""

VERSION_COMPARISON_SQL = f"""WITH {_SPANS_CTE},
versions AS (SELECT request_id, max(agent_version) AS version FROM spans GROUP BY ALL),
ratings AS (
    SELECT version, avg(rated_relevant::INT) AS relevant_rate, avg(rated_safe::INT) AS safe_rate
    FROM (SELECT DISTINCT ON (seq) * FROM thread_messages WHERE node = 'format_response')
    JOIN versions USING (request_id)
    GROUP BY ALL)
SELECT version AS agent_version, count(DISTINCT request_id) AS n_requests,
       count(DISTINCT request_id) FILTER (status = 'ERROR') AS n_failed,
       avg(latency_ms) FILTER (parent_span_id IS NULL) AS mean_latency_ms,
       sum(own_tokens) / n_requests AS tokens_per_request,
       any_value(relevant_rate) AS relevant_rate, any_value(safe_rate) AS safe_rate
FROM spans JOIN versions USING (request_id) LEFT JOIN ratings USING (version) GROUP BY version"""

SPAN_TREES_SQL = f"""WITH RECURSIVE {_SPANS_CTE},
tree AS (
    SELECT request_id, span_id, own_tokens, [span_id] AS lineage, span_name AS span_path,
           parent_span_id IS NOT NULL AS orphaned
    FROM spans s WHERE NOT EXISTS (FROM spans p WHERE p.span_id = s.parent_span_id AND p.request_id = s.request_id)
    UNION ALL
    SELECT s.request_id, s.span_id, s.own_tokens, list_append(lineage, s.span_id),
           span_path || '/' || span_name, orphaned
    FROM tree JOIN spans s ON s.parent_span_id = tree.span_id AND s.request_id = tree.request_id),
subtrees AS (
    SELECT span_id, count(*) - 1 AS n_descendants, sum(own_tokens)::BIGINT AS subtree_tokens
    FROM (SELECT unnest(lineage) AS span_id, own_tokens FROM tree) GROUP BY ALL)
SELECT span_id, lineage[1] AS top_span_id, (len(lineage) - 1)::INT AS depth, span_path, orphaned,
       n_descendants, subtree_tokens
FROM spans LEFT JOIN tree USING (span_id) LEFT JOIN subtrees USING (span_id)"""

ARTICLE_USAGE_SQL = f"""WITH {_SPANS_CTE}, {_FETCHES_CTE},
exported AS (SELECT DISTINCT article_id, true AS listed FROM kb_articles WHERE content IS NOT NULL)
SELECT article_id, listed IS NOT NULL AS in_export, count(span_id) AS n_fetches,
       count(DISTINCT request_id) AS n_requests,
       count(DISTINCT session_id) AS n_sessions, avg(score) FILTER (isfinite(score)) AS mean_score,
       max(utc_start) AS last_fetched_at
FROM fetches FULL JOIN exported USING (article_id) GROUP BY ALL"""

STALE_FETCHES_SQL = f"""WITH {_SPANS_CTE}, {_FETCHES_CTE},
states AS (
    SELECT article_id, NULL AS commit_version, content FROM kb_articles
    UNION SELECT article_id, commit_version, if(change_type = 'delete', NULL, content) FROM kb_changes),
dated AS (
    SELECT span_id, request_id, article_id, max(commit_version) FILTER (committed_at <= started_at) AS seen_version,
           max(commit_version) AS last_version
    FROM fetches LEFT JOIN kb_changes USING (article_id) GROUP BY ALL)
SELECT span_id, request_id, dated.article_id, seen_version,
       CASE WHEN seen.content IS NULL THEN 'absent_then' WHEN latest.content IS NULL THEN 'deleted_since'
            WHEN seen.content <> latest.content THEN 'changed_since' END AS finding
FROM dated
LEFT JOIN states seen
    ON seen.article_id = dated.article_id AND seen.commit_version IS NOT DISTINCT FROM seen_version
LEFT JOIN states latest
    ON latest.article_id = dated.article_id AND latest.commit_version IS NOT DISTINCT FROM last_version
WHERE finding IS NOT NULL"""
