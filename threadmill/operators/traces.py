"""Reports over trace spans: sessions, tools, versions, latency and article retrieval."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, window

from threadmill.functions.times import utc_day
from threadmill.operators.lookup import lookup
from threadmill.operators.ordered import OrderedGroups, running_max

TOTAL_TOKENS_EXPR = "nvl(input_tokens, 0) + nvl(output_tokens, 0) AS tokens"

_ROOT_LATENCY = "if(parent_span_id IS NULL, latency_ms, NULL) AS root_latency_ms"


def deduplicate_spans(spans: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate spans, first selecting only ``span_id`` and the given SQL columns to keep the shuffle small."""
    return spans.selectExpr("span_id", *columns).distinct()


def _filter_fetch_spans(spans: DataFrame) -> DataFrame:
    return spans.filter("span_type = 'FETCH' AND article_id IS NOT NULL")


def _usage_aggregates() -> list[Column]:
    return [
        expr("count_if(span_type = 'CHAT_MODEL') AS n_model_calls"),
        expr("count_if(span_type = 'TOOL') AS n_tool_calls"),
        expr("count_if(status = 'ERROR') AS n_errors"),
        expr("sum(tokens) AS tokens"),
    ]


def compute_session_totals(spans: DataFrame) -> DataFrame:
    """Aggregate requests, calls, errors, tokens and latency per session.

    Latency is summed over root spans only, since it already includes their descendants.
    """
    return (
        deduplicate_spans(
            spans,
            "session_id",
            "request_id",
            "span_type",
            "status",
            "started_at",
            TOTAL_TOKENS_EXPR,
            _ROOT_LATENCY,
        )
        .groupBy("session_id")
        .agg(
            expr("count(DISTINCT request_id) AS n_traces"),
            *_usage_aggregates(),
            expr("nvl(sum(root_latency_ms), 0) AS latency_ms"),
            expr("min(started_at) AS first_at"),
            expr("max(started_at) AS last_at"),
        )
    )


def compute_hourly_usage(spans: DataFrame) -> DataFrame:
    """Aggregate requests, calls, errors, tokens and maximum request latency per UTC hour and agent version.

    Supports both batch and streaming input.
    """
    return (
        spans.selectExpr(
            "*", "parent_span_id IS NULL AS is_root", TOTAL_TOKENS_EXPR, _ROOT_LATENCY
        )
        .select(
            "span_id",
            "started_at",
            "agent_version",
            "span_type",
            "status",
            "is_root",
            "tokens",
            "root_latency_ms",
        )
        .dropDuplicates(["span_id", "started_at"])
        .groupBy(window("started_at", "1 hour"), "agent_version")
        .agg(
            expr("count_if(is_root) AS n_requests"),
            *_usage_aggregates(),
            expr("max(root_latency_ms) AS max_latency_ms"),
        )
        .selectExpr("window.start AS window_start", "* EXCEPT (window)")
    )


def compute_daily_tool_usage(spans: DataFrame) -> DataFrame:
    """Aggregate calls, errors and latency per tool and UTC day, with each tool's share of that day's calls."""
    columns = (
        f"{utc_day('started_at')} AS utc_day",
        "span_name AS tool",
        "status",
        "latency_ms",
        "session_id",
    )
    return (
        deduplicate_spans(spans.filter("span_type = 'TOOL'"), *columns)
        .groupBy("utc_day", "tool")
        .agg(
            expr("count(*) AS n_calls"),
            expr("count_if(status = 'ERROR') AS n_errors"),
            expr("count_if(latency_ms IS NULL) AS n_unfinished"),
            expr("count(DISTINCT session_id) AS n_sessions"),
            expr("avg(latency_ms) AS mean_latency_ms"),
            expr("max(latency_ms) AS max_latency_ms"),
        )
        .selectExpr(
            "*", "n_calls / sum(n_calls) OVER (PARTITION BY utc_day) AS call_share"
        )
    )


def compute_latency_quantiles(spans: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate median and tail latency per span type and name. Relative rank error is at most ``1 / accuracy``."""
    return (
        deduplicate_spans(
            spans.filter("latency_ms IS NOT NULL"),
            "span_type",
            "span_name",
            "latency_ms",
        )
        .groupBy("span_type", "span_name")
        .agg(
            expr("count(*) AS n_spans"),
            expr(
                f"percentile_approx(latency_ms, array(0.5D, 0.95D, 0.99D), {accuracy}) AS found"
            ),
            expr("max(latency_ms) AS max_ms"),
        )
        .selectExpr(
            "* EXCEPT (found, max_ms)",
            "found[0] AS p50_ms",
            "found[1] AS p95_ms",
            "found[2] AS p99_ms",
            "max_ms",
        )
    )


def compare_versions(spans: DataFrame, updates: DataFrame) -> DataFrame:
    """Compare failures, latency, tokens and human ratings across agent versions.

    Each request is attributed to the highest version among its spans.
    """
    ratings = (
        updates.filter(
            "node = 'format_response' AND (rated_relevant IS NOT NULL OR rated_safe IS NOT NULL)"
        )
        .selectExpr(
            "seq",
            "request_id",
            "int(rated_relevant) AS relevant",
            "int(rated_safe) AS safe",
        )
        .distinct()
    )
    mean_aliases = {
        "root_latency_ms": "mean_latency_ms",
        "relevant": "relevant_rate",
        "safe": "safe_rate",
    }
    requests = (
        deduplicate_spans(
            spans,
            "request_id",
            "agent_version",
            "status",
            TOTAL_TOKENS_EXPR,
            _ROOT_LATENCY,
        )
        .unionByName(ratings, allowMissingColumns=True)
        .groupBy("request_id")
        .agg(
            expr("max(agent_version) AS agent_version"),
            expr("bool_or(status = 'ERROR') AS failed"),
            expr("sum(tokens) AS tokens"),
            *(
                expr(f"{agg_fn}({name}) AS {agg_fn}_{name}")
                for name in mean_aliases
                for agg_fn in ("sum", "count")
            ),
        )
    )
    mean_latency, relevant_rate, safe_rate = (
        expr(f"try_divide(sum(sum_{name}), sum(count_{name})) AS {alias}")
        for name, alias in mean_aliases.items()
    )
    return (
        requests.filter("agent_version IS NOT NULL")
        .groupBy("agent_version")
        .agg(
            expr("count(*) AS n_requests"),
            expr("count_if(failed) AS n_failed"),
            mean_latency,
            expr("avg(tokens) AS tokens_per_request"),
            relevant_rate,
            safe_rate,
        )
    )


def compute_article_usage(spans: DataFrame, export: DataFrame) -> DataFrame:
    """Compute fetch counts and mean relevance score per article, including exported articles never fetched."""
    finite_score = "if(abs(score) < double('Infinity'), score, NULL) AS score"
    exported_ids = export.filter("content IS NOT NULL").selectExpr("article_id")
    return (
        deduplicate_spans(
            _filter_fetch_spans(spans),
            "article_id",
            "request_id",
            "session_id",
            "started_at",
            finite_score,
        )
        .unionByName(exported_ids, allowMissingColumns=True)
        .groupBy("article_id")
        .agg(
            expr("bool_or(span_id IS NULL) AS in_export"),
            expr("count(span_id) AS n_fetches"),
            expr("count(DISTINCT request_id) AS n_requests"),
            expr("count(DISTINCT session_id) AS n_sessions"),
            expr("avg(score) AS mean_score"),
            expr("max(started_at) AS last_fetched_at"),
        )
    )


def find_stale_fetches(spans: DataFrame, states: DataFrame) -> DataFrame:
    """Find fetches of articles that were absent at fetch time, or have since been deleted or changed.

    ``states`` holds the content hash of each article version. The as-of join unions fetches and states into one
    timeline per article and forward-fills the latest state, so its cost scales with the sum of their row counts
    rather than the product.
    """
    fetches = _filter_fetch_spans(spans).selectExpr(
        "article_id AS id", "started_at AS moment", "span_id", "request_id"
    )
    state_sql = "struct(commit_version, content_hash) AS state"
    states = states.selectExpr(
        "id", "committed_at AS moment", "commit_version", state_sql
    )
    events = fetches.unionByName(states, allowMissingColumns=True)
    # States have a null span_id, so they sort before fetches with the same timestamp.
    timelines = OrderedGroups(
        ["id"], ["moment", "span_id", "commit_version"], like=events
    )
    fetches_with_state = timelines.scan(
        events.distinct(), seen=running_max("state")
    ).filter("span_id IS NOT NULL")
    current_hashes = states.groupBy("id").agg(
        expr("max(state).content_hash AS current_hash")
    )
    finding_sql = """CASE
        WHEN seen.content_hash IS NULL THEN 'absent_then'
        WHEN current_hash IS NULL THEN 'deleted_since'
        WHEN current_hash <> seen.content_hash THEN 'changed_since' END AS finding"""
    return (
        lookup(fetches_with_state, current_hashes, "id", like=fetches)
        .selectExpr(
            "span_id",
            "request_id",
            "id AS article_id",
            "seen.commit_version AS seen_version",
            finding_sql,
        )
        .filter("finding IS NOT NULL")
    )
