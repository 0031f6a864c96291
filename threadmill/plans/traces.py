"""Jobs that monitor a deployed agent from its traces."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threadmill.operators import traces
from threadmill.operators.documents import build_hashed_states
from threadmill.operators.span_trees import build_span_trees
from threadmill.plans.indexing import load_article_changes
from threadmill.session import make_temp_path
from threadmill.sources.tables import read_table, stream_table
from threadmill.streaming.monitors import track_usage


def _spans(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trace_spans")


def trace_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate requests, model and tool calls, errors, tokens and latency per session."""
    return traces.compute_session_totals(_spans(spark, data_dir))


def tool_usage_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily usage, error counts and latency per tool."""
    return traces.compute_daily_tool_usage(_spans(spark, data_dir))


def latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate median and tail latency per step type."""
    return traces.compute_latency_quantiles(_spans(spark, data_dir))


def version_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare deployed agent versions by failures, latency, token usage and human ratings."""
    return traces.compare_versions(
        _spans(spark, data_dir), read_table(spark, data_dir, "thread_messages")
    )


def span_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each span's depth, path, descendant count and subtree token total within its trace."""
    return build_span_trees(_spans(spark, data_dir))


def article_retrieval_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retrieval counts and mean relevance score per article, including articles never retrieved."""
    return traces.compute_article_usage(
        _spans(spark, data_dir), read_table(spark, data_dir, "kb_articles")
    )


def stale_retrievals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find retrievals whose article was missing at retrieval time, or has since been updated or deleted."""
    article_states = build_hashed_states(
        read_table(spark, data_dir, "kb_articles"),
        load_article_changes(spark, data_dir),
    )
    return traces.find_stale_fetches(_spans(spark, data_dir), article_states)


def usage_windows_stream(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Process new spans, then stop the stream and return hourly usage per agent version."""
    return track_usage(
        stream_table(spark, data_dir, "trace_spans"),
        folder or make_temp_path(spark, "usage"),
    )
