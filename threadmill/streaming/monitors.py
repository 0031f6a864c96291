"""Streaming aggregations that upsert their updated rows into a persisted table after each micro-batch.

They run the batch operators directly on a stream, keeping their state in Spark's state store.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from threadmill.operators.polling import OUTCOME_COLUMNS, resolve_question_outcomes
from threadmill.operators.traces import compute_hourly_usage
from threadmill.sources.saved import UpsertTable
from threadmill.streaming.trigger import run_available_now


def track_outcomes(replies: DataFrame, path: str) -> DataFrame:
    """Update and return each data question's outcome. A late reply corrects any outcome it would have determined."""
    return _upsert_streaming_aggregate(
        resolve_question_outcomes(replies).selectExpr(*OUTCOME_COLUMNS),
        ["conversation_id", "message_id"],
        path,
    )


def track_usage(
    spans: DataFrame, path: str, max_lateness: str | None = None
) -> DataFrame:
    """Update and return the hourly usage per agent version, counting every span once.

    By default there is no watermark, so every span ID stays in the state store. If the delivery delay is bounded,
    set ``max_lateness`` (e.g. ``"7 days"``) to let Spark evict old state and drop spans behind the watermark.
    """
    if max_lateness is not None:
        spans = spans.withWatermark("started_at", max_lateness)
    return _upsert_streaming_aggregate(
        compute_hourly_usage(spans), ["window_start", "agent_version"], path
    )


def _upsert_streaming_aggregate(
    agg_df: DataFrame, keys: Sequence[str], path: str
) -> DataFrame:
    table = UpsertTable(
        agg_df.sparkSession, f"{path}/table", agg_df.schema.simpleString(), keys
    )
    run_available_now(agg_df, f"{path}/progress", table.upsert)
    return table.read()
