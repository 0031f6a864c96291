"""Run a streaming query over all available data, then stop."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame


def run_available_now(
    stream: DataFrame,
    checkpoint_location: str,
    apply_batch: Callable[[DataFrame], object],
) -> None:
    """Pass all unprocessed rows to ``apply_batch`` in micro-batches. For an aggregation, pass only the updated rows.

    Spark commits a batch to ``checkpoint_location`` only after it has been applied, and replays it if the query
    stops before the commit. ``apply_batch`` must therefore be idempotent.
    """
    query = (
        stream.writeStream.foreachBatch(lambda batch, _: apply_batch(batch))
        .outputMode("update")
        .option("checkpointLocation", checkpoint_location)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
