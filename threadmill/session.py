"""Spark session setup, tuning thresholds, and helpers for checkpointing intermediate results to shared storage."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast


@dataclass(frozen=True)
class PlanThreshold:
    """A configurable size at which an operator switches execution plans. Thresholds never affect the result."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Hot key detection is skipped for inputs estimated at up to this many bytes.
SMALL_INPUT_BYTES = PlanThreshold("spark.threadmill.smallInputBytes", 4 << 20)
# A key is split for an ordered scan only if it has more rows than this.
CHUNK_ROWS = PlanThreshold("spark.threadmill.chunkRows", 50_000)
# Number of vectors from each side that one task compares at a time.
TILE_ROWS = PlanThreshold("spark.threadmill.tileRows", 16_384)
# Maximum number of rows to broadcast, such as query vectors or a list of oversized groups.
BROADCAST_ROWS = PlanThreshold("spark.threadmill.broadcastRows", 4_096)
# Maximum number of bytes to broadcast, for inputs with many or wide rows.
BROADCAST_BYTES = PlanThreshold("spark.threadmill.broadcastBytes", 32 << 20)
# Maximum number of rows per group to collect into an array.
GROUP_ROWS = PlanThreshold("spark.threadmill.groupRows", 512)

# Compressed input sizes: the minimum per task, the minimum to justify a shuffle, and the largest unsplit file.
_TASK_BYTES = 192 << 10
_SHUFFLE_BYTES = 1 << 20
_ROW_GROUP_BYTES = 128 << 20
_MAX_SIZE_ESTIMATE_BYTES = 1 << 512


def build_session(
    master: str | None = None, conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the recommended settings. The library also works with any other session."""
    settings = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        # Optimize skewed joins even if that adds a shuffle for the next operator.
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        # An agent reuses its plans on every iteration, and their generated classes exceed the default cache size.
        "spark.sql.codegen.cache.maxEntries": "1000",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        **(conf or {}),
    }
    builder = SparkSession.builder.appName("threadmill").config(map=settings)
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or current_dir
    if checkpoint_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="threadmill-")
    if current_dir is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def make_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/threadmill/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and store it in the checkpoint directory, so it survives executor loss.

    A checkpoint inherits its plan's size estimate, and joins multiply estimates. With iterative joins, the estimate's
    digit count would double until planning stalls. An excessive estimate is therefore reset to the actual size by
    writing the data to Parquet and reading it back.
    """
    spark = df.sparkSession
    get_checkpoint_dir(spark)
    if estimate_size_bytes(df) < _MAX_SIZE_ESTIMATE_BYTES:
        return df.checkpoint()
    path = make_temp_path(spark, "rows")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_and_count(
    df: DataFrame, condition: str = "true"
) -> tuple[DataFrame, int]:
    """Materialize ``df`` and return it with the number of rows matching ``condition``."""
    materialized = materialize(df)
    return materialized, collect_aggregates(materialized, f"count_if({condition})")[0]


def materialize_if_large(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame for reuse, unless it is small enough that recomputing is cheaper."""
    return df if is_small(df) else materialize(df)


def collect_aggregates(df: DataFrame, *agg_exprs: str) -> Row:
    """Evaluate SQL aggregates and return the result row. Small inputs are coalesced to avoid a shuffle."""
    return (df.coalesce(1) if is_small(df) else df).selectExpr(*agg_exprs).first()


def materialize_for_join(df: DataFrame) -> DataFrame | None:
    """Materialize a join input that is expected to be small, such as a list of hot keys. Return None if it is empty.

    A broadcast hint is added only if the actual row count is within ``BROADCAST_ROWS``.
    """
    spark = df.sparkSession
    max_rows = BROADCAST_ROWS.of(spark)
    arrow_table = df.limit(max_rows + 1).toArrow()
    if arrow_table.num_rows > max_rows:
        return materialize(df)
    return (
        broadcast(spark.createDataFrame(arrow_table)) if arrow_table.num_rows else None
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df`` without triggering a Spark job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_small(df: DataFrame) -> bool:
    """Return whether ``df`` is estimated to be small enough to process cheaply in a single task."""
    return estimate_size_bytes(df) <= SMALL_INPUT_BYTES.of(df.sparkSession)


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a scan of a few files to parallelize expensive per-row work. Large scans are returned unchanged.

    With ``keys``, this replaces the shuffle of a downstream grouping on those keys, and applies only to small inputs.
    """
    if df.isStreaming:
        return df
    spark = df.sparkSession
    size = estimate_size_bytes(df)
    parallelism = spark.sparkContext.defaultParallelism
    min_size, max_size = (
        (0, SMALL_INPUT_BYTES.of(spark))
        if keys
        else (_SHUFFLE_BYTES, parallelism * _ROW_GROUP_BYTES)
    )
    n_tasks = min(parallelism, size // _TASK_BYTES)
    return (
        df.repartition(n_tasks, *keys)
        if min_size <= size <= max_size and len(df.inputFiles()) < n_tasks
        else df
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions as concurrent Spark jobs, and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
