"""Helpers for joining narrow results back to wide document tables, regardless of their other columns."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from threadmill.session import BROADCAST_BYTES, materialize

MAX_ID = 2**63 - 1


def document_key() -> Column:
    """Return a key that identifies and orders documents by ``doc_id`` (nulls last), then by a hash of ``text``.

    Rows that match on both are treated as duplicate deliveries of the same document.
    """
    doc_id = coalesce(col("doc_id").cast("long"), lit(MAX_ID))
    return struct(doc_id.alias("id"), xxhash64("text").alias("text_hash"))


def draw(*keys: Column | str) -> Column:
    """Hash ``keys`` to a pseudorandom number in [0, 1) that is deterministic across task retries."""
    return shiftrightunsigned(xxhash64(*keys), 11) / float(2**53)


def materialize_for_join(df: DataFrame, row_bytes: int = 64) -> DataFrame:
    """Materialize fixed-width rows for a join, adding a broadcast hint only if they fit the broadcast threshold.

    Otherwise both sides of the join read directly from a shuffle, so Spark handles skewed keys automatically.
    """
    materialized_df = materialize(df)
    return (
        broadcast(materialized_df)
        if materialized_df.count() * row_bytes <= BROADCAST_BYTES.of(df.sparkSession)
        else materialized_df
    )


def repeated(df: DataFrame, key: str) -> DataFrame:
    """Return the values of a fixed-width ``key`` that occur in more than one row, materialized for a join."""
    return materialize_for_join(df.groupBy(key).count().filter("count > 1").select(key))


def apply_per_group(
    df: DataFrame, key: str, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply ``func`` to each group, which must be bounded in size. Unlike ``applyInArrow``, accepts bound methods."""
    return df.groupBy(key).applyInArrow(lambda group: func(group), schema)


def unused_column_name(df: DataFrame) -> str:
    """Return a name longer than any column name in ``df``, so it cannot collide."""
    return "_" * max(map(len, df.columns)) + "spare"


def join_lookup(
    docs_df: DataFrame, key: Column, lookup_df: DataFrame
) -> tuple[DataFrame, str]:
    """Left join ``key`` to the first column of ``lookup_df``, adding the other columns as a struct (null if unmatched).

    Returns the joined DataFrame and the name of the struct column, which does not collide with any in ``docs_df``.
    """
    lookup_col = unused_column_name(docs_df)
    key_col, *value_cols = lookup_df.columns
    packed_df = lookup_df.select(
        col(key_col).alias(f"{lookup_col}_key"), struct(*value_cols).alias(lookup_col)
    )
    return (
        docs_df.join(packed_df, key == col(f"{lookup_col}_key"), "left").drop(
            f"{lookup_col}_key"
        ),
        lookup_col,
    )
