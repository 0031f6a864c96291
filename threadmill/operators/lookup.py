"""Many-to-one joins that handle key skew on the left side.

Spark only splits a skewed join automatically if both sides come directly from a shuffle. The lookup tables used
here are mostly aggregates on the join key, such as one history per thread, so hot keys are salted instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc
from pyspark.sql.types import AtomicType

from threadmill.session import (
    BROADCAST_ROWS,
    CHUNK_ROWS,
    is_small,
    materialize_for_join,
    get_shuffle_partitions,
)

_SAMPLES_PER_PARTITION = 50


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "left",
    like: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup table with few rows per ``key``. ``how`` is inner, left, left_semi or left_anti.

    Rows with a hot key are salted by hash, and the matching lookup rows are replicated for each salt value.
    ``like`` is a cheaper DataFrame with a similar key distribution, sampled instead of ``df``.
    """
    hot_keys = _find_hot_keys(df if like is None else like, key)
    if hot_keys is None:
        return df.join(lookup_df, key, how)
    hash_columns = (
        f"`{field.name}`"
        for field in df.schema
        if isinstance(field.dataType, AtomicType)
    )
    salted_df = df.join(hot_keys, key, "left").selectExpr(
        "* EXCEPT (_parts)",
        f"nvl2(_parts, pmod(hash({', '.join(hash_columns)}), _parts), 0) AS _salt",
    )
    replicated_df = lookup_df.join(hot_keys, key, "left").selectExpr(
        "* EXCEPT (_parts)", "explode(sequence(0, nvl(_parts, 1) - 1)) AS _salt"
    )
    return salted_df.join(replicated_df, [key, "_salt"], how).drop("_salt")


def skew_safe_semi_join(left_df: DataFrame, right_df: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``left_df`` whose key exists in ``right_df``. Either side may be skewed."""
    return lookup(left_df, right_df.selectExpr(key).distinct(), key, "left_semi")


def _find_hot_keys(df: DataFrame, key: str) -> DataFrame | None:
    """Find the hottest keys by sampling, up to the broadcast limit. ``_parts`` is each key's number of salt buckets."""
    if is_small(df):
        return None
    spark = df.sparkSession
    rows_per_bucket = CHUNK_ROWS.of(spark)
    samples_per_bucket = min(_SAMPLES_PER_PARTITION, rows_per_bucket)
    key_counts = (
        df.selectExpr(key)
        .sample(samples_per_bucket / rows_per_bucket, seed=0)
        .groupBy(key)
        .count()
    )
    hot_keys = (
        key_counts.filter(f"count > {samples_per_bucket}")
        .orderBy(desc("count"))
        .limit(BROADCAST_ROWS.of(spark))
    )
    n_buckets_expr = f"int(least(ceil(count / {samples_per_bucket}), {4 * get_shuffle_partitions(spark)})) AS _parts"
    return materialize_for_join(hot_keys.selectExpr(key, n_buckets_expr))
