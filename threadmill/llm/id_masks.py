"""Filter wide document rows by a large set of ids, avoiding a shuffle of their text where possible.

Each block of 64 consecutive ids shares one bitmask. With dense ids, the masks for tens of millions of documents are
small enough to broadcast, regardless of how many of those ids are in the set.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    shiftright,
)

from threadmill.llm.joins import join_lookup, materialize_for_join
from threadmill.session import BROADCAST_BYTES

_MASK_ROW_BYTES = 64


def exclude_ids(df: DataFrame, key: Column, ids_df: DataFrame) -> DataFrame:
    """Return exactly the rows whose integer ``key`` is null or absent from the single-column ``ids_df``."""
    masks_df = _build_masks(ids_df, _block_index(ids_df[0]))
    return _filter_by_masks(
        df,
        key,
        _block_index(key),
        materialize_for_join(masks_df, _MASK_ROW_BYTES),
        is_set=False,
    )


def prefilter_by_ids(df: DataFrame, key: Column, ids_df: DataFrame) -> DataFrame:
    """Prefilter ``df`` for a join, keeping every row whose integer ``key`` is in the single-column ``ids_df``.

    Masks are merged into few enough buckets to broadcast, so ``df`` is never shuffled. The result may include false
    positives, but only from bucket collisions.
    """
    n_masks = max(1, BROADCAST_BYTES.of(df.sparkSession) // _MASK_ROW_BYTES)
    masks_df = _build_masks(ids_df, pmod(_block_index(ids_df[0]), n_masks))
    return _filter_by_masks(
        df, key, pmod(_block_index(key), n_masks), broadcast(masks_df), is_set=True
    )


def _block_index(key: Column) -> Column:
    return shiftright(key.cast("long"), 6)


def _bit_mask(key: Column) -> Column:
    return call_function(
        "shiftleft", lit(1).cast("long"), key.cast("long").bitwiseAND(63).cast("int")
    )


def _build_masks(ids_df: DataFrame, block: Column) -> DataFrame:
    return ids_df.groupBy(block.alias("block")).agg(
        bit_or(_bit_mask(ids_df[0])).alias("mask")
    )


def _filter_by_masks(
    df: DataFrame, key: Column, block: Column, masks_df: DataFrame, is_set: bool
) -> DataFrame:
    joined_df, lookup_col = join_lookup(df, block, masks_df)
    is_match = coalesce(col(lookup_col)["mask"].bitwiseAND(_bit_mask(key)), lit(0)) != 0
    return joined_df.filter(is_match == is_set).drop(lookup_col)
