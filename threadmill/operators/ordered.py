"""Skew-safe window functions: running aggregates, lag and lead over ordered groups of any size.

A regular window sends each key to one task, and one shared thread or service account can make up a third of
a log. :class:`OrderedGroups` detects these hot keys by sampling and range-partitions their rows into chunks.
The window is evaluated per chunk, then combined with values carried over from the key's other chunks using one
summary row per chunk. Other keys are not split, and the rows are still shuffled only once.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, from_json, get, lit, struct, when

from threadmill.functions.times import to_json_micros
from threadmill.session import CHUNK_ROWS, is_small, get_shuffle_partitions

_SAMPLES_PER_CHUNK = 50


@dataclass(frozen=True)
class ChunkedWindowExpr:
    """A window expression that can be evaluated over a group in chunks. All fields are SQL templates."""

    value: str
    within_chunk: str
    summary: str
    across_chunks: str
    combined: str


def _running_aggregate(
    agg_func: str, value: str, combine_expr: str
) -> ChunkedWindowExpr:
    frame = "OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND %s)"
    agg_expr = agg_func + "({value})"
    return ChunkedWindowExpr(
        value,
        f"{agg_expr} {frame % 'CURRENT ROW'}",
        agg_expr,
        f"{agg_expr} {frame % '1 PRECEDING'}",
        combine_expr,
    )


def _adjacent_value(
    offset_func: str, boundary_func: str, value: str
) -> ChunkedWindowExpr:
    # Wrap the value in a struct to distinguish a null in the adjacent row from a missing row.
    offset_expr = offset_func + "({value}) OVER ({window})"
    return ChunkedWindowExpr(
        f"struct({value} AS it)",
        offset_expr,
        boundary_func + "({value}, {order})",
        offset_expr,
        "coalesce({own}, {other}).it",
    )


def running_sum(value: str) -> ChunkedWindowExpr:
    """Build a running sum of a non-null value, including the current row. ``running_sum("1")`` numbers the rows."""
    return _running_aggregate("sum", value, "{own} + coalesce({other}, 0)")


def running_max(value: str) -> ChunkedWindowExpr:
    """Build a running maximum that includes the current row and ignores nulls."""
    return _running_aggregate("max", value, "greatest({own}, {other})")


def running_min(value: str) -> ChunkedWindowExpr:
    """Build a running minimum that includes the current row and ignores nulls."""
    return _running_aggregate("min", value, "least({own}, {other})")


def lag_value(value: str) -> ChunkedWindowExpr:
    """Build an expression for the previous row's value, which is null for a group's first row."""
    return _adjacent_value("lag", "max_by", value)


def lead_value(value: str) -> ChunkedWindowExpr:
    """Build an expression for the next row's value, which is null for a group's last row."""
    return _adjacent_value("lead", "min_by", value)


class OrderedGroups:
    """A skew-safe window, partitioned by the ``keys`` columns and sorted by the ``order`` columns, ascending.

    ``like`` is sampled to detect hot keys. It only affects load balancing, never the result, so it can be any
    cheap DataFrame with a similar distribution of keys and order values, such as a log before deduplication.
    """

    def __init__(self, keys: Sequence[str], order: Sequence[str], like: DataFrame):
        self._keys = ", ".join(keys)
        self._order = ", ".join(order)
        self._key_hash = f"xxhash64({self._keys})"
        self._place = f"struct({self._key_hash} AS _key_hash, {self._order})"
        sort_keys = like.selectExpr(f"{self._place} AS place")
        self._place_type = sort_keys.schema["place"].dataType
        self._cuts = "[]" if is_small(like) else _compute_chunk_boundaries(sort_keys)
        boundary_hashes = [
            f"{boundary['_key_hash']}L" for boundary in json.loads(self._cuts)
        ]
        self._n_cuts = len(boundary_hashes)
        self._is_hot = (
            f"{self._key_hash} IN ({', '.join(dict.fromkeys(boundary_hashes))})"
        )

    def scan(self, rows: DataFrame, **exprs: ChunkedWindowExpr) -> DataFrame:
        """Add one column per window expression. The order values must be unique within each group of ``rows``."""
        if not self._n_cuts:
            window = f"PARTITION BY {self._keys} ORDER BY {self._order}"
            return rows.selectExpr(
                "*",
                *(
                    _window_column_sql(name, expr, window, "NULL")
                    for name, expr in exprs.items()
                ),
            )
        chunked = self.with_chunk(rows)
        carryover = self._carried(chunked.filter(self._is_hot), exprs)
        window = f"PARTITION BY _chunk ORDER BY {self._order}"
        columns = (
            _window_column_sql(name, expr, window, f"_carried_{name}")
            for name, expr in exprs.items()
        )
        return chunked.join(carryover, "_chunk", "left").selectExpr(
            *(f"`{name}`" for name in rows.columns), *columns
        )

    def with_chunk(self, rows: DataFrame) -> DataFrame:
        """Add ``_chunk``: the group key and, for hot keys, a chunk index found by binary search of the boundaries."""
        boundaries = from_json(
            lit(self._cuts), f"ARRAY<{self._place_type.simpleString()}>"
        )
        sort_key = F.expr(self._place)
        strides = lit(
            [1 << power for power in reversed(range(self._n_cuts.bit_length()))]
        )
        insertion_point = aggregate(
            strides,
            lit(0),
            lambda n, stride: when(
                get(boundaries, n + stride - 1) <= sort_key, n + stride
            ).otherwise(n),
        )
        chunk_index = (
            when(F.expr(self._is_hot), insertion_point).otherwise(0).alias("number")
        )
        return rows.withColumn(
            "_chunk", struct(F.expr(f"struct({self._keys}) AS owner"), chunk_index)
        )

    def _carried(
        self, chunked: DataFrame, exprs: dict[str, ChunkedWindowExpr]
    ) -> DataFrame:
        """For each chunk and window expression, compute the value carried over from the group's other chunks."""
        order = f"struct({self._order})"
        window = "PARTITION BY _chunk.owner ORDER BY _chunk.number"
        summaries = [
            F.expr(expr.summary.format(value=expr.value, order=order)).alias(name)
            for name, expr in exprs.items()
        ]
        carryover_exprs = [
            f"{expr.across_chunks.format(value=name, window=window)} AS _carried_{name}"
            for name, expr in exprs.items()
        ]
        return (
            chunked.groupBy("_chunk")
            .agg(*summaries)
            .selectExpr("_chunk", *carryover_exprs)
        )


def _window_column_sql(
    name: str, expr: ChunkedWindowExpr, window: str, carryover_expr: str
) -> str:
    within_chunk_expr = expr.within_chunk.format(value=expr.value, window=window)
    return (
        f"{expr.combined.format(own=within_chunk_expr, other=carryover_expr)} AS {name}"
    )


def _compute_chunk_boundaries(sort_keys: DataFrame) -> str:
    """Return chunk boundaries for large groups as a sorted JSON array, at most about four per shuffle partition."""
    spark = sort_keys.sparkSession
    n_rows = sort_keys.count()
    chunk_rows = max(
        CHUNK_ROWS.of(spark), n_rows // (4 * get_shuffle_partitions(spark))
    )
    if n_rows <= chunk_rows:
        return "[]"
    samples_per_chunk = min(_SAMPLES_PER_CHUNK, chunk_rows)
    return (
        sort_keys.sample(samples_per_chunk / chunk_rows, seed=0)
        .selectExpr(
            "place",
            "row_number() OVER (PARTITION BY place._key_hash ORDER BY place) AS n",
        )
        .filter(f"n % {samples_per_chunk} = 0")
        .selectExpr(to_json_micros("sort_array(collect_set(place))"))
        .first()[0]
    )
