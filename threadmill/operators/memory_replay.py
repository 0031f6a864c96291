"""Point-in-time memory search: each search sees the memories as they were when it ran.

Searches are numbered from newest to oldest within a namespace, so each version of a memory is valid for one range
of search numbers. The numbers are bucketed into periods, and a version is replicated only to the periods that its
range overlaps. A search is thus compared with roughly the memories of its own time, regardless of history length.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from threadmill.models.embedders import DEFAULT_EMBEDDER, Embedder
from threadmill.operators.memory import MEMORIES_PER_SEARCH
from threadmill.operators.nearest import nearest_in_cells
from threadmill.operators.ordered import OrderedGroups, lag_value, running_sum
from threadmill.session import (
    GROUP_ROWS,
    TILE_ROWS,
    is_small,
    materialize,
    materialize_if_large,
    materialize_for_join,
)

# SQL literal for an ordering value that sorts before any call.
MIN_ORDER_SENTINEL = f"{-(2**63) + 1}L"

_CELL_EXPR = "concat(period, ':', namespace) AS cell"


def search_as_of(
    searches: DataFrame,
    writes: DataFrame,
    order_columns: Sequence[str],
    embedder: Embedder = DEFAULT_EMBEDDER,
    k: int = MEMORIES_PER_SEARCH,
) -> DataFrame:
    """For each search, rank the memories in its namespace as of the time of that search.

    Searches have ``query_id``, writes have ``memory_key``, and both have ``namespace``, the ``text`` to embed,
    and the integer ``order_columns``, which define a total order over all calls. Any other columns of ``writes``
    are passed through to the hits.
    """
    extra_columns = [
        name
        for name in writes.columns
        if name not in {"namespace", "memory_key", "text", *order_columns}
    ]
    desc_order = [f"_back_{name}" for name in order_columns]
    calls = materialize_if_large(
        searches.selectExpr("namespace", "query_id", "text", *order_columns)
        .filter("namespace IS NOT NULL")
        .unionByName(writes, allowMissingColumns=True)
        .selectExpr(
            "*",
            *(f"~{name} AS {alias}" for name, alias in zip(order_columns, desc_order)),
        )
    )
    timelines = OrderedGroups(["namespace"], desc_order, like=calls)
    numbered = materialize(
        timelines.scan(
            _with_period_length(calls), moment=running_sum("int(query_id IS NOT NULL)")
        )
    )
    vector = embedder.embed("text")
    corpus = (
        _get_visible_versions(numbered.filter("query_id IS NULL"), desc_order)
        .withColumn("vector", vector)
        .selectExpr(
            "*",
            "explode(sequence(valid_from DIV period_length, moment DIV period_length)) AS period",
        )
        .selectExpr(
            _CELL_EXPR,
            "memory_key AS id",
            "vector",
            "valid_from",
            "valid_to",
            *extra_columns,
        )
    )
    queries = (
        numbered.filter("query_id IS NOT NULL")
        .withColumns({"vector": vector, "period": expr("moment DIV period_length")})
        .selectExpr(_CELL_EXPR, "query_id", "vector", "moment")
    )
    return nearest_in_cells(queries, corpus, k).withColumnRenamed("id", "memory_key")


def _get_visible_versions(writes: DataFrame, desc_order: Sequence[str]) -> DataFrame:
    """Return the versions visible to at least one search, each with its validity range of search numbers."""
    return (
        OrderedGroups(["namespace", "memory_key"], desc_order, like=writes)
        .scan(writes, replaced=lag_value("moment"))
        .selectExpr("*", "nvl(replaced, 0) + 1 AS valid_from", "moment + 1 AS valid_to")
        .filter("valid_from < valid_to")
    )


def _with_period_length(calls: DataFrame) -> DataFrame:
    """Add the number of searches per period. It grows with the key count, as each period replicates all live keys."""
    min_length = GROUP_ROWS.of(calls.sparkSession)
    max_length = TILE_ROWS.of(calls.sparkSession)
    key_counts = calls.groupBy("namespace").agg(
        expr("approx_count_distinct(memory_key) AS n_keys")
    )
    large_namespaces = (
        None
        if is_small(calls)
        else materialize_for_join(key_counts.filter(f"n_keys > {min_length}"))
    )
    if large_namespaces is None:
        return calls.selectExpr("*", f"{min_length} AS period_length")
    length_expr = f"least(nvl(n_keys, {min_length}), {max_length}) AS period_length"
    return calls.join(large_namespaces, "namespace", "left").selectExpr(
        "* EXCEPT (n_keys)", length_expr
    )
