"""Reconstruct the span tree of each trace.

A span's ancestor chain is the path from its highest known ancestor down to the span itself. Prepending
the chain of that ancestor's parent doubles its length (pointer jumping), so the number of iterations is
logarithmic in the tree depth. Nearly all traces are small enough to be collected into a single row and
resolved with array functions. Only large traces need a self-join per iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from threadmill.operators.lookup import lookup
from threadmill.operators.traces import TOTAL_TOKENS_EXPR
from threadmill.session import (
    GROUP_ROWS,
    materialize_and_count,
    materialize_for_join,
    spread,
)


def build_span_trees(spans: DataFrame) -> DataFrame:
    """Compute each span's root, depth, path, descendant count and subtree token total.

    A span whose parent isn't in its trace is a root, and its tree is ``orphaned`` if its parent id is not null.
    For spans whose ancestors contain a cycle, all columns except ``span_id`` are null.
    """
    spans = spans.selectExpr(
        "request_id", "span_id", "parent_span_id", "span_name", TOTAL_TOKENS_EXPR
    )
    trace_sizes = spans.groupBy("request_id").count()
    large_traces = materialize_for_join(
        trace_sizes.filter(f"count > {GROUP_ROWS.of(spans.sparkSession)}")
    )
    if large_traces is None:
        return _resolve_ancestors_with_arrays(spread(spans, "request_id"))
    small_trees = _resolve_ancestors_with_arrays(
        spans.join(large_traces, "request_id", "left_anti")
    )
    return small_trees.unionByName(
        _resolve_ancestors_with_joins(
            spans.join(large_traces, "request_id", "left_semi")
        )
    )


def _resolve_ancestors_with_arrays(spans: DataFrame) -> DataFrame:
    """Resolve ancestors by collecting each trace into an array.

    Chains hold indices into that array, and a missing parent has index -1.
    """
    parents_sql = (
        "transform(trace, s -> int(nvl(array_position(ids, s.parent_span_id), 0)) - 1)"
    )
    chains_sql = """aggregate(
        sequence(0, floor(log2(size(trace)))),
        transform(trace, (s, i) -> array(i)),
        (known, step) -> transform(known, c -> if(parents[c[0]] < 0, c, concat(known[parents[c[0]]], c))))"""
    subtrees_sql = "transform(trace, (s, i) -> filter(trace, (below, j) -> array_contains(chains[j], i)).tokens)"
    tree_fields_sql = """struct(
        ids[c[0]] AS top_span_id,
        size(c) - 1 AS depth,
        array_join(transform(c, j -> trace[j].span_name), '/') AS span_path,
        trace[c[0]].parent_span_id IS NOT NULL AS orphaned,
        size(subtrees[i]) - 1L AS n_descendants,
        aggregate(subtrees[i], 0L, (total, tokens) -> total + tokens) AS subtree_tokens)"""
    row_sql = f"struct(ids[i] AS span_id, if(parents[c[0]] < 0, {tree_fields_sql}, NULL) AS place)"
    return (
        spans.groupBy("request_id")
        .agg(
            expr(
                "collect_set(struct(span_id, parent_span_id, span_name, tokens)) AS trace"
            )
        )
        .selectExpr("trace", "trace.span_id AS ids")
        .selectExpr("*", f"{parents_sql} AS parents")
        .selectExpr("*", f"{chains_sql} AS chains")
        .selectExpr("*", f"{subtrees_sql} AS subtrees")
        .selectExpr(f"inline(transform(chains, (c, i) -> {row_sql}))")
        .selectExpr("span_id", "place.*")
    )


def _resolve_ancestors_with_joins(spans: DataFrame) -> DataFrame:
    """Resolve ancestors with iterative self-joins.

    ``above`` is the parent id of a chain's first span. A chain is ``open`` until that parent is known to be absent.
    """
    initial_chains = spans.distinct().selectExpr(
        "request_id",
        "span_id",
        "tokens",
        "array(span_id) AS chain",
        "span_name AS span_path",
        "parent_span_id AS above",
        "parent_span_id IS NOT NULL AS open",
    )
    (chains, n_open), prev_n_open = materialize_and_count(initial_chains, "open"), None
    # Each iteration resolves at least the open chain nearest to a root. If none is resolved, only cycles remain.
    while n_open and n_open != prev_n_open:
        (chains, n_open), prev_n_open = (
            materialize_and_count(_double_ancestor_chains(chains), "open"),
            n_open,
        )
    resolved_chains = chains.filter("NOT open")
    subtree_totals = (
        resolved_chains.selectExpr("explode(chain) AS span_id", "tokens")
        .groupBy("span_id")
        .agg(
            expr("count(*) - 1 AS n_descendants"), expr("sum(tokens) AS subtree_tokens")
        )
    )
    span_paths = resolved_chains.selectExpr(
        "span_id",
        "chain[0] AS top_span_id",
        "size(chain) - 1 AS depth",
        "span_path",
        "above IS NOT NULL AS orphaned",
    )
    return span_paths.join(subtree_totals, "span_id").unionByName(
        chains.filter("open").selectExpr("span_id"), True
    )


def _double_ancestor_chains(chains: DataFrame) -> DataFrame:
    join_key = "struct(request_id, {} AS span_id) AS link"
    ancestors = chains.selectExpr(
        join_key.format("span_id"), "struct(chain, span_path, above, open) AS upper"
    )
    extended = lookup(
        chains.filter("open").selectExpr("*", join_key.format("above")),
        ancestors,
        "link",
    ).selectExpr(
        "request_id",
        "span_id",
        "tokens",
        "concat(nvl(upper.chain, array()), chain) AS chain",
        "concat_ws('/', upper.span_path, span_path) AS span_path",
        "if(upper IS NULL, above, upper.above) AS above",
        "nvl(upper.open, false) AS open",
    )
    return extended.unionByName(chains.filter("NOT open"))
