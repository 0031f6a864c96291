"""Compute the connected components of a graph using only joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest, least

from threadmill.llm.joins import materialize_for_join
from threadmill.session import materialize, materialize_and_count


def connected_components(df: DataFrame) -> DataFrame:
    """Map each non-root ``id`` to its ``root``, the minimum id in its connected component.

    ``df`` is an edge list with two id columns. Each iteration links a node's smaller neighbors to the smallest
    one, then applies pointer jumping. The loop ends when every component is a star graph.
    """
    id_cols = df.columns
    edges_df = materialize(
        df.select(greatest(*id_cols).alias("id"), least(*id_cols).alias("root")).filter(
            "id != root"
        )
    )
    while True:
        parents_df = materialize_for_join(
            edges_df.groupBy("id").agg(F.min("root").alias("parent"))
        )
        updated_edges_df = (
            edges_df.join(parents_df, "id")
            .join(parents_df.toDF("parent", "grandparent"), "parent", "left")
            .selectExpr(
                "if(root = parent, id, root) AS id",
                "nvl(grandparent, parent) AS root",
                "root AS before",
            )
            .groupBy("id", "root")
            .agg(expr("any(root != before) AS moved"))
        )
        edges_df, n_changed = materialize_and_count(updated_edges_df, "moved")
        if not n_changed:
            return edges_df.drop("moved")
