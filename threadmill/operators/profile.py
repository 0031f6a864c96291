"""Table profiling: row counts and column statistics for arbitrary tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame

from threadmill.functions.text import sql_literal


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each column's data type and exact row, null and distinct counts, scanning each table once."""
    return reduce(
        DataFrame.unionByName, (_profile_table(name, df) for name, df in tables.items())
    )


def count_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table with its row count in ``n_rows``."""
    counts = (
        df.selectExpr(f"{sql_literal(name)} AS table_name", "count(*) AS n_rows")
        for name, df in tables.items()
    )
    return reduce(DataFrame.unionByName, counts)


def _profile_table(table_name: str, df: DataFrame) -> DataFrame:
    stats_exprs = [
        f"""struct(
            {sql_literal(field.name)} AS column_name, {sql_literal(field.dataType.simpleString())} AS data_type,
            count(*) AS n_rows, count(*) - count(c{i}) AS n_nulls, count(DISTINCT c{i}) AS n_distinct)"""
        for i, field in enumerate(df.schema)
    ]
    return (
        df.toDF(*(f"c{i}" for i in range(len(stats_exprs))))
        .selectExpr(f"array({', '.join(stats_exprs)}) AS profile")
        .selectExpr(f"{sql_literal(table_name)} AS table_name", "inline(profile)")
    )
