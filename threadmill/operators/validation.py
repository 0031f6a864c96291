"""Validate rows against a declared schema. Parquet doesn't enforce required fields, so they are checked on load."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame


def with_rejection_reasons(
    df: DataFrame, constraints: Mapping[str, str] | None = None
) -> DataFrame:
    """Add ``reasons``: the row's comma-separated validation errors in column order, or empty for a valid row.

    All columns are required, and a null is reported as ``null_<column>``. ``constraints`` maps columns to SQL
    predicates, and a violation is reported as ``bad_<column>``.
    """
    constraints = constraints or {}
    reason_exprs = [
        f"""CASE WHEN {name} IS NULL THEN 'null_{name}'
            WHEN ({constraints.get(name, "true")}) IS NOT TRUE THEN 'bad_{name}' END"""
        for name in df.columns
    ]
    return df.selectExpr("*", f"concat_ws(',', {', '.join(reason_exprs)}) AS reasons")


def filter_valid_rows(
    df: DataFrame, constraints: Mapping[str, str] | None = None
) -> DataFrame:
    """Return the valid rows, using plain filters that allow predicate pushdown."""
    conditions = [
        *(f"{name} IS NOT NULL" for name in df.columns),
        *(constraints or {}).values(),
    ]
    return df.filter(" AND ".join(f"({condition})" for condition in conditions))


def get_rejected_rows(
    df: DataFrame, constraints: Mapping[str, str] | None = None
) -> DataFrame:
    """Return the invalid rows with their original values and rejection ``reasons``."""
    return with_rejection_reasons(df, constraints).filter("reasons <> ''")


def require_no_nulls(df: DataFrame, columns: Sequence[str]) -> None:
    """Raise ``ValueError`` with per-column null counts if any of the columns contains a null."""
    null_counts = (
        df.selectExpr(*(f"count_if({name} IS NULL) AS {name}" for name in columns))
        .first()
        .asDict()
    )
    if any(null_counts.values()):
        raise ValueError(
            f"Required fields hold nulls: { {name: n for name, n in null_counts.items() if n} }"
        )
