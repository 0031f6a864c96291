"""Helpers for comparing a DataFrame with expected rows, ignoring row order."""

import contextlib
import io
import math
from datetime import UTC, datetime


def collect_rows(df):
    """Collect a DataFrame's rows as dicts, with timestamps normalized to UTC."""
    return [
        {name: _normalize_value(value) for name, value in row.items()}
        for row in df.toArrow().to_pylist()
    ]


def assert_rows(df, expected):
    """Assert that ``df`` matches ``expected`` (dicts or tuples, in column order), ignoring row order."""
    expected = list(expected)
    if expected and isinstance(expected[0], dict):
        assert df.columns == list(expected[0])
        expected = [row.values() for row in expected]
    expected_rows = sorted(
        (tuple(map(_normalize_value, row)) for row in expected), key=_sort_key
    )
    actual_rows = sorted(
        (tuple(row.values()) for row in collect_rows(df)), key=_sort_key
    )
    for got, want in zip(actual_rows, expected_rows):
        assert len(got) == len(want) and all(
            map(_values_equal, got, want)
        ), f"\nfound    {got}\nexpected {want}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def get_physical_plan(df):
    """Return a DataFrame's formatted physical plan as a string."""
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def job_name(value):
    """Return a job's name as its pytest ID, or an empty string for other parameters."""
    return getattr(value, "__name__", "")


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _sort_key(row):
    non_float_reprs = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_reprs, [value for value in row if isinstance(value, float)]


def _values_equal(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return (
            math.isclose(a, b, rel_tol=1e-10, abs_tol=1e-12)
            or math.isnan(a)
            and math.isnan(b)
        )
    return a == b
