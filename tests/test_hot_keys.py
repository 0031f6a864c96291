"""Chunked scans and salted lookups split hot keys and return the same results as plain windows and joins."""

import pytest

from tests.support.compare import assert_rows, get_physical_plan, collect_rows
from threadmill.operators.lookup import lookup
from threadmill.operators.ordered import (
    OrderedGroups,
    lead_value,
    lag_value,
    running_max,
    running_min,
    running_sum,
)

SCANS = {
    "total": running_sum("nvl(value, 0)"),
    "most": running_max("value"),
    "least": running_min("value"),
    "before": lag_value("value"),
    "after": lead_value("value"),
}


@pytest.fixture
def rows(spark):
    """Return skewed rows: a third have a null key, a third share one hot key, and half share one timestamp."""
    return spark.range(6_000).selectExpr(
        "CASE id % 3 WHEN 0 THEN NULL WHEN 1 THEN 'hot' ELSE string(id % 500) END AS key",
        "timestamp_micros(if(id % 2 = 0, 7, nullif(pmod(hash(id), 50), 0))) AS moment",
        "id",
        "nullif(pmod(hash(id, 1), 1000), pmod(hash(id, id % 2), 1000)) AS value",
    )


def reference_window_results(df):
    over_clause = "OVER (PARTITION BY key ORDER BY moment, id)"
    columns = [
        "sum(nvl(value, 0))",
        "max(value)",
        "min(value)",
        "lag(value)",
        "lead(value)",
    ]
    return [
        tuple(row)
        for row in df.selectExpr(
            "id", *(f"{column} {over_clause}" for column in columns)
        ).collect()
    ]


@pytest.mark.parametrize("sampled", ["true", "id < 900"])
def test_chunked_scans_match_plain_windows_regardless_of_sample(
    rows, tight_limits, sampled
):
    scanned_df = OrderedGroups(
        ["key"], ["moment", "id"], like=rows.filter(sampled)
    ).scan(rows, **SCANS)
    assert "_chunk" in get_physical_plan(
        scanned_df
    ) and "from_json" not in get_physical_plan(scanned_df)
    assert_rows(scanned_df.select("id", *SCANS), reference_window_results(rows))


def test_only_hot_keys_are_split_into_chunks(rows, tight_limits):
    chunks = (
        OrderedGroups(["key"], ["moment", "id"], like=rows)
        .with_chunk(rows)
        .groupBy("key", "_chunk")
        .count()
        .collect()
    )
    assert max(chunk["count"] for chunk in chunks) < 6_000 / 8
    assert sum(chunk.key not in (None, "hot") for chunk in chunks) == 500


def test_small_input_uses_single_window_without_join(rows):
    plan = get_physical_plan(
        OrderedGroups(["key"], ["moment", "id"], like=rows).scan(rows, **SCANS)
    )
    assert plan.count("Arguments: hashpartitioning") == 1 and "Join" not in plan


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookups_match_plain_joins(rows, tight_limits, how):
    lookup_df = rows.filter("id < 100").groupBy("key").count()
    joined_df = lookup(rows, lookup_df, "key", how)
    assert "_salt" in get_physical_plan(joined_df)
    assert_rows(joined_df, collect_rows(rows.join(lookup_df, "key", how)))
