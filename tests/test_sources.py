"""Tests for persisted tables, catalog tables, the shared checkpoint directory and the CLI."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.support.compare import assert_rows
from threadmill.__main__ import main
from threadmill.plans import indexing, sales
from threadmill.session import (
    estimate_size_bytes,
    materialize,
    make_temp_path,
    get_checkpoint_dir,
)
from threadmill.sources.saved import AppendOnlyTable, UpsertTable


@pytest.fixture
def table(spark, tmp_path):
    return UpsertTable(spark, tmp_path / "odd name", "id BIGINT, value STRING", ["id"])


def values(spark, id_range, value_expr):
    return spark.range(*id_range).selectExpr("id", f"{value_expr} AS value")


def test_upserts_are_last_write_wins_and_readers_keep_their_snapshot(spark, table):
    assert not table.exists() and table.read().isEmpty()
    table.upsert(values(spark, (0, 3), "'a'"))
    snapshot_df = table.read()
    table.upsert(values(spark, (1, 4), "'b'"))
    table.upsert(values(spark, (2, 3), "'c'"))
    expected = [(0, "a"), (1, "b"), (2, "c"), (3, "b")]
    assert_rows(table.read(), expected)
    table.compact()
    assert len(table.live_folders()) == 1
    assert_rows(table.read(), expected)
    assert_rows(snapshot_df, [(0, "a"), (1, "a"), (2, "a")])


@pytest.mark.parametrize(("n_rows", "n_folders"), [(100_000, 3), (10, 2)])
def test_compaction_merges_deltas_and_rewrites_base_only_when_sizes_are_comparable(
    spark, tmp_path, n_rows, n_folders
):
    table = UpsertTable(spark, tmp_path, "id BIGINT, value STRING", ["id"], max_parts=2)
    table.upsert(values(spark, (0, n_rows), "'old'"))
    for i in range(4):
        table.upsert(values(spark, (i, 4), f"'{i}'"))
    assert len(table.live_folders()) == n_folders
    assert_rows(
        table.read().groupBy("value").count(),
        [("old", n_rows - 4), *((str(n), 1) for n in range(4))],
    )


def test_append_only_table_bounds_folder_count_without_losing_rows(spark, tmp_path):
    log_table = AppendOnlyTable(spark, tmp_path, "id BIGINT, value STRING", max_parts=2)
    log_table.append(values(spark, (0, 100_000), "'old'"))
    for _ in range(7):
        log_table.append(values(spark, (0, 1), "'new'"))
        assert len(log_table.live_folders()) <= 3
    reopened_table = AppendOnlyTable(spark, tmp_path, "id BIGINT, value STRING")
    assert_rows(
        reopened_table.read().groupBy("value").count(), [("old", 100_000), ("new", 7)]
    )


def test_point_lookup_scans_small_fraction_of_large_table(spark, table):
    table.upsert(
        spark.range(0, 400_000, 1, 4).selectExpr(
            "id * 7919 % 400000 AS id", "md5(string(id)) AS value"
        )
    )
    matched_df = table.matching(spark.range(1234, 1235))
    assert len(matched_df.collect()) == 1
    scans = (
        matched_df._jdf.queryExecution()
        .executedPlan()
        .executedPlan()
        .plan()
        .collectLeaves()
    )
    assert 0 < scans.head().metrics().apply("numOutputRows").value() < 8_000


def test_failed_write_leaves_table_unchanged(spark, table):
    table.upsert(values(spark, (0, 1), "'a'"))
    with pytest.raises(Exception, match="lost"):
        table.replace(values(spark, (0, 9), "if(id = 8, raise_error('lost'), 'b')"))
    assert_rows(table.read(), [(0, "a")])
    table.upsert(values(spark, (1, 2), "'c'"))
    assert_rows(table.read(), [(0, "a"), (1, "c")])


def test_upsert_casts_rows_to_declared_schema(spark, table):
    table.upsert(spark.sql("SELECT 7 AS value, 1S AS id"))
    assert_rows(table.read(), [(1, "7")])


def test_load_overwrites_table_and_quarantines_rejects(spark, odd, sample):
    indexing.documents_load(spark, sample.folder, "loads.documents")
    loaded_df = indexing.documents_load(spark, odd.folder, "loads.documents")
    table_dir = Path(loaded_df.inputFiles()[0].removeprefix("file://")).parent
    assert table_dir.is_relative_to(
        spark.conf.get("spark.sql.warehouse.dir").removeprefix("file:")
    )
    assert len(list(table_dir.glob("*.parquet"))) == len(loaded_df.inputFiles())
    articles = odd.distinct("kb_articles", "article_id")
    assert (
        loaded_df.count()
        == spark.table("loads.documents").count()
        == sum(row["content"] is not None for row in articles)
    )
    rejected = [
        (row["article_id"], None, "null_content")
        for row in articles
        if row["content"] is None
    ]
    assert_rows(spark.table("loads.documents_rejects"), rejected)


def test_loaded_and_rejected_sales_counts_sum_to_input_count(spark, odd, caplog):
    caplog.set_level("INFO", "threadmill")
    for _ in range(2):
        n_loaded = sales.sales_load(spark, odd.folder, "loads.sales").count()
        assert n_loaded + spark.table("loads.sales_rejects").count() == len(
            odd.rows("sales_raw")
        )
    assert f"Wrote {n_loaded} sales" in caplog.text
    assert not spark.table("loads.sales_rejects").filter("isnan(unit_price)").isEmpty()


def test_size_estimates_stay_bounded_across_iterative_joins(spark):
    df = spark.range(3)
    for _ in range(7):
        df = materialize(df.join(df, "id").join(df, "id"))
    assert df.count() == 3 and estimate_size_bytes(df).bit_length() <= 512


def test_temp_paths_are_unique_and_under_checkpoint_dir(spark):
    assert make_temp_path(spark, "a") != make_temp_path(spark, "a")
    assert make_temp_path(spark, "a").startswith(get_checkpoint_dir(spark))


def test_cluster_requires_explicit_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_cli_runs_job(spark, odd, tmp_path, monkeypatch):
    monkeypatch.setattr("threadmill.__main__.build_session", lambda: spark)
    main(
        [
            "indexing.index_build",
            odd.folder,
            "--folder",
            f"{tmp_path}/index",
            "--output",
            f"{tmp_path}/result",
        ]
    )
    assert Path(tmp_path, "index", "entries").is_dir()
    assert (
        spark.read.parquet(f"{tmp_path}/result").count()
        == indexing.load_articles(spark, odd.folder).count()
    )
    with pytest.raises(SystemExit):
        main(["indexing.no_such_job", odd.folder])
