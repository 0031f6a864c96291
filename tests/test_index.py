"""Lifecycle tests for a persisted vector index."""

import pytest

from tests.support import brute_force
from tests.support.compare import assert_rows, get_physical_plan
from tests.support.tables import Tables
from threadmill.models.embedders import EmbedderMismatch, HashingEmbedder, ModelEmbedder
from threadmill.operators.documents import diff_tables
from threadmill.operators.index import IndexNotReady, VectorIndex
from threadmill.plans import indexing, indexing_sql, retrieval


def documents(spark, *rows):
    return spark.createDataFrame(rows, "id BIGINT, content STRING")


def create_changes_df(spark, *rows):
    return spark.createDataFrame(
        rows, "id BIGINT, commit_version BIGINT, content STRING"
    )


def collect_contents(index):
    return dict(index.entries().select("id", "content").collect())


def test_late_changes_do_not_overwrite_newer_rows_or_restore_deleted_rows(
    spark, tmp_path
):
    index = VectorIndex(spark, tmp_path).sync(
        create_changes_df(spark, (1, 9, None), (2, 9, "new"))
    )
    assert collect_contents(
        index.sync(create_changes_df(spark, (1, 8, "late"), (2, 8, "late")))
    ) == {2: "new"}


def test_build_rejects_duplicate_primary_keys(spark, tmp_path):
    index = VectorIndex(spark, tmp_path)
    with pytest.raises(Exception, match="primary key is not unique: 1"):
        index.build(documents(spark, (1, "a"), (1, "b")))
    assert not index.exists()


def test_build_job_rejects_conflicting_content_for_same_id(spark, tmp_path):
    source_tables = Tables.write(
        tmp_path, kb_articles=[{"article_id": 1, "content": text} for text in "aab"]
    )
    with pytest.raises(Exception, match="primary key is not unique: 1"):
        indexing.index_build(spark, source_tables.folder)


def test_index_stays_consistent_across_sync_rebuild_and_search(spark, odd, tmp_path):
    indexing.index_sync(spark, odd.folder, tmp_path)
    assert_rows(
        indexing.index_build(spark, odd.folder, tmp_path),
        odd.sql(indexing_sql.BUILT_INDEX_SQL),
    )
    assert_rows(
        indexing.index_sync(spark, odd.folder, tmp_path),
        odd.sql(indexing_sql.SYNCED_INDEX_SQL),
    )
    expected = list(brute_force.synced_index_search(odd))
    assert_rows(
        retrieval.synced_index_search(spark, odd.folder, folder=tmp_path), expected
    )
    hits_df = retrieval.retrieve_topk(spark, odd.folder, folder=tmp_path)
    assert_rows(hits_df, [row[:-1] for row in expected])
    assert "kb_articles" not in get_physical_plan(hits_df)
    results_df = retrieval.similarity_search(spark, odd.folder, folder=tmp_path).drop(
        "content"
    )
    assert_rows(
        results_df,
        brute_force.build_article_corpus(odd, synced=True).best(retrieval.SAMPLE_QUERY),
    )


def test_retriever_raises_until_index_is_ready(spark, tmp_path):
    index = VectorIndex(spark, tmp_path)
    source_df = documents(spark, (1, "a"), (2, "b"))
    with pytest.raises(IndexNotReady, match="no index"):
        index.retriever()
    with pytest.raises(IndexNotReady, match="'n_missing': 1"):
        index.build(source_df.filter("id = 1")).retriever(source_df)
    assert (
        index.build(source_df).retriever(source_df).search_text("b", k=1).first().id
        == 2
    )


def test_embedder_migration(spark, tmp_path):
    source_df = documents(spark, (1, "a"), (2, "b"))
    VectorIndex(spark, tmp_path).build(source_df)
    new_index = VectorIndex(spark, tmp_path, HashingEmbedder(width=16))
    assert new_index.status(source_df).first().n_stale == 2
    for operation in (
        new_index.retriever,
        lambda: new_index.sync(create_changes_df(spark, (3, 1, "c"))),
    ):
        with pytest.raises(EmbedderMismatch):
            operation()

    wrong_dim_embedder = ModelEmbedder(
        "short", 4, lambda: lambda texts: [[1.0]] * len(texts)
    )
    with pytest.raises(Exception, match="must return 4 finite numbers"):
        VectorIndex(spark, tmp_path, wrong_dim_embedder).reembed()
    assert VectorIndex(spark, tmp_path).status(source_df).first().ready

    assert (
        new_index.reembed().retriever(source_df).search_text("b", k=1).first().id == 2
    )
    with pytest.raises(EmbedderMismatch, match="hashing-md5/16"):
        VectorIndex(spark, tmp_path).retriever()


def test_open_index_detects_embedder_migration(spark, tmp_path):
    index = VectorIndex(spark, tmp_path).build(documents(spark, (1, "a")))
    VectorIndex(spark, tmp_path, HashingEmbedder(digest="sha256")).reembed()
    with pytest.raises(EmbedderMismatch):
        index.retriever()


def test_diff_tables_supports_composite_keys_and_null_values(spark):
    schema = "a INT, b INT, x STRING"
    old_df = spark.createDataFrame([(1, 1, None), (1, 2, None), (1, 3, None)], schema)
    new_df = spark.createDataFrame([(1, 1, None), (1, 2, "set"), (2, 3, None)], schema)
    expected = [
        (1, 2, "update", None, "set"),
        (1, 3, "delete", None, None),
        (2, 3, "insert", None, None),
    ]
    assert_rows(diff_tables(old_df, new_df, ["a", "b"]), expected)
