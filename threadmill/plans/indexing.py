"""Jobs that load and embed the knowledge base, and sync its index with the change feed."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from threadmill.functions.text import words
from threadmill.functions.vectors import to_dense_array, format_sparse_vector, norm_sq
from threadmill.models.embedders import DEFAULT_EMBEDDER, Embedder, HashingEmbedder
from threadmill.operators import documents
from threadmill.operators.cells import CENTROIDS_SCHEMA, fit_cells
from threadmill.operators.index import VectorIndex
from threadmill.operators.retrieval import Retriever
from threadmill.session import make_temp_path, spread
from threadmill.sources.saved import AppendOnlyTable
from threadmill.sources.tables import (
    DEFAULT_DATABASE,
    read_table,
    replace_table,
    stream_table,
)
from threadmill.streaming.stores import sync_index

SHA256_EMBEDDER = HashingEmbedder(digest="sha256")


def load_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the exported knowledge base snapshot, one row per ``id``."""
    return documents.extract_valid_documents(read_table(spark, data_dir, "kb_articles"))


def load_article_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the knowledge base changes logged since the snapshot."""
    return documents.parse_change_feed(read_table(spark, data_dir, "kb_changes"))


def get_or_build_article_index(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    embedder: Embedder = DEFAULT_EMBEDDER,
) -> VectorIndex:
    """Return the index saved in ``folder``, building it from the snapshot if it does not exist."""
    index = VectorIndex(spark, folder or make_temp_path(spark, "index"), embedder)
    return index if index.exists() else index.build(load_articles(spark, data_dir))


def load_current_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the knowledge base with all changes applied."""
    return documents.apply_change_log(
        load_articles(spark, data_dir), load_article_changes(spark, data_dir)
    )


def build_article_retriever(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> Retriever:
    """Return a retriever over the index in ``folder``, without syncing it.

    If no folder is given, the snapshot is embedded at scan time.
    """
    return (
        get_or_build_article_index(spark, data_dir, folder).retriever()
        if folder
        else Retriever.over(load_articles(spark, data_dir))
    )


def _list_index_entries(index: VectorIndex, *columns: str) -> DataFrame:
    """Return the index entries with each vector's squared norm and, for hashed vectors, its components as text."""
    return index.entries().selectExpr(
        "id AS article_id",
        *columns,
        "content_hash",
        f"bigint({norm_sq('vector')}) AS norm_sq",
        f"{format_sparse_vector('vector')} AS entries",
    )


def documents_load(
    spark: SparkSession, data_dir: str, table: str = f"{DEFAULT_DATABASE}.documents"
) -> DataFrame:
    """Overwrite ``table`` with the article snapshot and read it back. Invalid rows go to ``<table>_rejects``."""
    replace_table(
        documents.get_rejected_documents(read_table(spark, data_dir, "kb_articles")),
        f"{table}_rejects",
    )
    return replace_table(load_articles(spark, data_dir), table)


def embed_text(
    spark: SparkSession,
    data_dir: str,
    width: int = 1024,
    embedder: Embedder | None = None,
) -> DataFrame:
    """Compute each document's distinct word count and embedding.

    ``embedder`` defaults to feature hashing with ``width`` dimensions.
    """
    embedder = embedder or HashingEmbedder(width)
    return (
        spread(read_table(spark, data_dir, "documents"))
        .withColumn("embedding", to_dense_array(embedder.embed("text"), embedder.width))
        .selectExpr("doc_id", f"array_size({words('text')}) AS n_words", "embedding")
    )


def change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the net inserts, updates and deletes between the knowledge base snapshot and its latest version."""
    changes = documents.compute_net_changes(
        load_articles(spark, data_dir), load_article_changes(spark, data_dir)
    )
    return changes.withColumnRenamed("id", "article_id")


def article_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every revision of each article with the version range in which it was valid (SCD Type 2)."""
    revisions = documents.build_revision_history(
        read_table(spark, data_dir, "kb_articles"),
        load_article_changes(spark, data_dir),
    )
    return revisions.withColumnRenamed("id", "article_id")


def index_build(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    embedder: Embedder = DEFAULT_EMBEDDER,
) -> DataFrame:
    """Build and save an index of the article snapshot, or sync the existing one, and return its entries."""
    return _list_index_entries(
        VectorIndex(spark, folder or make_temp_path(spark, "index"), embedder).build(
            load_articles(spark, data_dir)
        )
    )


def index_sync(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    embedder: Embedder = DEFAULT_EMBEDDER,
) -> DataFrame:
    """Apply the change feed to the saved index and return its entries.

    ``embedded`` flags the changes that required a new embedding.
    """
    index = get_or_build_article_index(spark, data_dir, folder, embedder).sync(
        load_article_changes(spark, data_dir)
    )
    return _list_index_entries(
        index,
        "commit_version",
        "nvl(embedded_version = commit_version, false) AS embedded",
    )


def index_sync_stream(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    embedder: Embedder = DEFAULT_EMBEDDER,
) -> DataFrame:
    """Stream unprocessed changes into the saved index, then stop and return its entries."""
    index = get_or_build_article_index(spark, data_dir, folder, embedder)
    sync_index(
        stream_table(spark, data_dir, "kb_changes"), index, f"{index.path}/progress"
    )
    return _list_index_entries(index, "commit_version")


def index_status(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Reconcile the saved index with the latest knowledge base, before and after a sync."""
    index = get_or_build_article_index(spark, data_dir, folder)
    changes = load_article_changes(spark, data_dir)
    source = documents.apply_change_log(load_articles(spark, data_dir), changes)
    status_before = index.status(source).selectExpr("'before_sync' AS stage", "*")
    return status_before.union(
        index.sync(changes).status(source).selectExpr("'after_sync' AS stage", "*")
    )


def index_reembed(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    embedder: Embedder = SHA256_EMBEDDER,
) -> DataFrame:
    """Re-embed the saved index with ``embedder`` and return its entries."""
    return _list_index_entries(
        VectorIndex(
            spark, get_or_build_article_index(spark, data_dir, folder).path, embedder
        ).reembed()
    )


def index_cells(
    spark: SparkSession, data_dir: str, folder: str | None = None, max_cells: int = 64
) -> DataFrame:
    """Cluster the index's non-zero vectors into cells, and save the assignments and centroids with the index."""
    index = get_or_build_article_index(spark, data_dir, folder)
    vectors = (
        index.entries().filter("size(vector.weights) > 0").selectExpr("id", "vector")
    )
    cells = fit_cells(
        vectors, index.embedder.width, min(math.isqrt(vectors.count()), max_cells)
    )
    centroids = AppendOnlyTable(spark, f"{index.path}/centres", CENTROIDS_SCHEMA)
    centroids.replace(cells.as_table(spark))
    assignments = AppendOnlyTable(
        spark, f"{index.path}/cells", "id BIGINT, cell INT, distance_sq DOUBLE"
    )
    return assignments.replace(cells.assign(vectors)).withColumnRenamed(
        "id", "article_id"
    )
