"""A persistent vector index kept in sync with its source document table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from threadmill.functions.text import sql_literal
from threadmill.functions.vectors import VECTOR
from threadmill.models.embedders import (
    DEFAULT_EMBEDDER,
    Embedder,
    require_same_embedder,
)
from threadmill.operators.documents import (
    CONTENT_HASH,
    get_latest_changes,
    deduplicate_documents,
)
from threadmill.operators.retrieval import Retriever
from threadmill.sources.saved import UpsertTable

# A deleted document leaves a tombstone row with null content, so a late-arriving older change can't restore it.
# ``embedded_version`` is the version of the last change that required a new embedding.
_SCHEMA = f"""
    id BIGINT, content STRING, content_hash STRING, embedder STRING, vector {VECTOR},
    commit_version BIGINT, embedded_version BIGINT"""


class IndexNotReady(RuntimeError):
    """Raised when the index is missing or out of sync with its source table."""


class VectorIndex:
    """Stores one vector per document under ``path``. Every update is atomic."""

    def __init__(
        self, spark: SparkSession, path: str, embedder: Embedder = DEFAULT_EMBEDDER
    ):
        self.path = path
        self.embedder = embedder
        self._label = sql_literal(embedder.label)
        self._table = UpsertTable(spark, f"{path}/entries", _SCHEMA, ["id"])
        self._checked_version = 0

    def exists(self) -> bool:
        return self._table.exists()

    def version(self) -> int:
        """Return the index version. It increases on every update, so derived data can record its source version."""
        return self._table.version()

    def is_synced(self) -> bool:
        """Return whether any document's current state came from a change log rather than a build."""
        return not self._table.read().filter("commit_version IS NOT NULL").isEmpty()

    def entries(self) -> DataFrame:
        """Return a snapshot of the indexed documents. Later updates don't affect the returned DataFrame."""
        return self._table.read().filter("content_hash IS NOT NULL")

    def build(self, documents: DataFrame) -> VectorIndex:
        """Build the index from ``documents``, whose ids must be unique. An existing index is updated incrementally.

        Rewritten documents have their version reset to null, so the next sync reapplies their changes.
        """
        documents = deduplicate_documents(documents)
        if self.exists():
            self._check_embedder()
            # Only changed content is written, so skip reading the existing vectors.
            existing = self._table.read().withColumn("vector", lit(None))
            joined = documents.join(self._as_saved(existing), "id", "full")
            changed = joined.filter(f"NOT {CONTENT_HASH} <=> saved.content_hash")
            self._upsert(changed.selectExpr("*", "bigint(NULL) AS commit_version"))
        else:
            self._replace(
                documents.selectExpr(
                    "*",
                    "bigint(NULL) AS commit_version",
                    "bigint(NULL) AS embedded_version",
                )
            )
        return self

    def sync(self, changes: DataFrame) -> VectorIndex:
        """Apply a change log, embedding only new or changed content. Duplicate and stale changes are ignored."""
        self._check_embedder()
        joined = get_latest_changes(changes).join(
            self._as_saved(self._table.matching(changes)), "id", "left"
        )
        self._upsert(
            joined.filter(
                "saved.commit_version IS NULL OR commit_version > saved.commit_version"
            )
        )
        return self

    def reembed(self) -> VectorIndex:
        """Recompute all vectors if any came from a different embedder. Old vectors are served until this completes."""
        if not self.entries().filter(f"embedder <> {self._label}").isEmpty():
            self._replace(self._table.read().drop("content_hash", "embedder", "vector"))
        return self

    def status(self, documents: DataFrame) -> DataFrame:
        """Reconcile the index with its source in one summary row. Vectors from a different embedder count as stale."""
        source = documents.selectExpr("id", f"{CONTENT_HASH} AS source_hash")
        is_stale = f"source_hash <> content_hash OR embedder <> {self._label}"
        return (
            source.join(self.entries(), "id", "full")
            .selectExpr(
                "count(source_hash) AS n_source",
                "count(content_hash) AS n_indexed",
                "count_if(content_hash IS NULL) AS n_missing",
                f"count_if(source_hash IS NOT NULL AND ({is_stale})) AS n_stale",
                "count_if(source_hash IS NULL) AS n_orphaned",
            )
            .selectExpr("*", "n_missing + n_stale + n_orphaned = 0 AS ready")
        )

    def retriever(self, source: DataFrame | None = None) -> Retriever:
        """Return a retriever over the current snapshot of the index.

        Raises if the index is missing, was built with a different embedder, or is out of sync with ``source``.
        """
        if not self.exists():
            raise IndexNotReady(f"There is no index at {self.path}.")
        self._check_embedder()
        if source is not None and not (status := self.status(source).first()).ready:
            raise IndexNotReady(
                f"The index doesn't match its source: {status.asDict()}"
            )
        return Retriever(self.entries(), self.embedder)

    def _check_embedder(self) -> None:
        if (version := self.version()) != self._checked_version:
            require_same_embedder(self.entries(), self.embedder)
            self._checked_version = version

    @staticmethod
    def _as_saved(df: DataFrame) -> DataFrame:
        return df.selectExpr(
            "id",
            "struct(content_hash, vector, commit_version, embedded_version) AS saved",
        )

    def _stamped(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(
            "*", f"{CONTENT_HASH} AS content_hash", f"{self._label} AS embedder"
        )

    def _replace(self, df: DataFrame) -> None:
        self._table.replace(
            self._stamped(df).withColumn("vector", self.embedder.embed("content"))
        )
        self._checked_version = self.version()

    def _upsert(self, df: DataFrame) -> None:
        """Upsert documents. For unchanged content, reuse the ``saved`` vector and pass null to the embedder."""
        is_unchanged = "content_hash <=> saved.content_hash"
        new_vector = self.embedder.embed(expr(f"if({is_unchanged}, NULL, content)"))
        self._table.upsert(
            self._stamped(df)
            .withColumn("fresh", new_vector)
            .selectExpr(
                "*",
                f"if({is_unchanged}, saved.vector, fresh) AS vector",
                f"if({is_unchanged}, saved.embedded_version, commit_version) AS embedded_version",
            )
        )
        self._checked_version = self.version()
