"""Jobs that validate, store, search and audit long-term memories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threadmill.models.embedders import DEFAULT_EMBEDDER, Embedder
from threadmill.operators import memory
from threadmill.operators.memory import MemoryStore
from threadmill.operators.memory_replay import search_as_of
from threadmill.session import make_temp_path
from threadmill.sources.tables import read_table, stream_table
from threadmill.streaming.stores import sync_memories

_STORE_COLUMNS = ("namespace", "memory_key", "value_json", "updated_at", "seq")


def _read_saves(spark: SparkSession, data_dir: str) -> DataFrame:
    return memory.extract_logged_saves(read_table(spark, data_dir, "memory_calls"))


def _read_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    return memory.extract_logged_searches(read_table(spark, data_dir, "memory_calls"))


def _search_latest_memories(
    spark: SparkSession, data_dir: str, embedder: Embedder
) -> DataFrame:
    return memory.search_memories(
        _read_searches(spark, data_dir),
        memory.get_latest_memories(_read_saves(spark, data_dir)),
        embedder,
    )


def memory_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation status and the save tool's reply for every logged save."""
    return (
        _read_saves(spark, data_dir)
        .selectExpr("seq", "namespace", "memory_key", "status", "message")
        .distinct()
    )


def memory_store_upsert(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    embedder: Embedder = DEFAULT_EMBEDDER,
) -> DataFrame:
    """Upsert the logged saves into the memory store and return its memories."""
    store = MemoryStore(spark, folder or make_temp_path(spark, "memory"), embedder)
    return (
        store.merge_log(read_table(spark, data_dir, "memory_calls"))
        .memories()
        .selectExpr(*_STORE_COLUMNS)
    )


def memory_store_stream(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    embedder: Embedder = DEFAULT_EMBEDDER,
) -> DataFrame:
    """Upsert unprocessed saves from the stream into the memory store, then stop and return its memories."""
    folder = folder or make_temp_path(spark, "memory")
    store = MemoryStore(spark, folder, embedder)
    sync_memories(
        stream_table(spark, data_dir, "memory_calls"), store, f"{folder}/progress"
    )
    return store.memories().selectExpr(*_STORE_COLUMNS)


def recent_memories(spark: SparkSession, data_dir: str, n: int = 50) -> DataFrame:
    """Return the ``n`` most recently updated memories across all users, for auditing."""
    return memory.get_recently_updated(
        memory.get_latest_memories(_read_saves(spark, data_dir)).drop("seq"), n
    )


def memory_search(
    spark: SparkSession, data_dir: str, embedder: Embedder = DEFAULT_EMBEDDER
) -> DataFrame:
    """Return the user's most similar memories for every logged search, with all saves applied."""
    return _search_latest_memories(spark, data_dir, embedder).selectExpr(
        "query_id AS seq", "hit_rank", "memory_key", "value_json", "score"
    )


def memory_recall(
    spark: SparkSession, data_dir: str, embedder: Embedder = DEFAULT_EMBEDDER
) -> DataFrame:
    """Return the recall tool's reply to the model for every logged search."""
    replies = memory.with_recall_reply(
        _read_searches(spark, data_dir),
        _search_latest_memories(spark, data_dir, embedder),
    )
    return replies.selectExpr("query_id AS seq", "n_hits", "reply")


def memory_search_as_of(
    spark: SparkSession, data_dir: str, embedder: Embedder = DEFAULT_EMBEDDER
) -> DataFrame:
    """Replay the memory log and return the point-in-time results of each search."""
    searches = _read_searches(spark, data_dir).selectExpr(
        "query_id", "query_id AS seq", "namespace", "query AS text"
    )
    accepted = _read_saves(spark, data_dir).filter("status = 'saved'")
    writes = accepted.selectExpr(
        "namespace",
        "memory_key",
        "seq",
        "seq AS saved_seq",
        f"{memory.MEMORY_TEXT} AS text",
    )
    hits = search_as_of(searches, writes.distinct(), ["seq"], embedder)
    return hits.selectExpr(
        "query_id AS seq", "hit_rank", "memory_key", "saved_seq", "score"
    )


def memory_namespace_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users whose namespaces collide, and count how often they overwrote each other's memories.

    Collisions occur because dots in user ids are replaced with dashes.
    """
    return memory.find_namespace_collisions(_read_saves(spark, data_dir))
