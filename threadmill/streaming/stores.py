"""Streaming jobs that keep persisted stores up to date: the vector index, long-term memory and thread histories.

Each store tracks the sequence numbers of its records and uses them to resolve late and duplicate rows, so
no watermark is needed and no row is dropped for arriving late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threadmill.operators.documents import parse_change_feed
from threadmill.operators.index import VectorIndex
from threadmill.operators.memory import MemoryStore
from threadmill.operators.threads import (
    to_message_versions,
    merge_message_versions,
    number_messages,
)
from threadmill.sources.saved import UpsertTable
from threadmill.sources.schemas import TOOL_CALLS_TYPE
from threadmill.streaming.trigger import run_available_now


def sync_index(
    change_feed: DataFrame, index: VectorIndex, checkpoint_location: str
) -> None:
    """Apply new records from a streaming change feed to the index."""
    run_available_now(parse_change_feed(change_feed), checkpoint_location, index.sync)


def sync_memories(
    calls: DataFrame, store: MemoryStore, checkpoint_location: str
) -> None:
    """Apply new ``save`` calls from a streaming memory call log to the store."""
    run_available_now(
        calls.filter("call_type = 'save'"), checkpoint_location, store.merge_log
    )


class ThreadState:
    """Persists the message history of every thread under ``path``.

    State is kept per message rather than per thread, so a batch rewrites only the messages that it updates.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._path = path
        self._messages = UpsertTable(
            spark,
            f"{path}/messages",
            f"""thread_id STRING, message_key STRING, message_id STRING, role STRING, content STRING,
                tool_calls {TOOL_CALLS_TYPE}, first_seq BIGINT, last_seq BIGINT""",
            ["thread_id", "message_key"],
        )

    def follow(self, updates: DataFrame) -> ThreadState:
        """Apply all new message updates from the stream."""
        versions = to_message_versions(
            updates, ["message_id", "role", "content", "tool_calls"]
        )
        run_available_now(versions, f"{self._path}/progress", self._merge)
        return self

    def histories(self) -> DataFrame:
        """Return the thread histories, with one row per thread and ``msg_index``."""
        messages = self._messages.read()
        return number_messages(messages, like=messages)

    def _merge(self, versions: DataFrame) -> None:
        self._messages.upsert(
            merge_message_versions(
                versions.unionByName(self._messages.matching(versions))
            )
        )
