"""Jobs that process requests, thread histories and checkpoints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from threadmill.functions.messages import array_size_or_zero
from threadmill.operators import checkpoints, requests, threads
from threadmill.operators.checkpoints import CheckpointTable
from threadmill.session import materialize, make_temp_path, spread, run_concurrently
from threadmill.sources.tables import (
    DEFAULT_DATABASE,
    read_table,
    replace_table,
    stream_table,
)
from threadmill.streaming.stores import ThreadState

_MESSAGE_COLUMNS = (
    "message_id",
    "role",
    "content",
    f"{array_size_or_zero('tool_calls')} AS n_tool_calls",
)


def _read_message_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "thread_messages")


def _dump(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "saved_checkpoints"))


def request_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize chat UI submissions into agent requests, resolving the user from the body, headers or a default."""
    return requests.normalize_submissions(read_table(spark, data_dir, "chat_requests"))


def request_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the thread, user and session of every direct call."""
    return requests.resolve_identities(read_table(spark, data_dir, "chat_requests"))


def thread_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the message log into ordered thread histories, appending new messages and applying edits in place."""
    return threads.merge_threads(
        _read_message_updates(spark, data_dir), _MESSAGE_COLUMNS
    )


def thread_state_stream(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Merge new message updates into the persisted thread histories, then stop the stream and return the histories."""
    state = ThreadState(spark, folder or make_temp_path(spark, "threads"))
    histories = state.follow(
        stream_table(spark, data_dir, "thread_messages")
    ).histories()
    return histories.selectExpr(
        "thread_id", "msg_index", *_MESSAGE_COLUMNS, "first_seq", "last_seq"
    )


def message_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each thread to tool execution or its final answer, based on its last message."""
    last_messages = threads.get_last_messages(_read_message_updates(spark, data_dir))
    return last_messages.selectExpr(
        "thread_id", "route", "role AS last_role", "last_seq", "n_tool_calls"
    )


def model_input(
    spark: SparkSession, data_dir: str, system_prompt: str = threads.SYSTEM_PROMPT
) -> DataFrame:
    """Build the model input for each thread: the system prompt followed by the full history."""
    return threads.build_model_inputs(
        _read_message_updates(spark, data_dir), system_prompt
    )


def output_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the output items sent to clients by agent steps: tool calls, tool results and formatted answers."""
    return threads.build_client_items(_read_message_updates(spark, data_dir))


def tool_call_pairing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged tool call with its result and wait time, or nulls if it has no matching result."""
    return threads.match_calls_to_results(_read_message_updates(spark, data_dir))


def frequent_questions(
    spark: SparkSession, data_dir: str, min_share: float = 0.002
) -> DataFrame:
    """Find the most frequent user questions, as candidates for new articles and evaluation cases."""
    return threads.find_frequent_questions(
        _read_message_updates(spark, data_dir), min_share
    )


def thread_checkpoints(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Save a checkpoint for every step of every thread, and return a history summary per checkpoint."""
    table = CheckpointTable(spark, folder or make_temp_path(spark, "checkpoints"))
    return (
        table.record_updates(_read_message_updates(spark, data_dir))
        .read()
        .drop("source_id", "checkpoint_json")
    )


def checkpoint_restore(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Restore each thread to its latest checkpoint ending in a user message, so the answer can be regenerated."""
    table = CheckpointTable(
        spark, folder or make_temp_path(spark, "checkpoints")
    ).record_updates(_read_message_updates(spark, data_dir))
    last_user_steps = (
        table.read()
        .filter("last_role = 'user'")
        .groupBy("thread_id")
        .agg(expr("max(step) AS step"))
    )
    return table.restore(last_user_steps).selectExpr(
        "thread_id", "msg_index", "role", "content"
    )


def recent_checkpoints(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Return the latest checkpoints across all threads, for auditing short-term memory."""
    return checkpoints.get_latest_checkpoints(_dump(spark, data_dir), n)


def checkpoint_compaction(
    spark: SparkSession, data_dir: str, table: str = f"{DEFAULT_DATABASE}.checkpoints"
) -> DataFrame:
    """Write each thread's latest readable checkpoint to ``table``, and report what was dropped.

    Unreadable checkpoints are quarantined in ``<table>_unreadable``. The input is not modified.
    """
    raw_checkpoints = _dump(spark, data_dir)
    compacted, _ = run_concurrently(
        spark,
        lambda: materialize(checkpoints.compact_dump(raw_checkpoints)),
        lambda: replace_table(
            checkpoints.find_unreadable_checkpoints(raw_checkpoints),
            f"{table}_unreadable",
        ),
    )
    replace_table(
        compacted.filter("step IS NOT NULL").selectExpr(*raw_checkpoints.columns), table
    )
    return compacted


def thread_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepend the thread's latest checkpointed history to each pending request's messages."""
    pending_requests = requests.build_pending_requests(
        read_table(spark, data_dir, "chat_requests")
    )
    return checkpoints.resume_threads(pending_requests, _dump(spark, data_dir))


def resent_history_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove messages resent by the chat UI that are already in the thread's history."""
    chat_requests = requests.build_pending_requests(
        read_table(spark, data_dir, "chat_requests").filter("channel = 'chat'")
    )
    return checkpoints.trim_resent_messages(chat_requests, _dump(spark, data_dir))
