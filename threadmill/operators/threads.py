"""Derive thread histories, routing decisions and tool calls from a log of message updates.

An update whose ``message_id`` is null or new to its thread appends a message; an existing id replaces that
message in place. Histories are always kept as rows rather than collected into an array, so a thread may be
of any length.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from threadmill.functions.messages import array_size_or_zero
from threadmill.functions.text import sql_literal
from threadmill.operators.ordered import (
    OrderedGroups,
    lead_value,
    lag_value,
    running_max,
    running_min,
    running_sum,
)

SYSTEM_PROMPT = "You are a helpful assistant."

MESSAGE_KEY = (
    "coalesce(concat('id:', message_id), concat('seq:', string(seq))) AS message_key"
)


def to_message_versions(updates: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Convert updates to message versions with the given SQL ``columns``, for :func:`merge_message_versions`."""
    return updates.selectExpr(
        "thread_id", MESSAGE_KEY, *columns, "seq AS first_seq", "seq AS last_seq"
    )


def merge_message_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each message by ``last_seq``, keeping its minimum ``first_seq``.

    The output has the same schema as the input, so it can be merged incrementally with new versions.
    """
    fields = [
        name
        for name in versions.columns
        if name not in ("thread_id", "message_key", "first_seq")
    ]
    return (
        versions.groupBy("thread_id", "message_key")
        .agg(
            expr("min(first_seq) AS first_seq"),
            expr(f"max_by(struct({', '.join(fields)}), last_seq) AS latest"),
        )
        .selectExpr(
            *(
                f"latest.{name} AS {name}" if name in fields else name
                for name in versions.columns
            )
        )
    )


def number_messages(messages: DataFrame, like: DataFrame) -> DataFrame:
    """Assign a zero-based ``msg_index`` to merged messages. ``like`` is sampled to detect long threads."""
    numbered = OrderedGroups(["thread_id"], ["first_seq"], like).scan(
        messages, n=running_sum("1")
    )
    return numbered.selectExpr(
        "thread_id", "n - 1 AS msg_index", "* EXCEPT (thread_id, message_key, n)"
    )


def merge_threads(
    updates: DataFrame, columns: Sequence[str] = ("role", "content")
) -> DataFrame:
    """Return each thread's history, one row per ``msg_index``, with the latest values of the SQL ``columns``."""
    versions = to_message_versions(updates, columns)
    return number_messages(merge_message_versions(versions), like=versions)


def build_model_inputs(
    updates: DataFrame, system_prompt: str = SYSTEM_PROMPT
) -> DataFrame:
    """Build the model input for each thread: the system prompt at index 0, followed by the full history."""
    system_sql = f"struct(0L AS msg_index, 'system' AS role, {sql_literal(system_prompt)} AS content)"
    message_sql = (
        "struct(msg_index + 1 AS msg_index, role, nvl(content, '') AS content)"
    )
    return merge_threads(updates).selectExpr(
        "thread_id",
        f"inline(if(msg_index = 0, array({system_sql}, {message_sql}), array({message_sql})))",
    )


def get_last_messages(updates: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Return each thread's last message and its ``route``.

    The route is ``tools`` for an assistant message with tool calls, and ``final`` otherwise.
    """
    messages = merge_message_versions(
        to_message_versions(
            updates,
            ["role", f"{array_size_or_zero('tool_calls')} AS n_tool_calls", *columns],
        )
    )
    return (
        messages.groupBy("thread_id")
        .agg(
            expr("max_by(struct(* EXCEPT (thread_id, message_key)), first_seq) AS last")
        )
        .selectExpr(
            "thread_id",
            "if(last.role = 'assistant' AND last.n_tool_calls > 0, 'tools', 'final') AS route",
            "last.*",
        )
    )


def get_pending_calls(updates: DataFrame) -> DataFrame:
    """Return each thread's pending tool calls, in the schema that tool dispatch expects."""
    return (
        get_last_messages(updates, ["user_id", "logged_at", "tool_calls"])
        .filter("route = 'tools'")
        .selectExpr("*", "posexplode(tool_calls) AS (call_index, entry)")
        .selectExpr(
            "thread_id",
            "call_index",
            "entry.*",
            "user_id",
            "logged_at AS called_at",
            "array(last_seq, call_index) AS turn",
        )
    )


def extract_logged_calls(updates: DataFrame, tool_name: str) -> DataFrame:
    """Return ``seq``, ``call_index`` and ``arguments`` for each distinct logged call to the given tool."""
    return (
        updates.selectExpr("seq", "posexplode(tool_calls) AS (call_index, entry)")
        .filter(f"entry.name = {sql_literal(tool_name)}")
        .selectExpr("seq", "call_index", "entry.arguments")
        .distinct()
    )


def output_items_sql(message: str) -> str:
    """Build SQL for a message's output items: its tool result, tool calls or text, in that order of precedence."""

    def item_sql(item_type: str, call_id: str, name: str, content: str) -> str:
        call_fields = f"string({call_id}) AS call_id, string({name}) AS name"
        return (
            f"struct('{item_type}' AS item_type, {call_fields}, {content} AS content)"
        )

    result_item = item_sql(
        "function_call_output", f"{message}.tool_call_id", "NULL", f"{message}.content"
    )
    call_item = item_sql(
        "function_call", "entry.call_id", "entry.name", "entry.arguments"
    )
    return f"""CASE
        WHEN {message}.role = 'tool' THEN array({result_item})
        WHEN array_size({message}.tool_calls) > 0 THEN transform({message}.tool_calls, entry -> {call_item})
        WHEN {message}.content <> '' THEN array({item_sql("message", "NULL", "NULL", f"{message}.content")})
        ELSE array() END"""


def build_client_items(updates: DataFrame) -> DataFrame:
    """Build each request's client-facing items by ``item_index``: tool calls, tool results and the formatted answer.

    Model messages are included only if they have tool calls; otherwise the answer would appear twice.
    """
    visible = updates.filter(
        "node <> 'input' AND (node <> 'agent' OR role = 'assistant' AND array_size(tool_calls) > 0)"
    )
    steps = (
        visible.selectExpr(
            "request_id",
            "seq",
            "struct(role, content, tool_calls, tool_call_id) AS step",
        )
        .selectExpr("request_id", "seq", f"{output_items_sql('step')} AS items")
        .distinct()
    )
    return (
        OrderedGroups(["request_id"], ["seq"], like=visible)
        .scan(steps, n_so_far=running_sum("size(items)"))
        .selectExpr(
            "request_id",
            "n_so_far - size(items) AS n_before",
            "posexplode(items) AS (place, item)",
        )
        .selectExpr("request_id", "int(n_before + place) AS item_index", "item.*")
    )


def match_calls_to_results(updates: DataFrame) -> DataFrame:
    """Match each tool call to its result, output and wait time, which are null for unanswered calls.

    Call ids can be reused, so a call matches only the next row in its request with the same id, and
    only if that row is a tool message.
    """
    calls = updates.selectExpr(
        "*", "posexplode(tool_calls) AS (call_index, entry)"
    ).selectExpr(
        "request_id",
        "entry.call_id",
        "seq",
        "logged_at",
        "struct(call_index, entry.name, entry.arguments) AS call",
    )
    results = updates.filter("role = 'tool' AND tool_call_id IS NOT NULL").selectExpr(
        "request_id",
        "tool_call_id AS call_id",
        "seq",
        "logged_at",
        "struct(seq, content, logged_at) AS result",
    )
    events = calls.unionByName(results, allowMissingColumns=True)
    grouped_events = events.groupBy("request_id", "call_id", "seq", "logged_at").agg(
        expr("collect_set(call) AS calls"), expr("max(result) AS result")
    )
    wait_micros = "unix_micros(answer.logged_at) - unix_micros(logged_at)"
    return (
        OrderedGroups(["request_id", "call_id"], ["seq"], like=events)
        .scan(grouped_events, answer=lead_value("result"))
        .selectExpr("*", "inline(calls)")
        .selectExpr(
            "seq",
            "call_index",
            "request_id",
            "name",
            "arguments",
            "answer.seq AS result_seq",
            "answer.content AS output",
            f"({wait_micros} - pmod({wait_micros}, 1000)) DIV 1000 AS wait_ms",
        )
    )


def build_thread_steps(updates: DataFrame) -> DataFrame:
    """Number each distinct update as a ``step`` of its thread, and summarize the history after that step.

    The summary uses running totals, so the cost is linear in a thread's length rather than quadratic.
    """
    steps = updates.selectExpr(
        "thread_id",
        MESSAGE_KEY,
        "seq",
        "logged_at",
        "nvl(char_length(content), 0) AS length",
        "struct(message_id, role, content, tool_calls, tool_call_id) AS message",
    )
    versions = OrderedGroups(["thread_id", "message_key"], ["seq"], like=steps).scan(
        steps.distinct(),
        first_seq=running_min("seq"),
        replaced_length=lag_value("length"),
    )
    running_totals = OrderedGroups(["thread_id"], ["seq"], like=steps).scan(
        versions,
        n_steps=running_sum("1"),
        n_messages=running_sum("int(seq = first_seq)"),
        n_chars=running_sum("length - nvl(replaced_length, 0)"),
        last=running_max("struct(first_seq, seq, message.role, message.content)"),
    )
    return running_totals.selectExpr(
        "thread_id",
        "n_steps - 1 AS step",
        "seq AS source_id",
        "logged_at AS ts",
        "n_messages",
        "n_chars",
        "last.role AS last_role",
        "last.content AS last_content",
        "array(message) AS writes",
    )


def extract_first_questions(updates: DataFrame) -> DataFrame:
    """Return each request's first user message as ``question``, omitting requests without a user message."""
    return (
        updates.filter("role = 'user'")
        .groupBy("request_id")
        .agg(expr("min_by(content, seq) AS question"))
    )


def find_frequent_questions(updates: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return exact counts of questions making up at least ``min_share`` of the total, ignoring case and spacing."""
    counts = (
        extract_first_questions(updates)
        .selectExpr(r"trim(regexp_replace(lower(question), r'\s+', ' ')) AS question")
        .filter("question <> ''")
        .groupBy("question")
        .agg(expr("count(*) AS n_asked"))
    )
    min_count = counts.selectExpr(
        f"sum(n_asked) * CAST({min_share} AS DECIMAL(12, 11))"
    ).scalar()
    return counts.filter(col("n_asked") >= min_count)
