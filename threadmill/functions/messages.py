"""Helpers for building chat messages and parsing model output."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from threadmill.functions.strict_json import with_parsed_json
from threadmill.functions.text import sql_literal, wrap_lines
from threadmill.sources.schemas import TOOL_CALLS_TYPE

DISPLAY_WIDTH = 80

# ``restored`` marks messages that come from a thread's saved history rather than from the request.
MESSAGES = f"ARRAY<STRUCT<role: STRING, content: STRING, tool_calls: {TOOL_CALLS_TYPE}, tool_call_id: STRING, restored: BOOLEAN>>"
EMPTY_MESSAGES = f"CAST(array() AS {MESSAGES})"


def message(
    role: str,
    content: str,
    tool_calls: str = "NULL",
    tool_call_id: str = "NULL",
    restored: bool = False,
) -> str:
    """Return SQL for a message struct, given SQL expressions for its fields."""
    return f"""named_struct(
        'role', {role}, 'content', CAST({content} AS STRING), 'tool_calls', CAST({tool_calls} AS {TOOL_CALLS_TYPE}),
        'tool_call_id', CAST({tool_call_id} AS STRING), 'restored', {restored})"""


def as_messages(turns: str, restored: bool = False) -> str:
    """Return SQL that converts an array of (role, content) pairs to messages. A null array becomes empty."""
    message_sql = message("turn.role", "turn.content", restored=restored)
    return f"coalesce(transform({turns}, turn -> {message_sql}), {EMPTY_MESSAGES})"


def build_prompt(messages: str, system_prompt: str | None) -> Column:
    """Build the model input by prepending the system prompt, if any, to the messages."""
    if system_prompt is None:
        return expr(messages)
    system_message = message("'system'", sql_literal(system_prompt))
    return expr(f"concat(array({system_message}), {messages})")


def last_user_content(messages: str) -> str:
    """Return SQL for the content of the last user message, or null if there is none."""
    return f"try_element_at(filter({messages}, item -> item.role = 'user'), -1).content"


def array_size_or_zero(items: str) -> str:
    """Return SQL for an array's size, treating null as empty."""
    return f"coalesce(array_size({items}), 0)"


def with_plain_text(df: DataFrame, content: str) -> DataFrame:
    """Add ``plain_text`` and ``extracted`` columns derived from raw model output.

    If the output is a JSON array containing text blocks, their texts are joined with spaces. Anything else,
    including null, passes through unchanged.
    """
    candidate_json = rf"if({content} RLIKE r'\A\s*\[', {content}, NULL)"
    texts = "transform(filter(_blocks, block -> block.type = 'text'), block -> nvl(block.text, ''))"
    has_text = "array_contains(_blocks.type, 'text') IS TRUE"
    return with_parsed_json(
        df, candidate_json, "_blocks", "ARRAY<STRUCT<type: STRING, text: STRING>>"
    ).selectExpr(
        "* EXCEPT (_blocks)",
        f"if({has_text}, array_join({texts}, ' '), {content}) AS plain_text",
        f"{has_text} AS extracted",
    )


def with_formatted_text(
    df: DataFrame, content: str, output_col: str, width: int = DISPLAY_WIDTH
) -> DataFrame:
    """Add ``output_col`` with the model output as plain text, stripped and wrapped for display."""
    text_df = with_plain_text(df, content)
    return text_df.withColumn(output_col, wrap_lines("plain_text", width)).drop(
        "plain_text", "extracted"
    )


def with_reply_json(
    df: DataFrame, output_col: str, schema: str = "VARIANT"
) -> DataFrame:
    """Parse the JSON object in a model's ``reply`` into ``output_col``, ignoring surrounding prose or code fences."""
    json_text = r"regexp_extract(plain_text, r'(?s)\A[^{]*(\{.*\})', 1)"
    return with_parsed_json(
        with_plain_text(df, "reply.content"), json_text, output_col, schema
    ).drop("plain_text", "extracted")
