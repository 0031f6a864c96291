"""Resolve the polled status replies of asynchronous data questions into outcomes and final answers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, when

from threadmill.functions.messages import message, build_prompt, with_formatted_text
from threadmill.functions.strict_json import with_parsed_json
from threadmill.functions.text import sql_literal
from threadmill.models.chat import ChatModel, ask
from threadmill.session import spread

# Data question statuses, the polling limit, and the data tool's error messages.
RUNNING_STATUSES = ("ASKING_AI", "EXECUTING_QUERY")
TERMINAL_STATUSES = ("COMPLETED", "FAILED", "CANCELLED")
MAX_POLLS = 30
FAILURE_TEMPLATE = "Query %s: %s"
TIMEOUT_DETAIL = "{'error': 'Timeout after %d attempts'}"

ANALYST_PROMPT = "Explain the result of the data tool to the person who asked."
ANALYST_WIDTH = 70

OUTCOME_COLUMNS = (
    "conversation_id",
    "message_id",
    "outcome",
    "success",
    "attempt",
    "content",
)

_REPLY_TYPE = "STRUCT<status: STRING, content: STRUCT<textAttachments: ARRAY<STRING>>>"


def resolve_question_outcomes(
    replies: DataFrame, max_polls: int = MAX_POLLS
) -> DataFrame:
    """Return each question's outcome, with the ``payload`` of the reply that determined it.

    If the initial reply has no running status, the outcome is ``DIRECT``. Otherwise it is the first terminal status
    polled. Without one, the question is ``PENDING``, or ``TIMEOUT`` once ``max_polls`` is reached. This is a single
    aggregation that is unaffected by duplicates and arrival order, so it runs unchanged on a stream.
    """
    is_terminal = f"""CASE
        WHEN attempt = 0 THEN NOT nvl(reply.status IN {RUNNING_STATUSES}, false)
        WHEN attempt BETWEEN 1 AND {max_polls} THEN reply.status IN {TERMINAL_STATUSES} END"""
    text = r"nvl(array_join(reply.content.textAttachments, '\n'), '') AS text"
    # Most polls report a running status, so only parse those containing a terminal status or a Unicode escape.
    maybe_terminal = " OR ".join(
        f"contains(payload, {sql_literal(marker)})"
        for marker in (*TERMINAL_STATUSES, "\\u")
    )
    return (
        with_parsed_json(
            spread(replies),
            f"if(attempt = 0 OR {maybe_terminal}, payload, NULL)",
            "reply",
            _REPLY_TYPE,
        )
        .selectExpr(
            "*",
            f"if({is_terminal}, struct(attempt, reply.status, payload, {text}), NULL) AS verdict",
        )
        .groupBy("conversation_id", "message_id")
        .agg(expr("min(verdict) AS verdict"), expr("max(attempt) AS last_attempt"))
        .selectExpr(
            "conversation_id",
            "message_id",
            f"""CASE WHEN verdict.attempt = 0 THEN 'DIRECT' WHEN verdict IS NOT NULL THEN verdict.status
                WHEN last_attempt >= {max_polls} THEN 'TIMEOUT' ELSE 'PENDING' END AS outcome""",
            "verdict.status <=> 'COMPLETED' AS success",
            "verdict.attempt",
            """CASE WHEN verdict.attempt = 0 THEN verdict.payload
                WHEN verdict.status = 'COMPLETED' THEN verdict.text END AS content""",
            "verdict.payload",
        )
    )


def generate_analyst_answers(
    replies: DataFrame,
    model: ChatModel,
    max_polls: int = MAX_POLLS,
    width: int = ANALYST_WIDTH,
) -> DataFrame:
    """Send each finished question's ``tool_text`` to the model once, and format its reply as the ``answer``."""
    error_detail = (
        f"if(outcome = 'TIMEOUT', {sql_literal(TIMEOUT_DETAIL % max_polls)}, payload)"
    )
    tool_text = f"""CASE
        WHEN outcome IN ('DIRECT', 'COMPLETED') THEN nvl(content, '')
        WHEN outcome <> 'PENDING' THEN format_string({sql_literal(FAILURE_TEMPLATE)}, outcome, {error_detail}) END"""
    outcomes = resolve_question_outcomes(replies, max_polls).selectExpr(
        "conversation_id", "message_id", "outcome", f"{tool_text} AS tool_text"
    )
    user_message = message("'user'", "tool_text")
    prompt = when(
        expr("tool_text IS NOT NULL"),
        build_prompt(f"array({user_message})", ANALYST_PROMPT),
    )
    answers = with_formatted_text(
        ask(model, outcomes.withColumn("prompt", prompt)),
        "reply.content",
        "answer",
        width,
    )
    return answers.selectExpr(
        "* EXCEPT (reply)", "nvl2(tool_text, reply.error, NULL) AS error"
    )
