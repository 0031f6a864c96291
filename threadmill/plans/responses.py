"""Jobs that process model output, captured response streams and polled data questions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threadmill.functions.messages import (
    DISPLAY_WIDTH,
    with_formatted_text,
    with_plain_text,
)
from threadmill.models.chat import ChatModel
from threadmill.models.standins import ECHO_MODEL
from threadmill.operators import polling, responses
from threadmill.session import make_temp_path, spread
from threadmill.sources.saved import save_report
from threadmill.sources.tables import read_table, stream_table
from threadmill.streaming.answers import AnswerAssembler
from threadmill.streaming.monitors import track_outcomes


def _read_model_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    outputs = read_table(spark, data_dir, "thread_messages").filter("node = 'agent'")
    return spread(outputs.selectExpr("seq", "content"), "seq").distinct()


def _read_response_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "response_lines")


def response_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract plain text from every logged model output, including JSON arrays of typed content blocks."""
    return with_plain_text(_read_model_outputs(spark, data_dir), "content").drop(
        "content"
    )


def response_format(
    spark: SparkSession, data_dir: str, width: int = DISPLAY_WIDTH
) -> DataFrame:
    """Format every logged model output as trimmed plain text, wrapping long lines at ``width``."""
    return with_formatted_text(
        _read_model_outputs(spark, data_dir), "content", "formatted", width
    ).drop("content")


def event_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode captured response lines into typed chat events, dropping noise and lines after the end of the stream."""
    return responses.decode_events(_read_response_lines(spark, data_dir))


def response_collect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's non-streaming response: its completed item count and the text of all its messages."""
    streams = responses.summarize_streams(_read_response_lines(spark, data_dir))
    return streams.selectExpr(
        "request_id", "n_items", "collected AS content", "thread_id", "user_id"
    )


def chat_answer_assemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the answer shown to each user: the streamed text, an error, or the fallback for an empty stream."""
    streams = responses.summarize_streams(_read_response_lines(spark, data_dir))
    return streams.selectExpr(
        "request_id", "answer AS content", "error IS NOT NULL AS had_error"
    )


def chat_answer_stream(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Consume unprocessed lines from the stream, then stop and return every request, with its answer if complete."""
    assembler = AnswerAssembler(spark, folder or make_temp_path(spark, "answers"))
    return assembler.follow(stream_table(spark, data_dir, "response_lines")).requests()


def endpoint_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily response outcomes, responses with missing lines, and streaming vs. non-streaming text mismatches."""
    return responses.compute_daily_health(_read_response_lines(spark, data_dir))


def active_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of daily requests, threads and users, and of weekly users."""
    return responses.estimate_active_users(_read_response_lines(spark, data_dir))


def query_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each asynchronous data question's first terminal status, or a timeout."""
    return polling.resolve_question_outcomes(
        read_table(spark, data_dir, "poll_log")
    ).selectExpr(*polling.OUTCOME_COLUMNS)


def query_outcome_stream(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Consume unprocessed poll responses from the stream, then stop and return every question's outcome."""
    return track_outcomes(
        stream_table(spark, data_dir, "poll_log"),
        folder or make_temp_path(spark, "outcomes"),
    )


def data_agent_answers(
    spark: SparkSession,
    data_dir: str,
    model: ChatModel = ECHO_MODEL,
    folder: str | None = None,
) -> DataFrame:
    """Generate and save the analyst agent's formatted answer to every finished data question.

    The model's ``error`` is included in the saved report but not in the returned DataFrame.
    """
    answers = polling.generate_analyst_answers(
        read_table(spark, data_dir, "poll_log"), model
    )
    return save_report(
        answers, f"{folder or make_temp_path(spark, 'analyst')}/answers"
    ).drop("error")
