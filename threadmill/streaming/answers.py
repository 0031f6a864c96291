"""Streaming jobs that write exactly one answer per request."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threadmill.functions.messages import with_formatted_text
from threadmill.models.chat import ChatModel
from threadmill.operators.inference import with_reply
from threadmill.operators.lookup import skew_safe_semi_join, lookup
from threadmill.operators.requests import build_pending_requests
from threadmill.operators.responses import displayed_answer_sql, summarize_streams
from threadmill.sources.saved import MAX_PARTS, AppendOnlyTable
from threadmill.sources.schemas import SCHEMAS
from threadmill.streaming.trigger import run_available_now

_ANSWERS_SCHEMA = "request_id BIGINT, content STRING, had_error BOOLEAN"


class AnswerAssembler:
    """Reassembles interleaved response lines, and writes each answer in the micro-batch that completes it.

    Lines of incomplete requests are buffered in a persisted table rather than in task memory, with no timeout.
    Each batch looks up only the requests it has lines for. After ``max_parts`` batches, compaction removes the
    buffered lines of completed requests.
    """

    def __init__(self, spark: SparkSession, path: str, max_parts: int = MAX_PARTS):
        self._path, self._max_parts = path, max_parts
        self._answers = AppendOnlyTable(
            spark, f"{path}/answers", _ANSWERS_SCHEMA, max_parts
        )
        self._waiting = AppendOnlyTable(
            spark, f"{path}/waiting", SCHEMAS["response_lines"], max_parts
        )

    def follow(self, lines: DataFrame) -> AnswerAssembler:
        """Process all new response lines from the stream."""
        run_available_now(lines, f"{self._path}/progress", self._assemble)
        return self

    def requests(self) -> DataFrame:
        """Return every request seen so far with a ``complete`` flag and, if complete, its answer."""
        completed = self._answers.read().selectExpr(
            "request_id", "true AS complete", "content", "had_error"
        )
        buffered = (
            self._waiting.read()
            .selectExpr("request_id", "false AS complete")
            .distinct()
        )
        return completed.unionByName(
            buffered.join(completed, "request_id", "left_anti"),
            allowMissingColumns=True,
        )

    def compact(self) -> None:
        """Rewrite the buffer table, dropping duplicates and the lines of answered requests."""
        self._waiting.replace(
            lookup(
                self._waiting.read(), self._answers.read(), "request_id", "left_anti"
            ).distinct()
        )

    def _assemble(self, batch: DataFrame) -> None:
        existing_answers = self._answers.read_range("request_id", like=batch)
        buffered_lines = skew_safe_semi_join(
            self._waiting.read_range("request_id", like=batch), batch, "request_id"
        )
        new_answers = self._answers.append(
            summarize_streams(batch.unionByName(buffered_lines))
            .filter("complete")
            .join(existing_answers, "request_id", "left_anti")
            .selectExpr(
                "request_id",
                f"{displayed_answer_sql('streamed')} AS content",
                "error IS NOT NULL AS had_error",
            )
        )
        self._waiting.append(
            lookup(
                batch, existing_answers.union(new_answers), "request_id", "left_anti"
            )
        )
        if len(self._waiting.live_folders()) > self._max_parts:
            self.compact()


def reply_to_requests(requests: DataFrame, model: ChatModel, path: str) -> DataFrame:
    """Answer new requests from the stream and return all replies. Duplicate requests do not trigger a model call."""
    replies = AppendOnlyTable(
        requests.sparkSession,
        f"{path}/replies",
        "request_id BIGINT, user_id STRING, answer STRING, error STRING",
    )

    def process_batch(batch: DataFrame) -> None:
        existing_replies = replies.read_range("request_id", like=batch)
        new_replies = with_reply(
            build_pending_requests(batch).join(
                existing_replies, "request_id", "left_anti"
            ),
            model,
        )
        replies.append(
            with_formatted_text(new_replies, "reply.content", "answer").selectExpr(
                "*", "reply.error"
            )
        )

    run_available_now(requests, f"{path}/progress", process_batch)
    return replies.read()
