"""Run batch chat inference over a table of message lists, persisting every reply or error."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from threadmill.functions.messages import as_messages
from threadmill.models.chat import INVALID_REQUEST, ChatModel, ask
from threadmill.operators.tools import Tool
from threadmill.sources.saved import UpsertTable
from threadmill.sources.schemas import TOOL_CALLS_TYPE


def with_reply(
    requests: DataFrame, model: ChatModel, tools: Sequence[Tool] = ()
) -> DataFrame:
    """Add the model's ``reply`` to each request's ``messages``. Tools are passed to the model but not executed."""
    prompts = requests.selectExpr(
        "*", f"if(messages IS NULL, NULL, {as_messages('messages')}) AS prompt"
    )
    return ask(model, prompts, [tool.spec() for tool in tools])


class ReplyTable:
    """Stores one reply or error per request under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        schema = f"request_id BIGINT, n_input INT, content STRING, tool_calls {TOOL_CALLS_TYPE}, error STRING"
        self._table = UpsertTable(spark, path, schema, ["request_id"])

    def read(self) -> DataFrame:
        return self._table.read()

    def infer(
        self, requests: DataFrame, model: ChatModel, tools: Sequence[Tool] = ()
    ) -> ReplyTable:
        """Call the model for new requests and retry failed ones, unless invalid. Requests must be distinct."""
        completed = self.read().filter(f"error IS NULL OR error = '{INVALID_REQUEST}'")
        replies = with_reply(
            requests.join(completed, "request_id", "left_anti"), model, tools
        )
        self._table.upsert(
            replies.selectExpr(
                "request_id", "nvl(array_size(messages), 0) AS n_input", "reply.*"
            )
        )
        return self
