"""End-to-end assistant with thread history, five tools, long-term memory, formatting, checkpointing and tracing.

Results are equivalent to processing requests sequentially by ``received_at`` and id. The model sees the thread's
full history, including earlier requests, and a memory read sees exactly the writes up to its own round.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from threadmill.functions.catalog import CALCULATOR, weather_lookup
from threadmill.functions.messages import (
    MESSAGES,
    EMPTY_MESSAGES,
    message,
    with_formatted_text,
)
from threadmill.models.chat import ChatModel, ForeseeableModel
from threadmill.models.embedders import DEFAULT_EMBEDDER, Embedder
from threadmill.models.standins import SCRIPTED_MODEL
from threadmill.operators.agent import (
    STEP_METADATA_TYPE,
    Agent,
    AgentRun,
    PrecomputedCalls,
)
from threadmill.operators.agent_traces import SPANS_SCHEMA, request_spans
from threadmill.operators.checkpoints import CheckpointTable
from threadmill.operators.documents import parse_change_feed, extract_valid_documents
from threadmill.operators.index import VectorIndex
from threadmill.operators.memory import MemoryStore, namespace_sql
from threadmill.operators.ordered import OrderedGroups, lag_value
from threadmill.operators.requests import (
    EXPLICIT_THREAD_ID,
    custom_outputs,
    build_pending_requests,
)
from threadmill.operators.retrieval import id_list_sql
from threadmill.operators.threads import SYSTEM_PROMPT
from threadmill.operators.tools import (
    HITS_TYPE,
    Tool,
    dispatch,
    function_tool,
    memory_tools,
    extract_save_calls,
    search_tool,
)
from threadmill.session import materialize, materialize_and_count, run_concurrently
from threadmill.sources.saved import AppendOnlyTable, UpsertTable
from threadmill.sources.tables import DEFAULT_DATABASE

log = logging.getLogger(__name__)

_WRITER_NAME = "assistant"
_ITEMS_TYPE = """ARRAY<STRUCT<
    item_type: STRING, call_id: STRING, name: STRING, arguments: STRING, result: DOUBLE, content: STRING>>"""
# ``items`` are returned to the client; ``writes`` are the messages the request appends to its thread.
_ANSWERS_SCHEMA = f"""
    request_id BIGINT, received_at TIMESTAMP, thread_id STRING, new_thread BOOLEAN, user_id STRING, session_id STRING,
    custom_outputs STRING, status STRING, error STRING, answer STRING, items {_ITEMS_TYPE}, writes {MESSAGES}, n_sent INT,
    notes {STEP_METADATA_TYPE}"""
_PRECOMPUTED_CALLS_SCHEMA = f"""
    request_id BIGINT, name STRING, arguments STRING, user_id STRING, called_at TIMESTAMP, turn ARRAY<BIGINT>,
    result DOUBLE, output STRING, error STRING, hits {HITS_TYPE}"""

# The formatted answer is appended as a separate message after the raw one, unless the answer is empty.
_FORMATTED_ANSWER_MESSAGES = f"""if(raw_answer <> '', array({message("'assistant'", "answer")}), {EMPTY_MESSAGES})"""
# For searches, the model receives the article text while the client receives only the article ids.
_CLIENT_TOOL_OUTPUT = f"if(note.tool <=> '{CALCULATOR.name}', NULL, nvl({id_list_sql('note.hits.id')}, step.content))"
_CLIENT_ITEMS = f"""
    flatten(zip_with(steps, notes, (step, note) -> if(step.role = 'tool',
        CAST(array(struct(
            'function_call_output', step.tool_call_id, note.tool, NULL, note.result, {_CLIENT_TOOL_OUTPUT})) AS {_ITEMS_TYPE}),
        CAST(transform(nvl(step.tool_calls, array()), call -> struct(
            'function_call', call.call_id, call.name, call.arguments, NULL, NULL)) AS {_ITEMS_TYPE}))))
    || CAST(if(raw_answer <> '', array(struct('message', NULL, NULL, NULL, NULL, answer)), array()) AS {_ITEMS_TYPE})"""


@dataclass(frozen=True)
class AssistantSettings:
    """Input tables, output location and models for the assistant. Table names are SQL identifiers."""

    folder: str
    requests_table: str = "chat_requests"
    checkpoints_table: str = "saved_checkpoints"
    memory_calls_table: str = "memory_calls"
    articles_table: str = "kb_articles"
    weather_table: str = "city_weather"
    # The index is built from the articles only if it is missing, so this may point to one that other jobs keep in sync.
    index_folder: str | None = None
    changes_table: str | None = None
    function_database: str = DEFAULT_DATABASE
    model: ChatModel = SCRIPTED_MODEL
    embedder: Embedder = DEFAULT_EMBEDDER
    extra_tools: Sequence[Tool] = ()
    system_prompt: str = SYSTEM_PROMPT
    max_rounds: int = 8
    agent_version: int = 1


class Assistant:
    """Answers pending requests. All writes are idempotent, so an interrupted run can safely be rerun.

    If a model call fails, the request is reported with its error, leaves its thread unchanged, and is retried on
    the next run.
    """

    def __init__(self, spark: SparkSession, settings: AssistantSettings):
        self.spark = spark
        self.settings = settings
        folder = settings.folder
        self.index = VectorIndex(
            spark, settings.index_folder or f"{folder}/index", settings.embedder
        )
        self.store = MemoryStore(spark, f"{folder}/memory", settings.embedder)
        self.checkpoints = CheckpointTable(
            spark, f"{folder}/checkpoints", spark.table(settings.checkpoints_table)
        )
        self._answers = UpsertTable(
            spark, f"{folder}/answers", _ANSWERS_SCHEMA, ["request_id"]
        )
        self._spans = AppendOnlyTable(spark, f"{folder}/spans", SPANS_SCHEMA)

    def run(self) -> Assistant:
        """Sync the index and memory store, then answer all pending requests."""
        spark, settings = self.spark, self.settings
        functions = CALCULATOR, weather_lookup(settings.weather_table)
        search, _, function_tools, (pending, heads) = run_concurrently(
            spark,
            self._search_tool,
            lambda: self.store.merge_log(spark.table(settings.memory_calls_table)),
            lambda: [
                function_tool(spark, function, settings.function_database)
                for function in functions
            ],
            self._waiting,
        )
        tools = [
            *function_tools,
            search,
            *memory_tools(self.store, _WRITER_NAME),
            *settings.extra_tools,
        ]
        agent = Agent(
            settings.model, tools, settings.system_prompt, settings.max_rounds
        )
        if isinstance(settings.model, ForeseeableModel):
            precomputed = self._prepare(agent, search, pending)
            self._answer(
                pending,
                AgentRun(
                    spark,
                    self._progress_folder("progress"),
                    agent,
                    prepared=precomputed,
                ),
            )
        else:
            self._answer_in_waves(agent, pending, heads)
        self.checkpoints.append_turns(self._settled(), heads)
        self._trace()
        return self

    def answers(self) -> DataFrame:
        """Return one row per request with the tools called, the answer or error, and the resulting thread length."""
        tools = "array_join(notes.tool, ',') AS tools"
        columns = (
            "request_id",
            EXPLICIT_THREAD_ID,
            "user_id",
            tools,
            "status",
            "answer",
            "n_messages",
            "error",
        )
        return self._with_thread_length(self._answers.read()).selectExpr(*columns)

    def items(self) -> DataFrame:
        """Return each request's response items by ``item_index``: tool calls, tool results and the formatted answer."""
        items = self._answers.read().selectExpr(
            "request_id", "posexplode(items) AS (item_index, item)"
        )
        return items.selectExpr("request_id", "item_index", "item.*")

    def responses(self) -> DataFrame:
        """Return the client responses. Passing ``custom_outputs`` back as custom inputs continues the thread."""
        return self._answers.read().selectExpr(
            "request_id",
            EXPLICIT_THREAD_ID,
            "if(new_thread, thread_id, NULL) AS new_thread_id",
            "user_id",
            "custom_outputs",
            "size(items) AS n_items",
            "nvl(answer, '') AS content",
        )

    def spans(self) -> DataFrame:
        """Return the spans of all checkpointed requests, in the schema that the trace reports expect."""
        return self._spans.read()

    def _search_tool(self) -> Tool:
        if not self.index.exists():
            self.index.build(
                extract_valid_documents(self.spark.table(self.settings.articles_table))
            )
        if self.settings.changes_table:
            self.index.sync(
                parse_change_feed(self.spark.table(self.settings.changes_table))
            )
        return search_tool(self.index.retriever())

    def _settled(self) -> DataFrame:
        return self._answers.read().filter("status <> 'failed'")

    def _waiting(self) -> tuple[DataFrame, DataFrame]:
        """Checkpoint any turns left by an interrupted run, then return the pending requests and their thread heads."""
        if (
            self._answers.exists()
            and not (
                unrecorded := self.checkpoints.unrecorded(self._settled())
            ).isEmpty()
        ):
            self.checkpoints.append_turns(
                unrecorded, self.checkpoints.heads(unrecorded)
            )
        requests = build_pending_requests(
            self.spark.table(self.settings.requests_table)
        )
        pending = materialize(self.checkpoints.unrecorded(requests))
        return pending, self.checkpoints.heads(pending)

    def _progress_folder(self, name: str) -> str:
        """Return a path that is stable until answers are saved, so a rerun can resume from it."""
        return f"{self.settings.folder}/waves/{self._answers.version()}/{name}"

    def _prepare(
        self, agent: Agent, search: Tool, pending: DataFrame
    ) -> PrecomputedCalls:
        """Precompute all search and memory calls in one batch, persisting their outcomes before updating memory."""
        cache = AppendOnlyTable(
            self.spark, self._progress_folder("prepared"), _PRECOMPUTED_CALLS_SCHEMA
        )
        calls = materialize(
            agent.foreseen_calls(pending.join(cache.read(), "request_id", "left_anti"))
        )
        save_calls = extract_save_calls(
            calls.union(cache.read().select(calls.columns)), self.store
        )
        tools = [search, *memory_tools(self.store, all_saves=save_calls)]
        names = [tool.name for tool in tools]
        cache.append(dispatch(calls.filter(col("name").isin(names)), tools))
        self.store.put(save_calls, _WRITER_NAME)
        return PrecomputedCalls(names, cache.read())

    def _answer_in_waves(
        self, agent: Agent, pending: DataFrame, heads: DataFrame
    ) -> None:
        """Answer successive batches of requests with no pending predecessor in their thread or memory namespace.

        A thread's history is attached only to its next request, and is carried forward once that request finishes.
        """
        queue = pending.selectExpr(
            "*",
            f"nvl({namespace_sql('user_id', self.store.rewrite_dots)}, thread_id) AS memory",
        )
        for key in ("thread_id", "memory"):
            groups = OrderedGroups([key], ["received_at", "request_id"], like=queue)
            queue = materialize(
                groups.scan(queue, **{f"after_{key}": lag_value("request_id")})
            )
        first = queue.filter("after_thread_id IS NULL").join(
            self.checkpoints.histories(heads), "thread_id", "left"
        )
        queue = first.unionByName(
            queue.filter("after_thread_id IS NOT NULL"), allowMissingColumns=True
        )
        is_ready = "after_thread_id IS NULL AND after_memory IS NULL"
        while (queue_and_count := materialize_and_count(queue))[1]:
            batch = queue_and_count[0].filter(is_ready)
            blocked = queue_and_count[0].filter(f"NOT ({is_ready})")
            histories = batch.select("request_id", "history")
            finished = self._answer(
                batch,
                AgentRun(
                    self.spark, self._progress_folder("progress"), agent, histories
                ),
            )
            queue = _advance_queue(blocked, finished.join(histories, "request_id"))

    def _answer(self, requests: DataFrame, agent_run: AgentRun) -> DataFrame:
        """Run requests to completion, upsert their answers and return the saved rows."""
        outputs = f"{custom_outputs('thread_id')} AS custom_outputs"
        request_metadata = requests.selectExpr(
            "request_id", "thread_id", "new_thread", "session_id", outputs
        )
        finished = with_formatted_text(
            agent_run.answer(requests).finished(), "raw_answer", "answer"
        )
        exprs = (
            f"{_CLIENT_ITEMS} AS items",
            f"messages || steps || {_FORMATTED_ANSWER_MESSAGES} AS writes",
            "size(messages) AS n_sent",
        )
        return self._answers.upsert(
            finished.join(request_metadata, "request_id").selectExpr("*", *exprs)
        )

    def _with_thread_length(self, answers: DataFrame) -> DataFrame:
        lengths = self.checkpoints.read().selectExpr(
            "source_id AS request_id", "n_messages"
        )
        return answers.join(lengths, "request_id", "left")

    def _trace(self) -> None:
        """Write spans for untraced requests. Failures are logged, and the next run backfills the missing spans."""
        try:
            untraced = self._with_thread_length(
                self._settled().join(self.spans(), "request_id", "left_anti")
            )
            n_before_expr = "1 + n_messages - size(writes) + n_sent AS n_before"
            steps = untraced.selectExpr(
                "*", n_before_expr, "slice(writes, n_sent + 1, size(notes)) AS steps"
            )
            self._spans.append(request_spans(steps, self.settings.agent_version))
        except Exception:
            log.exception("The answers are saved, but their traces are not.")


def _advance_queue(queue: DataFrame, finished: DataFrame) -> DataFrame:
    """Clear dependencies on ``finished`` requests and pass each updated history to its thread's next request."""
    restored = message(
        "it.role", "it.content", "it.tool_calls", "it.tool_call_id", restored=True
    )
    new_history = f"nvl(history, array()) || if(status = 'failed', array(), transform(writes, it -> {restored})) AS grown"
    return (
        queue.join(
            finished.selectExpr("request_id AS after_thread_id", new_history),
            "after_thread_id",
            "left",
        )
        .join(
            finished.selectExpr("request_id AS after_memory", "true AS is_free"),
            "after_memory",
            "left",
        )
        .selectExpr(
            "* EXCEPT (after_thread_id, after_memory, history, grown, is_free)",
            "nvl2(grown, NULL, after_thread_id) AS after_thread_id",
            "nvl2(is_free, NULL, after_memory) AS after_memory",
            "nvl(grown, history) AS history",
        )
    )
