"""Jobs that run tools, models and end-to-end agents over request tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from threadmill.functions.catalog import CALCULATOR, CatalogFunction, weather_lookup
from threadmill.functions.messages import array_size_or_zero
from threadmill.models.chat import ChatModel
from threadmill.models.standins import ECHO_MODEL, SCRIPTED_MODEL
from threadmill.operators import chats, threads
from threadmill.operators.agent import Agent, AgentRun
from threadmill.operators.assistant import Assistant, AssistantSettings
from threadmill.operators.checkpoints import CheckpointTable
from threadmill.operators.inference import ReplyTable
from threadmill.operators.memory import MemoryStore
from threadmill.operators.requests import build_pending_requests
from threadmill.operators.tools import (
    Tool,
    dispatch,
    function_tool,
    memory_tools,
    search_tool,
    with_arguments,
)
from threadmill.plans.indexing import build_article_retriever
from threadmill.session import materialize, make_temp_path, run_concurrently
from threadmill.sources.tables import read_table, register_table, stream_table
from threadmill.streaming.answers import reply_to_requests


def _waiting(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_pending_requests(read_table(spark, data_dir, "chat_requests"))


def _build_weather_lookup(spark: SparkSession, data_dir: str) -> CatalogFunction:
    return weather_lookup(register_table(spark, data_dir, "city_weather"))


def register_function_tools(spark: SparkSession, data_dir: str) -> list[Tool]:
    """Register the calculator and weather lookup in the catalog and return them as tools."""
    return [
        function_tool(spark, CALCULATOR),
        function_tool(spark, _build_weather_lookup(spark, data_dir)),
    ]


def _replay_logged_calls(
    spark: SparkSession, data_dir: str, function: CatalogFunction, output_col: str
) -> DataFrame:
    """Register a function and replay its logged calls, invoking it by name from SQL."""
    calls = threads.extract_logged_calls(
        read_table(spark, data_dir, "thread_messages"), function.name
    )
    arguments = ", ".join(parameter.name for parameter in function.parameters)
    return spark.sql(
        f"SELECT seq, call_index, {arguments}, {function.register(spark)}({arguments}) AS {output_col} FROM {{calls}}",
        calls=with_arguments(calls, function.parameters),
    )


def calculator_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the calculator's catalog function on every logged calculator call."""
    return _replay_logged_calls(spark, data_dir, CALCULATOR, "result")


def weather_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the weather lookup's catalog function on every logged weather call."""
    return _replay_logged_calls(
        spark, data_dir, _build_weather_lookup(spark, data_dir), "report"
    )


def tool_dispatch(
    spark: SparkSession,
    data_dir: str,
    extra_tools: Sequence[Tool] = (),
    folder: str | None = None,
    index_folder: str | None = None,
) -> DataFrame:
    """Run all pending tool calls in the logged threads.

    Saves are written to the memory store in ``folder``. Searches use the index in ``index_folder``, if provided.
    """
    store = MemoryStore(spark, folder or make_temp_path(spark, "memory"))
    calls, functions, memory = run_concurrently(
        spark,
        lambda: materialize(
            threads.get_pending_calls(read_table(spark, data_dir, "thread_messages"))
        ),
        lambda: register_function_tools(spark, data_dir),
        lambda: memory_tools(
            store.merge_log(read_table(spark, data_dir, "memory_calls")), "dispatch"
        ),
    )
    search = search_tool(
        build_article_retriever(spark, data_dir, index_folder), ids_only=True
    )
    tools = [*functions, search, *memory, *extra_tools]
    return dispatch(calls, tools).selectExpr(
        "thread_id", "call_index", "call_id", "name", "result", "output", "error"
    )


def batch_infer(
    spark: SparkSession,
    data_dir: str,
    model: ChatModel = ECHO_MODEL,
    tools: Sequence[Tool] = (),
    folder: str | None = None,
) -> DataFrame:
    """Call the model once per request that has no saved reply, and return all replies and failures."""
    replies = ReplyTable(spark, folder or make_temp_path(spark, "replies")).infer(
        _waiting(spark, data_dir), model, tools
    )
    n_tool_calls = (
        f"if(error IS NULL, {array_size_or_zero('tool_calls')}, NULL) AS n_tool_calls"
    )
    return replies.read().selectExpr(
        "request_id", "n_input", "content", n_tool_calls, "error"
    )


def request_reply_stream(
    spark: SparkSession,
    data_dir: str,
    model: ChatModel = ECHO_MODEL,
    folder: str | None = None,
) -> DataFrame:
    """Answer the stream's unprocessed requests, then stop and return one formatted reply per request."""
    return reply_to_requests(
        stream_table(spark, data_dir, "chat_requests"),
        model,
        folder or make_temp_path(spark, "replies"),
    )


def thread_echo_chat(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Restore each thread, echo its pending requests in order, and save its new state."""
    checkpoints = read_table(spark, data_dir, "saved_checkpoints")
    return chats.run_echo_chat(
        _waiting(spark, data_dir),
        CheckpointTable(spark, folder or make_temp_path(spark, "echo"), checkpoints),
    )


def memory_agent_batch(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Run the remember and recall clauses of pending requests, with earlier saves visible to later recalls."""
    store = MemoryStore(
        spark, folder or make_temp_path(spark, "notes"), rewrite_dots=False
    )
    return chats.run_memory_clauses(_waiting(spark, data_dir), store)


def tool_agent_batch(
    spark: SparkSession,
    data_dir: str,
    model: ChatModel = SCRIPTED_MODEL,
    folder: str | None = None,
) -> DataFrame:
    """Answer pending requests with calculator and weather tools, returning one row per tool call and per answer."""
    run = AgentRun(
        spark,
        folder or make_temp_path(spark, "agent"),
        Agent(model, register_function_tools(spark, data_dir)),
    )
    trajectory = run.answer(_waiting(spark, data_dir)).trail()
    return trajectory.selectExpr(
        "request_id", "round_no", "name AS tool", "result", "output AS report", "status"
    )


def build_assistant(
    spark: SparkSession, data_dir: str, folder: str | None = None, **settings: object
) -> Assistant:
    """Build the full assistant over the tables in ``data_dir``, with optional :class:`AssistantSettings` overrides."""
    tables = {
        "requests_table": "chat_requests",
        "checkpoints_table": "saved_checkpoints",
        "memory_calls_table": "memory_calls",
        "articles_table": "kb_articles",
        "weather_table": "city_weather",
    }
    table_names = {
        setting: register_table(spark, data_dir, table)
        for setting, table in tables.items()
    }
    return Assistant(
        spark,
        AssistantSettings(
            folder or make_temp_path(spark, "assistant"), **{**table_names, **settings}
        ),
    )


def assistant_batch(
    spark: SparkSession, data_dir: str, folder: str | None = None, **settings: object
) -> DataFrame:
    """Run the full assistant on all pending requests and return one row per request with its tools and answer."""
    return (
        build_assistant(spark, data_dir, folder, **settings)
        .run()
        .answers()
        .drop("error")
    )


def assistant_items(
    spark: SparkSession, data_dir: str, folder: str | None = None, **settings: object
) -> DataFrame:
    """Run the full assistant and return one row per client-facing tool call, tool result and formatted answer."""
    return build_assistant(spark, data_dir, folder, **settings).run().items()


def assistant_responses(
    spark: SparkSession, data_dir: str, folder: str | None = None, **settings: object
) -> DataFrame:
    """Run the full assistant and return each response with the custom outputs needed to continue its thread."""
    return build_assistant(spark, data_dir, folder, **settings).run().responses()


def assistant_traces(
    spark: SparkSession, data_dir: str, folder: str | None = None, **settings: object
) -> DataFrame:
    """Run the full assistant and return each request's session and tree of model, tool and article fetch spans."""
    spans = build_assistant(spark, data_dir, folder, **settings).run().spans()
    return spans.select(
        "request_id",
        "span_index",
        "parent_index",
        "session_id",
        "span_type",
        "tool",
        "n_input",
        "article_id",
        "score",
    )
