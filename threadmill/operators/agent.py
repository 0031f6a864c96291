"""Run a tool-calling agent over a table of requests.

All pending requests are processed together. Each iteration runs their tool calls, sends the results to the model
and persists its replies. An iteration is one Spark job whose output feeds the next, so executor loss or a
restart never repeats a model call whose reply was persisted.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import compress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, when

from threadmill.functions.messages import (
    MESSAGES,
    EMPTY_MESSAGES,
    as_messages,
    message,
    build_prompt,
)
from threadmill.functions.text import sql_literal
from threadmill.models.chat import USAGE, ChatModel, ask
from threadmill.operators.threads import SYSTEM_PROMPT
from threadmill.operators.tools import HITS_TYPE, OUTCOME_TYPES, Tool, dispatch
from threadmill.session import materialize, collect_aggregates
from threadmill.sources.saved import AppendOnlyTable

# Metadata stored alongside each step's message. ``tool`` is null for model replies.
STEP_METADATA_TYPE = f"""ARRAY<STRUCT<
    round_no: INT, at: TIMESTAMP, usage: {USAGE}, tool: STRING, result: DOUBLE, has_output: BOOLEAN, error: STRING,
    hits: {HITS_TYPE}>>"""

# ``steps`` holds the agent's messages so far, ``notes`` their metadata, and ``round_no`` the model reply count.
_PROGRESS_SCHEMA = f"""
    request_id BIGINT, received_at TIMESTAMP, user_id STRING, messages {MESSAGES}, steps {MESSAGES}, notes {STEP_METADATA_TYPE},
    round_no INT, status STRING, error STRING"""

_IS_PENDING = "status = 'called'"
_PENDING_CALLS = "try_element_at(steps, -1).tool_calls"
_CALL_CONTEXT = (
    "user_id",
    "received_at AS called_at",
    "array(unix_micros(received_at), request_id, round_no, call_index) AS turn",
)


@dataclass(frozen=True)
class Agent:
    """A model, its tools and its system prompt. Each request is limited to ``max_rounds`` model calls."""

    model: ChatModel
    tools: Sequence[Tool] = ()
    system_prompt: str | None = SYSTEM_PROMPT
    max_rounds: int = 8

    def foreseen_calls(self, requests: DataFrame) -> DataFrame:
        """Return all tool calls that a ``ForeseeableModel`` will make for ``requests``, ready for dispatch."""
        prompts = requests.withColumn(
            "prompt", build_prompt(as_messages("messages"), self.system_prompt)
        )
        return (
            self.model.foresee(prompts, [tool.spec() for tool in self.tools])
            .selectExpr(
                "*",
                f"posexplode(slice(rounds, 1, {self.max_rounds})) AS (earlier_rounds, calls)",
            )
            .selectExpr(
                "*",
                "earlier_rounds + 1 AS round_no",
                "posexplode(calls) AS (call_index, entry)",
            )
            .selectExpr("request_id", "entry.name", "entry.arguments", *_CALL_CONTEXT)
        )


@dataclass(frozen=True)
class PrecomputedCalls:
    """Precomputed ``outcomes`` of all calls to the tools in ``names``, keyed by ``turn``."""

    names: Sequence[str]
    outcomes: DataFrame


class AgentRun:
    """A resumable agent run, persisted under ``path`` as one row per request and iteration.

    ``status`` is ``called`` while tool calls are pending. Terminal statuses are ``answered``, ``max_rounds`` and
    ``failed`` (with the model's ``error``). If ``histories`` has a ``history`` for a ``request_id``, it is prepended
    to the request's messages in the prompt. Neither the history nor the system prompt is persisted here.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        agent: Agent,
        histories: DataFrame | None = None,
        prepared: PrecomputedCalls | None = None,
    ):
        self.agent = agent
        self._histories = histories
        self._prepared = prepared
        self._progress = AppendOnlyTable(spark, path, _PROGRESS_SCHEMA)
        self._is_resumed = False

    def answer(self, requests: DataFrame) -> AgentRun:
        """Run pending requests to completion, resuming interrupted or failed ones from their last saved state."""
        ready = requests.join(
            self._progress.read(), "request_id", "left_anti"
        ).selectExpr(
            "request_id",
            "received_at",
            "user_id",
            f"{as_messages('messages')} AS messages",
            f"{EMPTY_MESSAGES} AS steps",
            f"CAST(array() AS {STEP_METADATA_TYPE}) AS notes",
            "0 AS round_no",
        )
        self._is_resumed = self._progress.exists()
        if self._is_resumed:
            unfinished = materialize(
                self._latest().filter(f"{_IS_PENDING} OR status = 'failed'")
            )
            ready = ready.union(
                unfinished.filter("status = 'failed'").select(ready.columns)
            )
            self._finish(unfinished)
        self._finish(self._call_model(ready))
        return self

    def finished(self) -> DataFrame:
        """Return the final row of each request finished by ``answer``, with ``raw_answer`` set if it was answered."""
        df = self._latest() if self._is_resumed else self._progress.read()
        raw_answer = "if(status = 'answered', try_element_at(steps, -1).content, NULL) AS raw_answer"
        return df.filter(f"NOT {_IS_PENDING}").selectExpr("*", raw_answer)

    def trail(self) -> DataFrame:
        """Return one row per tool call with its outcome, plus one per final reply or failure."""
        calls = """zip_with(steps, notes, (step, note) -> if(step.role = 'tool', struct(
            note.round_no, note.tool AS name, note.result, if(note.has_output, step.content, NULL) AS output,
            note.error, if(status = 'max_rounds' AND note.round_no = round_no, status, 'called') AS status), NULL))"""
        final_step = """if(status = 'max_rounds', NULL, struct(
            round_no + int(status = 'failed') AS round_no, NULL AS name, NULL AS result, NULL AS output,
            error, status))"""
        return self.finished().selectExpr(
            "request_id", f"inline(array_compact({calls} || array({final_step})))"
        )

    def _latest(self) -> DataFrame:
        latest = (
            self._progress.read()
            .groupBy("request_id")
            .agg(expr("max_by(struct(*), size(steps)) AS row"))
        )
        return latest.selectExpr("row.*")

    def _finish(self, df: DataFrame) -> None:
        """Iterate until no request is pending. Each query plan includes only the tools with pending calls."""
        tools = self.agent.tools
        pending_exprs = [
            f"bool_or(array_contains({_PENDING_CALLS}.name, {sql_literal(tool.name)}))"
            for tool in tools
        ]
        while True:
            pending = df.filter(_IS_PENDING)
            max_calls, *tool_mask = collect_aggregates(
                pending, f"max(size({_PENDING_CALLS}))", *pending_exprs
            )
            if max_calls is None:
                return
            df = self._call_model(
                self._run_tools(pending, list(compress(tools, tool_mask)), max_calls)
            )

    def _call_model(self, df: DataFrame) -> DataFrame:
        agent, messages = self.agent, "messages || steps"
        if self._histories is not None:
            df = df.join(self._histories, "request_id", "left")
            messages = f"nvl(history, array()) || {messages}"
        within_limit = f"round_no < {agent.max_rounds}"
        prompt = when(expr(within_limit), build_prompt(messages, agent.system_prompt))
        replies = ask(
            agent.model,
            df.withColumn("prompt", prompt),
            [tool.spec() for tool in agent.tools],
        )
        status = f"""CASE
            WHEN NOT {within_limit} THEN 'max_rounds'
            WHEN reply.error IS NOT NULL THEN 'failed'
            WHEN array_size(reply.tool_calls) > 0 THEN 'called'
            ELSE 'answered' END"""
        assistant_message = message("'assistant'", "reply.content", "reply.tool_calls")
        # Calling now() in a lambda keeps the timestamp out of the generated code, so iterations can reuse that code.
        metadata_lambda = (
            "usage -> struct(round_no + 1, now(), usage, NULL, NULL, NULL, NULL, NULL)"
        )
        metadata = f"CAST(transform(array(reply.usage), {metadata_lambda}) AS {STEP_METADATA_TYPE})"
        return self._progress.append(
            replies.selectExpr("*", f"{status} AS status").selectExpr(
                "* EXCEPT (steps, notes, round_no, reply)",
                f"if(reply.error IS NULL, steps || array({assistant_message}), steps) AS steps",
                f"if(reply.error IS NULL, notes || {metadata}, notes) AS notes",
                "round_no + int(reply.error IS NULL) AS round_no",
                "if(status = 'failed', reply.error, NULL) AS error",
            )
        )

    def _run_tools(
        self, df: DataFrame, tools: Sequence[Tool], max_calls: int
    ) -> DataFrame:
        """Run the pending tool calls and append one tool message per call.

        Request state is attached to the first call's row, so collecting outcomes only needs a shuffle if some
        request made multiple calls.
        """
        request = (
            "struct(request_id, received_at, user_id, messages, steps, notes, round_no)"
        )
        calls = df.selectExpr(
            "*", f"posexplode({_PENDING_CALLS}) AS (call_index, entry)"
        ).selectExpr(
            "request_id",
            f"if(call_index = 0, {request}, NULL) AS carried",
            "call_index",
            "entry.*",
            *_CALL_CONTEXT,
        )
        tools_to_run = [
            tool
            for tool in tools
            if not (self._prepared and tool.name in self._prepared.names)
        ]
        results = dispatch(calls, tools_to_run)
        values = f"struct({', '.join(OUTCOME_TYPES)})"
        if len(tools_to_run) < len(tools):
            results = results.join(
                self._prepared.outcomes.selectExpr("turn", f"{values} AS prepared"),
                "turn",
                "left",
            )
            values = f"nvl(prepared, {values})"
        outcome = f"struct(call_index, call_id, name, {values} AS it)"
        if max_calls == 1:
            request_outcomes = results.selectExpr(
                "carried AS request", f"array({outcome}) AS outcomes"
            )
        else:
            request_outcomes = results.groupBy("request_id").agg(
                expr("any_value(carried, true) AS request"),
                expr(f"sort_array(collect_list({outcome})) AS outcomes"),
            )
        text = "coalesce(o.it.output, string(o.it.result), concat('Error: ', o.it.error), 'null')"
        tool_message = message("'tool'", text, tool_call_id="o.call_id")
        metadata = """struct(
            request.round_no, now(), NULL, o.name, o.it.result, o.it.output IS NOT NULL, o.it.error, o.it.hits)"""
        return request_outcomes.selectExpr(
            "request.* EXCEPT (steps, notes)",
            f"request.steps || transform(outcomes, o -> {tool_message}) AS steps",
            f"request.notes || CAST(transform(outcomes, o -> {metadata}) AS {STEP_METADATA_TYPE}) AS notes",
        )
