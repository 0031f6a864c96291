"""Stand-in chat models in native expressions, for dry runs, load tests and tests. None understands language."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from threadmill.functions.messages import last_user_content
from threadmill.models.chat import ToolSpec, reply_of
from threadmill.sources.schemas import TOOL_CALLS_TYPE

ECHO_PREFIX = "You said: "

# The clause forms that the scripted model knows.
WEATHER_PATTERN = r"(?s)\Aweather in (.*)\z"
ARITHMETIC_PATTERN = r"\A([A-Za-z]+) (it|-?\d+(?:\.\d+)?) and (-?\d+(?:\.\d+)?)\z"
REMEMBER_PATTERN = r"(?s)\Aremember (.*?): (.*)\z"
RECALL_PATTERN = r"(?s)\Arecall (.*)\z"
QUESTION_PATTERN = r"(?s)\A(.*\?)\z"


def split_clauses(text: str) -> str:
    """SQL for the pieces of a text between semicolons, without outer spaces."""
    return f"transform(split(nvl({text}, ''), ';'), piece -> trim(piece))"


def extract_clause_group(form: str, group: int) -> str:
    """SQL for a captured part of the column or variable ``clause``."""
    return f"regexp_extract(clause, r'{form}', {group})"


def echo(messages: str) -> str:
    """SQL for the echo of the last of the messages."""
    return f"concat('{ECHO_PREFIX}', nvl(try_element_at({messages}, -1).content, ''))"


@dataclass(frozen=True)
class EchoModel:
    """Repeats the last message. With ``blocks`` it replies as reasoning models do, in an array of typed blocks."""

    blocks: bool = False

    def respond(self, rows: DataFrame, tools: Sequence[ToolSpec]) -> DataFrame:
        text = echo("prompt")
        if self.blocks:
            reasoning = "map('type', 'reasoning', 'summary', 'Repeat it.')"
            text = f"to_json(array({reasoning}, map('type', 'text', 'text', {text})))"
        return rows.selectExpr("*", f"{reply_of(text)} AS reply")


class ScriptedModel:
    """Calls one tool per reply, for each clause of the request's last user message in turn, and then echoes it.

    It knows ``weather in CITY``, ``OPERATION A and B``, where A may be ``it`` for the previous result,
    ``remember KEY: INFO``, ``recall QUERY`` and questions, each only if the matching tool is bound.
    """

    def respond(self, rows: DataFrame, tools: Sequence[ToolSpec]) -> DataFrame:
        state = self._read(rows, tools).selectExpr(
            "*", "get(_clauses, size(_results)) AS clause"
        )
        answer = f"if(clause IS NULL, concat('{ECHO_PREFIX}', _said), NULL)"
        reply = reply_of(answer, self._calls(tools, "size(_results)"))
        return state.selectExpr(
            "* EXCEPT (_said, _results, _clauses, clause)", f"{reply} AS reply"
        )

    def foresee(self, rows: DataFrame, tools: Sequence[ToolSpec]) -> DataFrame:
        rounds = f"transform(_clauses, (clause, number) -> CAST({self._calls(tools, 'number')} AS {TOOL_CALLS_TYPE}))"
        return self._read(rows, tools).selectExpr(
            "* EXCEPT (_said, _results, _clauses)", f"{rounds} AS rounds"
        )

    def _read(self, rows: DataFrame, tools: Sequence[ToolSpec]) -> DataFrame:
        """Add what the user ``_said``, its ``_clauses`` that call for a tool, and the tools' ``_results`` so far."""
        known = "|".join(
            ["(?!)", *(f"(?:{pattern})" for _, pattern, _ in self._forms(tools))]
        )
        own = "filter(prompt, m -> NOT m.restored)"
        return rows.selectExpr(
            "*",
            f"nvl({last_user_content(own)}, '') AS _said",
            f"filter({own}, m -> m.tool_call_id IS NOT NULL) AS _results",
        ).selectExpr(
            "*",
            f"filter({split_clauses('_said')}, c -> c RLIKE r'{known}') AS _clauses",
        )

    def _calls(self, tools: Sequence[ToolSpec], number: str) -> str:
        """SQL for the calls that ``clause`` makes as the request's call of that number."""
        forms = self._forms(tools)
        cases = (
            f"WHEN clause RLIKE r'{form}' THEN {_tool_call_sql(name, number, args)}"
            for name, form, args in forms
        )
        return f"CASE WHEN clause IS NULL THEN NULL {' '.join(cases)} END"

    @staticmethod
    def _forms(tools: Sequence[ToolSpec]) -> list[tuple[str, str, dict[str, str]]]:
        """Tool, clause form and SQL for the arguments, in the order in which the forms are tried."""
        calculated = (
            "filter(_results, m -> startswith(m.tool_call_id, 'simple_calculator:'))"
        )
        last_result = f"try_element_at({calculated}, -1).content"
        operation, a, b = (
            extract_clause_group(ARITHMETIC_PATTERN, group) for group in (1, 2, 3)
        )
        operands = {
            "operation": operation,
            "a": f"try_cast(if({a} = 'it', {last_result}, {a}) AS DOUBLE)",
            "b": f"double({b})",
        }
        key, info = (extract_clause_group(REMEMBER_PATTERN, group) for group in (1, 2))
        fact = f"overlay(to_json(map('info', {info})) PLACING ' ' FROM 9 FOR 0)"  # with a space after the colon
        forms = [
            (
                "get_weather",
                WEATHER_PATTERN,
                {"city": extract_clause_group(WEATHER_PATTERN, 1)},
            ),
            ("simple_calculator", ARITHMETIC_PATTERN, operands),
            (
                "save_user_memory",
                REMEMBER_PATTERN,
                {"memory_key": key, "memory_data_json": fact},
            ),
            (
                "get_user_memory",
                RECALL_PATTERN,
                {"query": extract_clause_group(RECALL_PATTERN, 1)},
            ),
            ("search_documentation", QUESTION_PATTERN, {"query": "clause"}),
        ]
        return [form for form in forms if form[0] in {tool["name"] for tool in tools}]


class RelayModel:
    """Hands the last message to the first tool, as its ``query``, and then echoes that tool's output."""

    def respond(self, rows: DataFrame, tools: Sequence[ToolSpec]) -> DataFrame:
        last = "try_element_at(prompt, -1)"
        call = reply_of(
            tool_calls=_tool_call_sql(
                tools[0]["name"], "0", {"query": f"nvl({last}.content, '')"}
            )
        )
        return rows.selectExpr(
            "*",
            f"if({last}.tool_call_id IS NULL, {call}, {reply_of(echo('prompt'))}) AS reply",
        )


def _tool_call_sql(name: str, number: str, arguments: dict[str, str]) -> str:
    members = ", ".join(f"{value} AS {member}" for member, value in arguments.items())
    as_json = f"to_json(struct({members}), map('ignoreNullFields', 'false'))"
    return f"array(struct(concat('{name}:', {number}), '{name}', {as_json}))"


ECHO_MODEL = EchoModel()
SCRIPTED_MODEL = ScriptedModel()
RELAY_MODEL = RelayModel()
