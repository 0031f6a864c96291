"""Run pending tool calls in batch. Each tool is a DataFrame transformation, such as a function call or a join."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, struct, when

from threadmill.functions.catalog import CatalogFunction, Parameter
from threadmill.functions.strict_json import (
    json_boolean,
    json_integer,
    json_number,
    json_string,
    with_parsed_json,
)
from threadmill.functions.text import sql_literal
from threadmill.models.chat import ToolSpec
from threadmill.operators.lookup import skew_safe_semi_join
from threadmill.operators.memory import (
    MEMORY_TEXT,
    MemoryStore,
    namespace_sql,
    validate_saves,
    with_recall_reply,
)
from threadmill.operators.memory_replay import MIN_ORDER_SENTINEL, search_as_of
from threadmill.operators.retrieval import Retriever, id_list_sql
from threadmill.sources.tables import DEFAULT_DATABASE

# Maps a parameter's SQL type to its JSON Schema type and the function that reads a JSON field as that type.
_ARGUMENT_TYPES = {
    "STRING": ("string", json_string),
    "DOUBLE": ("number", json_number),
    "BIGINT": ("integer", json_integer),
    "BOOLEAN": ("boolean", json_boolean),
}
_CONTEXT_COLUMNS = ("call", "user_id", "called_at", "turn")
HITS_TYPE = "ARRAY<STRUCT<id: BIGINT, score: DOUBLE>>"
OUTCOME_TYPES = {
    "result": "DOUBLE",
    "output": "STRING",
    "error": "STRING",
    "hits": HITS_TYPE,
}


@dataclass(frozen=True)
class Tool:
    """A named tool, implemented by either a SQL ``function`` or a DataFrame transformation, ``run``.

    ``function`` is the name of a catalog function, and ``column`` selects whether it populates ``result`` (a
    number) or ``output`` (text). ``run`` receives the tool's valid calls, with one column per parameter plus
    ``call``, ``user_id``, ``called_at`` and the unique sort key ``turn``. It returns each ``call`` with any of
    ``result``, ``output``, ``error`` and search ``hits``. Tools with ``writes`` set run first.

    If a SQL function raises, that call gets the error ``function_failed``. Spark can't catch exceptions from a
    registered Python UDF, so UDFs are rejected unless ``never_fails`` is set; :func:`python_tool` has no such
    restriction. A ``run`` transformation must not raise on invalid values.
    """

    name: str
    description: str
    parameters: tuple[Parameter, ...]
    run: Callable[[DataFrame], DataFrame] | None = None
    writes: bool = False
    function: str | None = None
    column: str = "output"
    never_fails: bool = False

    def __post_init__(self) -> None:
        if (self.run is None) == (self.function is None):
            raise ValueError(
                f"The tool {self.name} needs either a function or a step to run."
            )
        for parameter in self.parameters:
            if parameter.sql_type not in _ARGUMENT_TYPES:
                raise ValueError(
                    f"The type of {parameter.name} must be one of {', '.join(_ARGUMENT_TYPES)}."
                )
            if self.run and parameter.name in _CONTEXT_COLUMNS:
                raise ValueError(
                    f"A model can't choose {parameter.name}; it comes from the request."
                )
        if self.function and not self.never_fails and _uses_python_udf(self):
            raise ValueError(
                f"An exception in {self.function} would stop all calls; offer it through python_tool."
            )

    def spec(self) -> ToolSpec:
        """Return the tool specification sent to the model."""
        fields = {
            p.name: {"type": _ARGUMENT_TYPES[p.sql_type][0], "description": p.comment}
            for p in self.parameters
        }
        schema = {"type": "object", "properties": fields, "required": list(fields)}
        return {
            "name": self.name,
            "description": self.description,
            "parameters": schema,
        }


def _uses_python_udf(tool: Tool) -> bool:
    """Check whether the query plan for the tool's function contains a Python UDF.

    Python UDFs are session-scoped, so a database-qualified function can neither be one nor call one.
    """
    if "." in tool.function:
        return False
    arguments = ", ".join(
        f"CAST(id AS {parameter.sql_type})" for parameter in tool.parameters
    )
    plan_df = SparkSession.active().sql(
        f"EXPLAIN SELECT {tool.function}({arguments}) FROM range(1)"
    )
    return "EvalPython" in plan_df.first().plan


def with_arguments(calls: DataFrame, parameters: Sequence[Parameter]) -> DataFrame:
    """Add one column per parameter from the JSON in ``arguments``; null if missing or of the wrong type."""
    return _parse_arguments(calls, parameters).selectExpr(
        "* EXCEPT (_members)", *_argument_exprs(parameters)
    )


def dispatch(calls: DataFrame, tools: Sequence[Tool]) -> DataFrame:
    """Dispatch calls by ``name`` and add the ``OUTCOME_TYPES`` columns. Calls that can't run become error rows.

    ``calls`` must also have ``arguments``, ``user_id``, ``called_at`` and ``turn``. SQL function tools share a
    single pass over the calls, but every other tool rescans them, so they should be saved or materialized.
    """
    calls = calls.selectExpr(
        "struct(*) AS call", "name", "arguments", "user_id", "called_at", "turn"
    )
    df_tools = sorted(
        (tool for tool in tools if tool.run), key=lambda tool: not tool.writes
    )
    error_cases = (
        f"WHEN name = {sql_literal(t.name)} THEN if({_arguments_valid_sql(t)}, NULL, 'bad_arguments')"
        for t in tools
    )
    df_tool_filters = (
        f"name <=> {sql_literal(tool.name)} AND {_arguments_valid_sql(tool)}"
        for tool in df_tools
    )
    outcomes = [
        _parse_arguments(
            calls, [parameter for tool in tools for parameter in tool.parameters]
        )
        .filter(f"NOT ({' OR '.join(['false', *df_tool_filters])})")
        .selectExpr(
            "*",
            f"CASE {' '.join(error_cases)} WHEN true THEN 'unknown_tool' END AS error",
        )
        .transform(_with_function_values, [tool for tool in tools if tool.function])
    ]
    for tool in df_tools:
        valid_calls = _parse_arguments(
            calls.filter(f"name = {sql_literal(tool.name)}"), tool.parameters
        ).filter(_arguments_valid_sql(tool))
        outcomes.append(
            tool.run(
                valid_calls.selectExpr(
                    *_CONTEXT_COLUMNS, *_argument_exprs(tool.parameters)
                )
            )
        )
    return reduce(DataFrame.union, map(_select_outcome_columns, outcomes))


def _argument_exprs(parameters: Sequence[Parameter]) -> list[str]:
    return [
        f"{_argument_value_sql(parameter)} AS {parameter.name}"
        for parameter in parameters
    ]


def _arguments_valid_sql(tool: Tool) -> str:
    return " AND ".join(
        f"{expr} IS NOT NULL"
        for expr in ["_members", *map(_argument_value_sql, tool.parameters)]
    )


def _with_function_values(calls: DataFrame, tools: Sequence[Tool]) -> DataFrame:
    """Evaluate the SQL function tools. Values are encoded as prefixed strings so that null can signal a failure."""
    branches = " ".join(
        f"WHEN name = {sql_literal(tool.name)} THEN string({tool.function}({', '.join(map(_argument_value_sql, tool.parameters))}))"
        for tool in tools
    )
    # try_to_binary returns null if any nested expression raises, making it SQL's only general-purpose try/catch.
    encoded = f"string(try_to_binary(concat_ws('=', '', CASE WHEN error IS NOT NULL THEN NULL {branches} END), 'utf-8'))"
    is_numeric = col("name").isin(
        [tool.name for tool in tools if tool.column == "result"]
    )
    value = F.expr("substr(nullif(marked, ''), 2)")
    return calls.selectExpr("call", "name", "error", f"{encoded} AS marked").select(
        "call",
        F.expr("if(marked IS NULL, 'function_failed', error) AS error"),
        when(is_numeric, value.try_cast("double")).alias("result"),
        when(~is_numeric, value).alias("output"),
    )


def _parse_arguments(calls: DataFrame, parameters: Sequence[Parameter]) -> DataFrame:
    # The placeholder field keeps the struct schema from being empty.
    fields = ", ".join(
        f"{name}: VARIANT" for name in sorted({"_", *(p.name for p in parameters)})
    )
    return with_parsed_json(calls, "arguments", "_members", f"STRUCT<{fields}>")


def _argument_value_sql(parameter: Parameter) -> str:
    return _ARGUMENT_TYPES[parameter.sql_type][1](f"_members.{parameter.name}")


def _select_outcome_columns(rows: DataFrame) -> DataFrame:
    existing = rows.columns
    columns = (
        f"CAST({name if name in existing else 'NULL'} AS {dtype}) AS {name}"
        for name, dtype in OUTCOME_TYPES.items()
    )
    return rows.selectExpr("call.*", *columns)


def function_tool(
    spark: SparkSession, function: CatalogFunction, database: str = DEFAULT_DATABASE
) -> Tool:
    """Register a catalog function and wrap it as a tool."""
    column = "result" if function.returns == "DOUBLE" else "output"
    registered_name = function.register(spark, database)
    return Tool(
        function.name,
        function.comment,
        function.parameters,
        function=registered_name,
        column=column,
    )


def python_tool(
    name: str,
    description: str,
    parameters: Sequence[Parameter],
    func: Callable[..., Any],
) -> Tool:
    """Wrap a Python function that takes keyword arguments as a tool. An exception becomes that call's error."""
    param_names = [parameter.name for parameter in parameters]

    def try_call(call: dict[str, Any]) -> dict[str, str]:
        try:
            return {"output": str(func(**{key: call[key] for key in param_names}))}
        except Exception as error:
            return {"error": f"{type(error).__name__}: {error}"}

    @arrow_udf("output STRING, error STRING")
    def tool_udf(calls: pa.Array) -> pa.Array:
        return pa.array(
            map(try_call, calls.to_pylist()),
            pa.struct({"output": pa.string(), "error": pa.string()}),
        )

    def run(calls: DataFrame) -> DataFrame:
        outcome = tool_udf.asNondeterministic()(struct("turn", *param_names))
        return calls.withColumn("_outcome", outcome).selectExpr("call", "_outcome.*")

    return Tool(name, description, tuple(parameters), run)


SEARCH_TOOL = "search_documentation"
SAVE_TOOL = "save_user_memory"
RECALL_TOOL = "get_user_memory"
SEARCH_PARAMETERS = (Parameter("query", "STRING", "What to look for"),)
_SAVE_PARAMETERS = (
    Parameter(
        "memory_key",
        "STRING",
        "A short name for the fact; saving under it again replaces the fact",
    ),
    Parameter("memory_data_json", "STRING", "The fact, as the text of a JSON object"),
)


def search_tool(retriever: Retriever, ids_only: bool = False) -> Tool:
    """Build the knowledge base search tool, which outputs the top articles' text, or their ids if ``ids_only``."""

    def run(calls: DataFrame) -> DataFrame:
        results = retriever.with_sources(
            calls.withColumnRenamed("query", "question"), context=not ids_only
        )
        return results.selectExpr(
            "call",
            "hits",
            f"{id_list_sql('source_ids') if ids_only else 'context'} AS output",
        )

    return Tool(
        SEARCH_TOOL,
        "Finds the knowledge base articles closest to a question.",
        SEARCH_PARAMETERS,
        run,
    )


def extract_save_calls(calls: DataFrame, store: MemoryStore) -> DataFrame:
    """Extract the memory save calls and validate them for ``store.put``."""
    return _validate_save_calls(
        with_arguments(calls.filter(f"name = '{SAVE_TOOL}'"), _SAVE_PARAMETERS), store
    )


def memory_tools(
    store: MemoryStore, writer: str = "tools", all_saves: DataFrame | None = None
) -> list[Tool]:
    """Build the tools that save to and recall from the calling user's long-term memory.

    Saves are written to the store under the name ``writer``, before any recall in the same dispatch. If
    ``all_saves`` from an agent run is provided, a recall instead sees the store plus those saves up to its own
    round, and the caller is responsible for writing them.
    """

    def save(calls: DataFrame) -> DataFrame:
        saves = _validate_save_calls(calls, store)
        if all_saves is None:
            store.put(saves, writer)
        return saves.withColumnRenamed("message", "output")

    def recall(calls: DataFrame) -> DataFrame:
        namespace = namespace_sql("user_id", store.rewrite_dots)
        searches = calls.selectExpr(
            "call", "turn", "turn AS query_id", f"{namespace} AS namespace", "query"
        )
        hits = (
            store.search(searches)
            if all_saves is None
            else _search_as_of_turn(searches, all_saves, store)
        )
        return with_recall_reply(searches, hits).withColumnRenamed("reply", "output")

    return [
        Tool(
            SAVE_TOOL,
            "Remembers a fact about the user for later chats.",
            _SAVE_PARAMETERS,
            save,
            writes=True,
        ),
        Tool(
            RECALL_TOOL,
            "Recalls what is remembered about the user on a topic.",
            SEARCH_PARAMETERS,
            recall,
        ),
    ]


def _validate_save_calls(calls: DataFrame, store: MemoryStore) -> DataFrame:
    writes = calls.withColumnsRenamed(
        {"memory_data_json": "value_json", "called_at": "updated_at"}
    )
    return validate_saves(writes, store.rewrite_dots)


def _search_as_of_turn(
    searches: DataFrame, saves: DataFrame, store: MemoryStore
) -> DataFrame:
    """Search memory as of the end of each search's round. ``turn`` is an array of time, request, round and call."""
    sort_cols = ["received", "request", "round", "place"]

    def sort_exprs(*values: str) -> list[str]:
        return [f"{value} AS {name}" for value, name in zip(values, sort_cols)]

    memory_cols = "namespace", "memory_key", "value_json", f"{MEMORY_TEXT} AS text"
    round_key = "turn[0]", "turn[1]", "turn[2]"
    stored = store.memories().selectExpr(
        *memory_cols, *sort_exprs(*[MIN_ORDER_SENTINEL] * len(sort_cols))
    )
    writes = saves.filter("status = 'saved'").selectExpr(
        *memory_cols, *sort_exprs(*round_key, "turn[3]")
    )
    queries = searches.selectExpr(
        "namespace",
        "query_id",
        "query AS text",
        *sort_exprs(*round_key, f"turn[3] + {2**31}"),
    )
    return search_as_of(
        queries,
        skew_safe_semi_join(stored.union(writes), searches, "namespace"),
        sort_cols,
        store.embedder,
    )
