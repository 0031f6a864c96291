"""Answer free-text questions about the sales table in batch.

A parser converts each question to a structured query (see ``_PARSED_QUESTION_FIELDS``) or drops it. Dimension values
are matched after normalizing case and whitespace. An answer has one row per breakdown value and is limited only if
the question specifies a limit.
"""

from __future__ import annotations

import calendar
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from threadmill.functions.catalog import Parameter
from threadmill.functions.messages import message, build_prompt, with_reply_json
from threadmill.functions.text import ordered_string_agg, sql_literal
from threadmill.models.chat import ChatModel, ask
from threadmill.operators.ordered import OrderedGroups, running_sum
from threadmill.operators.profile import count_rows
from threadmill.operators.retrieval import search_distinct_questions
from threadmill.operators.sales import EXACT_REVENUE
from threadmill.operators.tools import Tool
from threadmill.session import materialize

# Takes rows with ``query_id`` and ``question``; returns a structured query per recognized question, or an ``error``.
QuestionParser = Callable[[DataFrame], DataFrame]

SALES_TOOL = "ask_sales"
# The sales tool's output for unanswered questions, keyed by status.
UNANSWERED_MESSAGES = {
    "no_sales": "No matching sales.",
    "not_understood": "Query FAILED: not understood",
}

# ``filters`` and ``excluding`` map categorical dimensions to values; at most one value can be excluded.
_PARSED_QUESTION_FIELDS = {
    "measure": "STRING",
    "breakdown": "STRING",
    "top": "INT",
    "lowest": "BOOLEAN",
    "filters": "MAP<STRING, STRING>",
    "excluding": "MAP<STRING, STRING>",
    "first_month": "DATE",
    "last_month": "DATE",
}
_CATEGORICAL_DIMENSIONS = ("product", "category", "country", "sales_rep")
_TIME_DIMENSIONS = {
    "order_month": "left(string(order_date), 7)",
    "order_quarter": "concat(left(string(order_date), 4), '-Q', quarter(order_date))",
    "order_year": "left(string(order_date), 4)",
}
_BREAKDOWNS = {
    name: f"trim({name})" for name in _CATEGORICAL_DIMENSIONS
} | _TIME_DIMENSIONS
# Maps each measure to its extra grouping column, if any, and the SQL that computes it from partial aggregates.
_MEASURES = {
    "revenue": (None, "sum(revenue)"),
    "units": (None, "sum(units)"),
    "n_sales": (None, "sum(n_sales)"),
    "n_products": ("product", "count(*)"),
    "n_reps": ("sales_rep", "count(*)"),
    "avg_price": (
        "unit_price",
        "sum(try_cast(detail AS DOUBLE) * n_sales) / sum(n_sales)",
    ),
    "min_price": ("unit_price", "min(try_cast(detail AS DOUBLE))"),
    "max_price": ("unit_price", "max(try_cast(detail AS DOUBLE))"),
}
_TABLE_ROWS_MEASURE = "table_rows"

# Patterns the regex parser uses to recognize measures and dimensions.
_MEASURE_PATTERNS = {
    "revenue": "revenue|turnover",
    "units": "units(?: sold)?",
    "n_sales": "(?:number of )?orders",
}
_DIMENSION_PATTERNS = {
    "product": "products?",
    "category": "category|categories",
    "country": "country|countries",
    "sales_rep": "(?:sales )?reps?",
    "order_month": "months?",
    "order_quarter": "quarters?",
    "order_year": "years?",
}
_MONTHS = [month.name.lower() for month in calendar.Month]
_ANY_DIMENSION_PATTERN = "|".join(_DIMENSION_PATTERNS.values())
_CAPTURE_GROUPS = (
    "end",
    "top",
    "ranked",
    "measure",
    "breakdown",
    "link",
    "name",
    "relation",
    "season",
    "year",
)
_QUESTION_PATTERN = (
    rf"^(?:(?:what (?:is|was|are|were)|show(?: me)?) (?:the |our )?)?(?:(top|bottom) (\d{{1,9}}) ({_ANY_DIMENSION_PATTERN}) by )?"
    rf"(?:total )?({'|'.join(_MEASURE_PATTERNS.values())})(?: (?:by|per) ({_ANY_DIMENSION_PATTERN}))?"
    rf"(?: (for|of|in|excluding) (.+?))??(?: (in|before|after) (?:(q[1-4]|{'|'.join(_MONTHS)}) )?([1-9]\d\d\d))?$"
)
_METADATA_QUESTION_PATTERN = r"^(what|which) (data|tables) (do you have( access to)?|(is|are) (there|available))$"


def _normalize_text(text_sql: str) -> str:
    """Build SQL that lowercases and trims text and collapses whitespace."""
    return rf"trim(regexp_replace(lower({text_sql}), r'(?U)\s+', ' '))"


def _canonical_name_sql(patterns: Mapping[str, str], text_sql: str) -> str:
    return (
        "CASE "
        + " ".join(
            f"WHEN {text_sql} RLIKE r'^({pattern})$' THEN '{name}'"
            for name, pattern in patterns.items()
        )
        + " END"
    )


def build_regex_parser(sales: DataFrame) -> QuestionParser:
    """Build a regex parser that needs no model and accepts a question only if it matches in full.

    Supports ``[top N DIMENSION by] MEASURE [by DIMENSION] [for|excluding NAME] [in|before|after PERIOD]`` and
    metadata questions about available tables. ``NAME`` must appear in exactly one categorical column of ``sales``.
    """

    def parse(questions: DataFrame) -> DataFrame:
        map_entries_sql = ", ".join(
            f"'{name}', {name}" for name in _CATEGORICAL_DIMENSIONS
        )
        dimension_values_df = sales.selectExpr(
            f"explode(map({map_entries_sql})) AS (dimension, text)"
        ).distinct()
        unique_dimension = expr(
            "if(min(dimension) = max(dimension), min(dimension), NULL) AS dimension"
        )
        dimension_lookup_df = dimension_values_df.groupBy(
            expr(f"{_normalize_text('text')} AS name")
        ).agg(unique_dimension)
        normalized_df = questions.selectExpr(
            "query_id", f"rtrim(' ?.!', {_normalize_text('question')}) AS said"
        )
        capture_exprs = (
            f"nullif(regexp_extract(said, r'{_QUESTION_PATTERN}', {i}), '') AS {name}"
            for i, name in enumerate(_CAPTURE_GROUPS, 1)
        )
        month_sql = f"int(array_position(array{tuple(_MONTHS)}, season))"
        parsed_df = (
            normalized_df.selectExpr("query_id", *capture_exprs)
            .join(dimension_lookup_df, "name", "left")
            .filter("measure IS NOT NULL AND (name IS NULL) = (dimension IS NULL)")
            .filter("top IS NULL OR breakdown IS NULL")
            .selectExpr(
                "*",
                "CASE WHEN season IS NULL THEN 12 WHEN season LIKE 'q_' THEN 3 ELSE 1 END AS n_months",
                f"make_date(int(year), decode(n_months, 12, 1, 3, 3 * int(right(season, 1)) - 2, {month_sql}), 1) AS start",
            )
            .selectExpr(
                "query_id",
                f"{_canonical_name_sql(_MEASURE_PATTERNS, 'measure')} AS measure",
                f"{_canonical_name_sql(_DIMENSION_PATTERNS, 'nvl(ranked, breakdown)')} AS breakdown",
                "int(top) AS top",
                "end = 'bottom' AS lowest",
                "if(link <> 'excluding' AND dimension IS NOT NULL, map(dimension, name), NULL) AS filters",
                "if(link = 'excluding' AND dimension IS NOT NULL, map(dimension, name), NULL) AS excluding",
                "add_months(start, decode(relation, 'in', 0, 'after', n_months)) AS first_month",
                "add_months(start, decode(relation, 'in', n_months - 1, 'before', -1)) AS last_month",
            )
        )
        metadata_questions_df = normalized_df.filter(
            f"said RLIKE r'{_METADATA_QUESTION_PATTERN}'"
        ).selectExpr("query_id", f"'{_TABLE_ROWS_MEASURE}' AS measure")
        return parsed_df.unionByName(
            metadata_questions_df, allowMissingColumns=True
        ).selectExpr("*", "string(NULL) AS error")

    return parse


def build_model_parser(model: ChatModel) -> QuestionParser:
    """Build a parser backed by a language model. The model returns structured JSON, which is never executed as SQL."""
    instructions = (
        'Restate the question about a sales table as JSON: {"measure": M, "breakdown": B, "top": number, "lowest": '
        'true or false, "filters": {N: "name"}, "excluding": {N: "name"}, "first_month": "YYYY-MM", "last_month": '
        f'"YYYY-MM"}}. M is one of {", ".join(_MEASURES)}, or {_TABLE_ROWS_MEASURE} for a question about what data there is. '
        f"B is one of {', '.join(_BREAKDOWNS)}, and N one of {', '.join(_CATEGORICAL_DIMENSIONS)}. Leave out what doesn't apply. "
        "Reply {} if this form can't express all of the question."
    )

    def parse(questions: DataFrame) -> DataFrame:
        prompt = build_prompt(
            f"""array({message("'user'", "question")})""", instructions
        )
        replies_df = with_reply_json(
            ask(model, questions.withColumn("prompt", prompt)), "form"
        )
        field_exprs = (
            f"try_variant_get(form, '$.{name}', '{data_type}') AS {name}"
            for name, data_type in _PARSED_QUESTION_FIELDS.items()
        )
        type_checks = (
            f"({name} IS NOT NULL OR try_variant_get(form, '$.{name}', 'STRING') IS NULL)"
            for name in _PARSED_QUESTION_FIELDS
        )
        return (
            replies_df.selectExpr("query_id", "form", "reply.error", *field_exprs)
            .filter(" AND ".join(type_checks))
            .drop("form")
        )

    return parse


def answer_text_questions(
    questions: DataFrame,
    sales: DataFrame,
    parser: QuestionParser | None = None,
    tables: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Left-join each input row to the answer rows for its ``question``.

    Adds ``status`` (``answered``, ``no_sales``, ``not_understood``, or ``failed`` with the parser's ``error``) and the
    parsed question as JSON in ``query``. Each answer row has a rank (``place``), ``label``, ``value`` and a ``reply``
    with the label and value formatted as text.

    Rows are ranked by value and then label; time breakdowns are chronological unless a top N is requested.
    Metadata questions return the row count of each table in ``tables``.
    """
    parser, tables = parser or build_regex_parser(sales), tables or {"sales": sales}
    row_counts_df = count_rows(tables).selectExpr(
        f"'{_TABLE_ROWS_MEASURE}' AS measure",
        "table_name AS label",
        "double(n_rows) AS value",
    )

    def compute_answers(distinct_questions: DataFrame) -> DataFrame:
        parsed_df = materialize(
            parser(distinct_questions).withColumn("is_valid", expr(_is_valid()))
        )
        valid_df = parsed_df.filter("is_valid")
        metadata_answers_df = valid_df.join(row_counts_df, "measure").selectExpr(
            "query_id", "label", "value", "0D AS rank_by", "top"
        )
        answers_df = materialize(
            _compute_answer_rows(
                valid_df.filter(f"measure <> '{_TABLE_ROWS_MEASURE}'"), sales
            ).unionByName(metadata_answers_df)
        )
        ranked_df = OrderedGroups(
            ["query_id"], ["rank_by", "label"], like=answers_df
        ).scan(answers_df, place=running_sum("1"))
        top_n_df = ranked_df.filter("nvl(place <= top, true)").selectExpr(
            "query_id", "int(place) AS place", "label", "value"
        )
        query_json_sql = f"if(is_valid, to_json(struct({', '.join(_PARSED_QUESTION_FIELDS)})), NULL) AS query"
        return parsed_df.selectExpr(
            "query_id", query_json_sql, "measure AS _measure", "error"
        ).join(top_n_df, "query_id", "left")

    status_sql = """CASE WHEN error IS NOT NULL THEN 'failed' WHEN query IS NULL THEN 'not_understood'
        WHEN place IS NULL THEN 'no_sales' ELSE 'answered' END AS status"""
    formatted_value_sql = "replace(format_number(value + 0, if(_measure RLIKE 'revenue|price', 2, 0)), ',', '')"
    reply_sql = (
        f"nvl2(place, concat_ws(': ', label, {formatted_value_sql}), NULL) AS reply"
    )
    return search_distinct_questions(questions, compute_answers, "left").selectExpr(
        "* EXCEPT (_measure)", status_sql, reply_sql
    )


def sales_tool(
    sales: DataFrame,
    parser: QuestionParser | None = None,
    tables: Mapping[str, DataFrame] | None = None,
) -> Tool:
    """Build a tool for free-text sales questions. ``output`` has a line per answer row; ``result`` is the row count."""
    unanswered_cases_sql = ", ".join(
        f"'{status}', {sql_literal(text)}"
        for status, text in UNANSWERED_MESSAGES.items()
    )
    output_sql = f"""if(status = 'answered', {ordered_string_agg("reply", "place", "\n")}, decode(status, {unanswered_cases_sql}))"""

    def run(calls: DataFrame) -> DataFrame:
        def compute_outputs(questions: DataFrame) -> DataFrame:
            answers_df = answer_text_questions(
                questions.withColumnRenamed("query_id", "asked"), sales, parser, tables
            )
            agg_exprs = expr("count(place) AS result"), expr(f"{output_sql} AS output")
            return answers_df.groupBy(
                col("asked").alias("query_id"), "status", "error"
            ).agg(*agg_exprs)

        return search_distinct_questions(
            calls.withColumnRenamed("query", "question"), compute_outputs
        )

    query_param = Parameter(
        "query",
        "STRING",
        "A question such as: Top 5 products by revenue for Garden in Q1 2025",
    )
    return Tool(
        SALES_TOOL,
        "Answers a question about revenue, units and orders.",
        (query_param,),
        run,
    )


def _is_valid() -> str:
    """Build a SQL predicate that checks whether a parsed question can be answered exactly."""
    dimensions_sql = f"array{_CATEGORICAL_DIMENSIONS}"
    month_columns = ("first_month", "last_month")
    conditions = [
        f"breakdown IN {tuple(_BREAKDOWNS)}",
        "top > 0",
        "cardinality(excluding) <= 1",
        *(
            f"size(array_except(map_keys({column}), {dimensions_sql})) <= 0"
            for column in ("filters", "excluding")
        ),
        *(f"day({column}) = 1" for column in month_columns),
    ]
    return " AND ".join(
        [
            f"nvl(measure IN {(*_MEASURES, _TABLE_ROWS_MEASURE)}, false)",
            *(f"nvl({condition}, true)" for condition in conditions),
        ]
    )


def _compute_answer_rows(parsed_questions: DataFrame, sales: DataFrame) -> DataFrame:
    """Compute each parsed question's ``value`` and ``rank_by`` sort key for every ``label`` that has sales.

    The join key, ``scope``, holds a filter value or null per categorical dimension, followed by the breakdown and the
    measure's detail column. Ignoring the specific filter values gives its grouping set, and the number of those is
    bounded. Pre-aggregating sales by month for each requested grouping set turns all filters into one equi-join.
    An exclusion becomes a second scope whose totals are subtracted.
    """
    detail_sql = (
        "decode(measure, "
        + ", ".join(
            f"'{name}', '{detail_column}'"
            for name, (detail_column, _) in _MEASURES.items()
            if detail_column
        )
        + ")"
    )

    def build_scope_sql(*map_columns: str) -> str:
        filter_exprs = (
            _normalize_text(
                f"coalesce({', '.join(f'{column}[{name!r}]' for column in map_columns)})"
            )
            for name in _CATEGORICAL_DIMENSIONS
        )
        return f"array({', '.join(filter_exprs)}, breakdown, {detail_sql})"

    exclusion_applies = f"cardinality(excluding) = 1 AND {build_scope_sql('excluding', 'filters')} = {build_scope_sql('filters', 'excluding')}"
    signed_scopes_sql = f"array(struct(1, {build_scope_sql('filters')}), if({exclusion_applies}, struct(-1, {build_scope_sql('excluding', 'filters')}), NULL))"
    scopes_df = parsed_questions.selectExpr(
        "*", f"inline(array_compact({signed_scopes_sql})) AS (sign, scope)"
    )
    filter_dimensions_sql = ", ".join(
        f"nvl2(scope[{i}], '{name}', NULL)"
        for i, name in enumerate(_CATEGORICAL_DIMENSIONS)
    )
    grouping_sets = (
        scopes_df.selectExpr(f"array({filter_dimensions_sql}) || slice(scope, -2, 2)")
        .distinct()
        .collect()
    )
    value_sql = (
        "decode(measure, "
        + ", ".join(f"'{name}', double({sql})" for name, (_, sql) in _MEASURES.items())
        + ")"
    )
    net_total_exprs = (
        expr(f"sum(if(sign > 0, {name}, -{name})) AS {name}")
        for name in ("n_sales", "units", "revenue")
    )
    group_keys = ["query_id", "measure", "breakdown", "top", "lowest", "part"]
    return (
        scopes_df.join(
            _aggregate_monthly_totals(
                sales, [grouping_set for grouping_set, in grouping_sets]
            ),
            "scope",
        )
        .filter("month BETWEEN nvl(first_month, month) AND nvl(last_month, month)")
        .groupBy(*group_keys, "detail")
        .agg(F.max("label").alias("label"), *net_total_exprs)
        .filter("n_sales > 0")
        .groupBy(*group_keys)
        .agg(F.max("label").alias("label"), expr(f"{value_sql} AS value"))
        .selectExpr(
            "query_id",
            "label",
            "value",
            f"if(top IS NULL AND breakdown IN {tuple(_TIME_DIMENSIONS)}, 0, if(lowest, value, 0 - value)) AS rank_by",
            "top",
        )
    )


def _aggregate_monthly_totals(
    sales: DataFrame, grouping_sets: Sequence[Sequence[str | None]]
) -> DataFrame:
    """Aggregate by month, ``scope``, breakdown value (``part``) and ``detail`` for all grouping sets in one scan."""
    key_exprs = (
        {name: _normalize_text(name) for name in _CATEGORICAL_DIMENSIONS}
        | _TIME_DIMENSIONS
        | {"unit_price": "string(unit_price)"}
    )

    def build_key_sql(name: str | None) -> str:
        return f"key_{name}" if name else "string(NULL)"

    grouping_exprs = [
        f"""struct(
            array({", ".join(map(build_key_sql, filter_dimensions))}, nullif('{breakdown or ""}', ''), nullif('{detail or ""}', '')) AS scope,
            {build_key_sql(breakdown)} AS part, {build_key_sql(detail)} AS detail, {_BREAKDOWNS.get(breakdown, build_key_sql(None))} AS label)"""
        for *filter_dimensions, breakdown, detail in grouping_sets
        or [[None] * (len(_CATEGORICAL_DIMENSIONS) + 2)]
    ]
    agg_exprs = (
        "max(label) AS label",
        "count(*) AS n_sales",
        "sum(quantity) AS units",
        f"{EXACT_REVENUE} AS revenue",
    )
    return (
        sales.selectExpr(
            "*", *(f"{sql} AS {build_key_sql(name)}" for name, sql in key_exprs.items())
        )
        .selectExpr(
            "*",
            "trunc(order_date, 'month') AS month",
            f"inline(array({', '.join(grouping_exprs)}))",
        )
        .groupBy("scope", "part", "detail", "month")
        .agg(*map(expr, agg_exprs))
    )
