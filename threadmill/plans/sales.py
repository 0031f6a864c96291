"""Jobs that load the sales table and answer questions about it."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from threadmill.functions.messages import with_formatted_text
from threadmill.functions.text import sql_literal
from threadmill.models.chat import ChatModel
from threadmill.models.configured import CHAT_MODEL, load_configured_model
from threadmill.models.standins import RELAY_MODEL
from threadmill.operators import profile, sales
from threadmill.operators.agent import Agent, AgentRun
from threadmill.operators.polling import ANALYST_PROMPT, ANALYST_WIDTH
from threadmill.operators.requests import build_standalone_requests
from threadmill.operators.sales_questions import (
    UNANSWERED_MESSAGES,
    QuestionParser,
    answer_text_questions,
    build_model_parser,
    sales_tool,
)
from threadmill.operators.validation import require_no_nulls
from threadmill.session import make_temp_path
from threadmill.sources.tables import DEFAULT_DATABASE, read_table, replace_table

log = logging.getLogger(__name__)

SALES_2025_QUESTION = sales.SalesQuestion(
    dimensions=("order_month", "category", "country"),
    measures=(
        "n_sales",
        "units",
        "revenue",
        "n_products",
        "avg_price",
        "min_price",
        "max_price",
    ),
    filters=(("order_year", "=", 2025), ("quantity", ">", 0)),
)

PROFILED_TABLES = ("sales_raw", "kb_articles")


def read_valid_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid sales with typed columns and total amounts, without writing a table."""
    return sales.clean_sales(read_table(spark, data_dir, "sales_raw"))


def sales_load(
    spark: SparkSession, data_dir: str, table: str = f"{DEFAULT_DATABASE}.sales"
) -> DataFrame:
    """Overwrite ``table`` with the valid sales and read it back. Invalid rows go to ``<table>_rejects``."""
    raw_sales = read_table(spark, data_dir, "sales_raw")
    replace_table(sales.get_rejected_sales(raw_sales), f"{table}_rejects")
    valid_sales = replace_table(sales.clean_sales(raw_sales), table)
    log.info("Wrote %d sales to %s.", valid_sales.count(), table)
    return valid_sales


def sales_rejects(
    spark: SparkSession,
    data_dir: str,
    table: str = f"{DEFAULT_DATABASE}.sales_rejects",
    strict: bool = False,
) -> DataFrame:
    """Quarantine invalid sales in ``table`` and return them with rejection reasons. ``strict`` fails on any null.

    The table keeps the original values; non-finite prices are null in the returned DataFrame.
    """
    raw_sales = read_table(spark, data_dir, "sales_raw")
    if strict:
        require_no_nulls(raw_sales, raw_sales.columns)
    rejects = replace_table(sales.get_rejected_sales(raw_sales), table)
    return rejects.withColumn(
        "unit_price",
        expr(f"if({sales.VALIDATION_RULES['unit_price']}, unit_price, NULL)"),
    )


def sales_query(
    spark: SparkSession,
    data_dir: str,
    question: sales.SalesQuestion = SALES_2025_QUESTION,
) -> DataFrame:
    """Answer a structured question; by default, the sales of 2025 without returns by month, category and country."""
    return sales.answer_question(read_valid_sales(spark, data_dir), question)


def sales_top_products(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Return each country's top ``n`` products by revenue, with their share of the country's revenue."""
    return sales.get_top_products(read_valid_sales(spark, data_dir), n)


def sales_rep_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sales reps by revenue within each quarter."""
    return sales.rank_sales_reps(read_valid_sales(spark, data_dir))


def sales_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a cube of sales totals over year, category and country."""
    return sales.compute_subtotals(read_valid_sales(spark, data_dir))


def sales_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue per category, with month-over-month growth and year-to-date totals."""
    return sales.compute_monthly_trend(read_valid_sales(spark, data_dir))


def _load_analyst_sources(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, QuestionParser | None, dict[str, DataFrame]]:
    """Return the valid sales, a question parser (``None`` if no chat model is configured), and tables to profile."""
    parser = (
        build_model_parser(load_configured_model(spark, CHAT_MODEL)[1])
        if spark.conf.get(CHAT_MODEL, None)
        else None
    )
    return (
        read_valid_sales(spark, data_dir),
        parser,
        {name: read_table(spark, data_dir, name) for name in PROFILED_TABLES},
    )


def sales_text_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer analysts' free-text questions, returning one row per answer line or one row with the failure reason.

    The session's chat model parses the questions. If none is configured, only a fixed shorthand syntax is supported.
    """
    answers = answer_text_questions(
        read_table(spark, data_dir, "sales_questions"),
        *_load_analyst_sources(spark, data_dir),
    )
    return answers.select(
        "question_id",
        "question",
        "status",
        "place",
        "label",
        "value",
        "reply",
        "query",
        "error",
    )


def sales_agent_batch(
    spark: SparkSession,
    data_dir: str,
    model: ChatModel = RELAY_MODEL,
    folder: str | None = None,
) -> DataFrame:
    """Run an analyst agent with the sales tool on each question, and return its answer and last tool result."""
    agent = Agent(
        model, [sales_tool(*_load_analyst_sources(spark, data_dir))], ANALYST_PROMPT
    )
    messages_expr = "array(struct('user' AS role, nvl(question, '') AS content))"
    requests = build_standalone_requests(
        read_table(spark, data_dir, "sales_questions"), "question_id", messages_expr
    )
    finished = (
        AgentRun(spark, folder or make_temp_path(spark, "analyst"), agent)
        .answer(requests)
        .finished()
    )
    last_call_expr = "try_element_at(filter(arrays_zip(steps, notes), it -> it.steps.role = 'tool'), -1) AS last"
    status_decode_args = ", ".join(
        f"{sql_literal(text)}, '{status}'"
        for status, text in UNANSWERED_MESSAGES.items()
    )
    return with_formatted_text(
        finished.selectExpr("*", last_call_expr), "raw_answer", "answer", ANALYST_WIDTH
    ).selectExpr(
        "request_id AS question_id",
        f"if(last.notes.result > 0, 'answered', decode(last.steps.content, {status_decode_args}, 'failed')) AS status",
        "bigint(nvl(last.notes.result, 0)) AS n_rows",
        "last.steps.content AS tool_text",
        "answer",
    )


def table_profile(
    spark: SparkSession, data_dir: str, tables: Sequence[str] = PROFILED_TABLES
) -> DataFrame:
    """Profile the raw input tables: column names, data types, and row, null and distinct counts."""
    return profile.profile_tables(
        {name: read_table(spark, data_dir, name) for name in tables}
    )


def row_count(
    spark: SparkSession, data_dir: str, tables: Sequence[str] = PROFILED_TABLES
) -> DataFrame:
    """Count the rows in each input table without reading any columns."""
    return profile.count_rows(
        {name: read_table(spark, data_dir, name) for name in tables}
    )
