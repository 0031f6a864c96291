"""Tests for structured and free-text sales questions. All sales data is synthetic."""

import json
from collections import Counter
from decimal import Decimal

import pytest

from tests.support.brute_force import group_by, wrap
from tests.support.compare import assert_rows
from threadmill.operators.sales import SalesQuestion, answer_question, clean_sales
from threadmill.operators.sales_questions import (
    UNANSWERED_MESSAGES,
    answer_text_questions,
)
from threadmill.plans.sales import (
    sales_agent_batch,
    sales_rejects,
    sales_text_questions,
)
from threadmill.plans.sales_sql import VALID_SALES_SQL
from threadmill.sources.schemas import SCHEMAS


@pytest.fixture
def sales(spark):
    rows = [
        ("2024-12-31", "Garden Hose", "Garden", "Aland", 2, 1299.99, "Ann Lee"),
        ("2025-01-01", "Garden Hose", "Outlet", " ALAND", 1, 1.005, "Bo"),
        ("2025-02-01", "Rake", "Garden", "Borduria", 5, 10.0, "Ann Lee"),
        ("2025-02-02", "Rake", "Garden", "Borduria", -1, 10.0, "Ann Lee"),
    ]
    return clean_sales(spark.createDataFrame(rows, SCHEMAS["sales_raw"]))


def test_amounts_are_rounded_half_away_from_zero(sales):
    assert_rows(sales.select("total_amount"), [(2599.98,), (1.01,), (50.0,), (-10.0,)])


def test_question_applies_filters_ordering_and_limit(sales):
    filters = [("country", "in", ["Aland", "Borduria"])]
    question = SalesQuestion(
        ["product"], ["units", "n_reps"], filters, order_by=["-units"], limit=1
    )
    assert_rows(answer_question(sales, question), [("Rake", 4, 1)])
    assert_rows(answer_question(sales, SalesQuestion()), [(2640.99,)])


@pytest.mark.parametrize(
    "fault",
    [
        {"dimensions": ["planet"]},
        {"measures": ["sum(1)"]},
        {"filters": [("quantity", "~", 1)]},
        {"order_by": ["-units"]},
    ],
)
def test_unknown_names_are_rejected(fault):
    with pytest.raises(ValueError, match="Unknown"):
        SalesQuestion(**fault)


def test_strict_mode_fails_on_nulls(spark, odd, empty):
    with pytest.raises(ValueError, match="Required fields hold nulls"):
        sales_rejects(spark, odd.folder, strict=True)
    assert sales_rejects(spark, empty.folder, strict=True).isEmpty()


def test_overflow_error_reports_offending_amount(spark, sales):
    with pytest.raises(Exception, match="1.0E37 is too large to total"):
        answer_question(
            sales.selectExpr("1e37 + quantity AS total_amount"), SalesQuestion()
        ).collect()


def collect_replies(spark, questions, sales_df, parser=None):
    """Map each question to its reply lines joined by semicolons, or to its status if it has no reply."""
    questions_df = spark.createDataFrame(
        [(question,) for question in questions], "question STRING"
    )
    answers = group_by(
        answer_text_questions(questions_df, sales_df, parser)
        .orderBy("place")
        .collect(),
        "question",
    )
    return {
        question: "; ".join(row.reply or row.status for row in rows)
        for question, rows in answers.items()
    }


def test_text_questions_are_answered_exactly_or_rejected(spark, sales):
    expected = {
        "What was our revenue?": "2640.99",
        " Revenue  in aland ": "2600.99",
        "Orders for ANN LEE in 2025?": "2",
        "Units of Garden Hose": "3",
        "Units by product for Garden": "Rake: 4; Garden Hose: 2",
        "Revenue by country": "Aland: 2600.99; Borduria: 40.00",
        "Bottom 1 reps by revenue": "Bo: 1.01",
        "Top 2 months by units": "2025-02: 4; 2024-12: 2",
        "Top 101 products by orders": "Garden Hose: 2; Rake: 2",
        "Units by quarter": "2024-Q4: 2; 2025-Q1: 5",
        "Revenue in January 2025": "1.01",
        "Revenue in Q1 2025": "41.01",
        "Revenue before 2025": "2599.98",
        "Revenue after January 2025": "40.00",
        "Revenue excluding Aland": "40.00",
        "Orders by country excluding Rake before Q2 2025": "Aland: 2",
        "Orders by product excluding Rake": "Garden Hose: 2",
        "What tables do you have access to?": "sales: 4",
        "What data do you have access to?": "sales: 4",
        "Revenue of Bo in 2024": "no_sales",
        "Revenue in March 2025": "no_sales",
        "Units excluding Aland in 2024": "no_sales",
    }
    rejected = [
        "Revenue in Aland and Borduria",
        "Average revenue per order",
        "How many countries had sales?",
        "",
        None,
    ]
    rejected += [
        "Revenue in 2025 without returns",
        "Top 0 products by units",
        "Revenue for %",
        "Revenue in Q5 2025",
    ]
    expected |= dict.fromkeys(rejected, "not_understood")
    assert collect_replies(spark, expected, sales) == expected


def expected_lines(query, sales_rows):
    """Compute the expected total per label for a parsed query by aggregating sales row by row."""
    totals = Counter()
    month_range = (query.get("first_month", "0"), query.get("last_month", "9"))
    for sale in sales_rows:
        matches_filters = all(
            sale[column] == value for column, value in query.get("filters", {}).items()
        )
        is_excluded = any(
            sale[column] == value
            for column, value in query.get("excluding", {}).items()
        )
        if (
            matches_filters
            and not is_excluded
            and month_range[0] <= f"{sale['order_month']}-01" <= month_range[1]
        ):
            totals[sale.get(query.get("breakdown"))] += sale[query["measure"]]
    return totals


def test_analyst_questions_get_complete_and_correct_answers(spark, sample):
    sales_rows = []
    for sale in sample.sql(VALID_SALES_SQL):
        dimensions = {
            column: " ".join(value.lower().split())
            for column, value in sale.items()
            if isinstance(value, str)
        }
        measures = {
            "revenue": Decimal(str(sale["total_amount"])),
            "units": sale["quantity"],
            "n_sales": 1,
        }
        periods = {
            "order_month": f"{sale['order_date']:%Y-%m}",
            "order_year": f"{sale['order_date']:%Y}",
        }
        sales_rows.append(dimensions | measures | periods)
    answers = group_by(
        sales_text_questions(spark, sample.folder).orderBy("place").collect(),
        "question_id",
    )
    assert sum(
        rows[0].status != "not_understood" for rows in answers.values()
    ) > 0.75 * len(answers)
    assert len(answers) == len(sample.rows("sales_questions"))
    for rows in (
        rows
        for rows in answers.values()
        if rows[0].query and "table_rows" not in rows[0].query
    ):
        query = json.loads(rows[0].query)
        totals, answered_rows = expected_lines(query, sales_rows), [
            row for row in rows if row.status == "answered"
        ]
        assert all(
            row.value == float(totals[row.label and row.label.lower()])
            for row in answered_rows
        )
        top_totals = sorted(map(float, totals.values()), reverse=True)[
            : query.get("top")
        ]
        assert sorted((row.value for row in answered_rows), reverse=True) == top_totals

    def build_reply(question_id, rows):
        text = UNANSWERED_MESSAGES.get(rows[0].status) or "\n".join(
            row.reply for row in rows
        )
        return (
            question_id,
            rows[0].status,
            sum(bool(row.place) for row in rows),
            text,
            wrap(f"You said: {text}", 70),
        )

    assert_rows(
        sales_agent_batch(spark, sample.folder),
        [build_reply(*answer) for answer in answers.items()],
    )


def test_empty_input_returns_no_answers(spark, empty):
    assert (
        sales_text_questions(spark, empty.folder).isEmpty()
        and sales_agent_batch(spark, empty.folder).isEmpty()
    )
