"""Cleaning and analytical queries for the sales table used by the analyst agent."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, desc, expr

from threadmill.operators.ordered import (
    OrderedGroups,
    lag_value,
    running_max,
    running_sum,
)
from threadmill.operators.validation import get_rejected_rows, filter_valid_rows
from threadmill.session import materialize_if_large

VALIDATION_RULES = {
    "order_date": r"order_date RLIKE r'\A(?!0000)\d{4}-\d\d-\d\d\z' AND try_cast(order_date AS DATE) IS NOT NULL",
    "unit_price": "abs(unit_price) < double('Infinity')",
}

# Sum monetary amounts as decimals so totals are exact and independent of row order.
EXACT_REVENUE = """sum(coalesce(
    try_cast(total_amount AS DECIMAL(38, 2)),
    raise_error(concat('An amount of ', total_amount, ' is too large to total exactly; correct that sale.'))))"""

DIMENSIONS = {
    "order_date": "order_date",
    "order_month": "trunc(order_date, 'month')",
    "order_quarter": "trunc(order_date, 'quarter')",
    "order_year": "year(order_date)",
    "product": "product",
    "category": "category",
    "country": "country",
    "sales_rep": "sales_rep",
}

MEASURES = {
    "n_sales": "count(*)",
    "units": "sum(quantity)",
    "revenue": f"double({EXACT_REVENUE})",
    "n_products": "count(DISTINCT product)",
    "n_reps": "count(DISTINCT sales_rep)",
    "avg_price": "avg(unit_price)",
    "min_price": "min(unit_price)",
    "max_price": "max(unit_price)",
}

_FILTER_FIELDS = {
    **DIMENSIONS,
    "quantity": "quantity",
    "unit_price": "unit_price",
    "total_amount": "total_amount",
}

_COMPARISONS = {
    "=": lambda field, value: field == value,
    "!=": lambda field, value: field != value,
    "<": lambda field, value: field < value,
    "<=": lambda field, value: field <= value,
    ">": lambda field, value: field > value,
    ">=": lambda field, value: field >= value,
    "in": lambda field, values: field.isin(*values),
}


def clean_sales(raw_sales: DataFrame) -> DataFrame:
    """Keep valid sales, cast ``order_date`` to a date and add ``total_amount`` (quantity * unit price, to the cent)."""
    return filter_valid_rows(raw_sales, VALIDATION_RULES).selectExpr(
        "try_cast(order_date AS DATE) AS order_date",
        "* EXCEPT (order_date)",
        "round(quantity * unit_price, 2) AS total_amount",
    )


def get_rejected_sales(raw_sales: DataFrame) -> DataFrame:
    """Return the raw sales that :func:`clean_sales` drops, with their rejection ``reasons``."""
    return get_rejected_rows(raw_sales, VALIDATION_RULES)


@dataclass(frozen=True)
class SalesQuestion:
    """A structured query over ``DIMENSIONS`` and ``MEASURES``. It contains no SQL, so a model can safely generate it.

    ``filters`` are (field, comparison, value) triples combined with AND. ``order_by`` lists result columns,
    with a leading ``-`` for descending order.
    """

    dimensions: Sequence[str] = ()
    measures: Sequence[str] = ("revenue",)
    filters: Sequence[tuple[str, str, object]] = ()
    order_by: Sequence[str] = ()
    limit: int | None = None

    def __post_init__(self) -> None:
        if not self.measures:
            raise ValueError("A question needs at least one measure.")
        _validate_names("dimension", self.dimensions, DIMENSIONS)
        _validate_names("measure", self.measures, MEASURES)
        _validate_names(
            "filter column", [field for field, _, _ in self.filters], _FILTER_FIELDS
        )
        _validate_names(
            "comparison",
            [comparison for _, comparison, _ in self.filters],
            _COMPARISONS,
        )
        _validate_names(
            "order column",
            [name.lstrip("-") for name in self.order_by],
            [*self.dimensions, *self.measures],
        )


def _validate_names(
    kind: str, names: Sequence[str], allowed_names: Sequence[str]
) -> None:
    for name in names:
        if name not in allowed_names:
            raise ValueError(
                f"Unknown {kind} {name!r}; choose from {', '.join(allowed_names)}."
            )


def answer_question(sales: DataFrame, question: SalesQuestion) -> DataFrame:
    """Filter sales and aggregate by the question's dimensions, which also act as sort tiebreakers."""
    for field, comparison, value in question.filters:
        sales = sales.filter(
            _COMPARISONS[comparison](expr(_FILTER_FIELDS[field]), value)
        )
    grouped = sales.groupBy(
        *(expr(f"{DIMENSIONS[name]} AS {name}") for name in question.dimensions)
    )
    result_df = grouped.agg(
        *(expr(f"{MEASURES[name]} AS {name}") for name in question.measures)
    )
    sort_keys = [_sort_key(name) for name in [*question.order_by, *question.dimensions]]
    if sort_keys and (question.order_by or question.limit is not None):
        result_df = result_df.orderBy(*sort_keys)
    return result_df if question.limit is None else result_df.limit(question.limit)


def _sort_key(name: str) -> Column:
    return desc(name[1:]) if name.startswith("-") else asc(name)


def get_top_products(sales: DataFrame, n: int = 5) -> DataFrame:
    """Return each country's top ``n`` products by revenue, with their shares of the country's revenue.

    The country total is ranked alongside its products, at rank 0, to avoid a second scan and a join.
    """
    rank_window = (
        "PARTITION BY country ORDER BY product IS NOT NULL, amount DESC, product"
    )
    return (
        sales.groupBy("country", "product")
        .agg(expr("sum(quantity) AS units"), expr(f"{EXACT_REVENUE} AS amount"))
        .groupingSets([["country", "product"], ["country"]], "country", "product")
        .agg(expr("sum(units) AS units"), expr("sum(amount) AS amount"))
        .selectExpr("*", f"row_number() OVER ({rank_window}) AS row_no")
        .filter(f"row_no <= {n + 1}")
        .selectExpr(
            "country",
            "row_no - 1 AS place",
            "product",
            "units",
            "double(amount) AS revenue",
            f"try_divide(double(amount), double(first(amount) OVER ({rank_window}))) AS revenue_share",
        )
        .filter("place > 0")
    )


def rank_sales_reps(sales: DataFrame) -> DataFrame:
    """Rank sales reps by quarterly revenue and add their previous quarter's rank. Ties share a rank and leave a gap.

    With few quarters and many reps, a window by quarter would have large partitions, so a chunked scan is used.
    """
    quarterly_df = sales.groupBy(
        expr(f"{DIMENSIONS['order_quarter']} AS order_quarter"), "sales_rep"
    ).agg(
        expr("count(*) AS n_sales"),
        expr("count(DISTINCT country) AS n_countries"),
        expr(f"-{EXACT_REVENUE} AS negated_revenue"),
    )
    quarterly_df = materialize_if_large(quarterly_df)
    quarter_groups = OrderedGroups(
        ["order_quarter"], ["negated_revenue", "sales_rep"], like=quarterly_df
    )
    numbered_df = quarter_groups.scan(
        quarterly_df, row_no=running_sum("1"), ahead=lag_value("negated_revenue")
    )
    ranked_df = quarter_groups.scan(
        numbered_df, place=running_max("if(ahead <=> negated_revenue, NULL, row_no)")
    )
    rep_window = "OVER (PARTITION BY sales_rep ORDER BY order_quarter)"
    return ranked_df.selectExpr(
        "order_quarter",
        "sales_rep",
        "n_sales",
        "n_countries",
        "double(-negated_revenue) AS revenue",
        "place",
        f"if(lag(order_quarter) {rep_window} = add_months(order_quarter, -3), lag(place) {rep_window}, NULL) AS previous_place",
    )


def compute_subtotals(sales: DataFrame) -> DataFrame:
    """Compute totals for every subset of year, category and country; null marks a rolled-up dimension.

    The cube expands its input eightfold, so sales are first pre-aggregated by rep at the cube's finest grain.
    """
    return (
        sales.groupBy(
            expr("year(order_date) AS order_year"), "category", "country", "sales_rep"
        )
        .agg(
            expr("count(*) AS n_sales"),
            expr("sum(quantity) AS units"),
            expr(f"{EXACT_REVENUE} AS revenue"),
        )
        .cube("order_year", "category", "country")
        .agg(
            expr("sum(n_sales) AS n_sales"),
            expr("sum(units) AS units"),
            expr("double(sum(revenue)) AS revenue"),
            expr("count(DISTINCT sales_rep) AS n_reps"),
        )
    )


def compute_monthly_trend(sales: DataFrame) -> DataFrame:
    """Compute revenue, growth and year-to-date revenue per category for every month in the table's date range."""
    monthly_df = sales.groupBy(
        "category", expr(f"{DIMENSIONS['order_month']} AS order_month")
    ).agg(expr(f"{EXACT_REVENUE} AS amount"))
    monthly_df = materialize_if_large(monthly_df)
    date_spine_df = monthly_df.selectExpr(
        "sequence(min(order_month), max(order_month), INTERVAL 1 MONTH)"
    )
    previous_amount_sql = (
        "lag(amount) OVER (PARTITION BY category ORDER BY order_month)"
    )
    return (
        monthly_df.groupBy("category")
        .agg(
            expr(
                "map_from_entries(collect_list(struct(order_month, amount))) AS amounts"
            )
        )
        .withColumn("calendar", date_spine_df.scalar())
        .selectExpr(
            "category",
            "inline(transform(calendar, m -> struct(m AS order_month, nvl(amounts[m], 0) AS amount)))",
        )
        .selectExpr(
            "category",
            "order_month",
            "double(amount) AS revenue",
            f"try_divide(double(amount - {previous_amount_sql}), double(abs({previous_amount_sql}))) AS growth",
            "double(sum(amount) OVER (PARTITION BY category, year(order_month) ORDER BY order_month)) AS ytd_revenue",
        )
    )
