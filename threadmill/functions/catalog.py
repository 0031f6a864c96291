"""Typed, documented catalog functions that can be called from SQL or used as agent tools."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from threadmill.functions.text import sql_literal
from threadmill.sources.tables import DEFAULT_DATABASE, ensure_database


@dataclass(frozen=True)
class Parameter:
    """A parameter of a function or tool. Models read the comment to decide what to pass."""

    name: str
    sql_type: str
    comment: str


@dataclass(frozen=True)
class CatalogFunction:
    """A scalar function whose body is a SQL expression, which Spark inlines into the calling query."""

    name: str
    comment: str
    parameters: tuple[Parameter, ...]
    returns: str
    body: str

    def register(self, spark: SparkSession, database: str = DEFAULT_DATABASE) -> str:
        """Create or replace the function in the catalog, and return its qualified name."""
        qualified_name = f"{database}.{self.name}"
        ensure_database(spark, qualified_name)
        signature = ", ".join(
            f"{p.name} {p.sql_type} COMMENT {sql_literal(p.comment)}"
            for p in self.parameters
        )
        spark.sql(
            f"CREATE OR REPLACE FUNCTION {qualified_name}({signature}) RETURNS {self.returns} "
            f"COMMENT {sql_literal(self.comment)} RETURN {self.body}"
        )
        return qualified_name


CALCULATOR = CatalogFunction(
    name="simple_calculator",
    comment="Adds, subtracts, multiplies or divides two numbers. Null for a zero divisor or another operation.",
    parameters=(
        Parameter("operation", "STRING", "One of add, subtract, multiply and divide"),
        Parameter("a", "DOUBLE", "The left operand"),
        Parameter("b", "DOUBLE", "The right operand"),
    ),
    returns="DOUBLE",
    body="""CASE operation
        WHEN 'add' THEN a + b WHEN 'subtract' THEN a - b WHEN 'multiply' THEN a * b WHEN 'divide' THEN try_divide(a, b)
        END""",
)


def weather_lookup(table: str) -> CatalogFunction:
    """Build a function that looks up a city's weather in ``table`` (lowercase city, temp_f, sky, humidity).

    Spark runs the lookup as a join, so the function always sees the table's current rows.
    """
    conditions_sql = f"""(
        SELECT format_string('%d°F, %s, Humidity: %d%%', temp_f, sky, humidity)
        FROM {table} AS weather WHERE weather.city = lower(get_weather.city))"""
    # Both responses are null for a null city. The report is also null if the city is not in the table.
    report = f"'Weather in ' || city || ': ' || {conditions_sql}"
    fallback = "'Weather data not available for ' || city"
    return CatalogFunction(
        name="get_weather",
        comment="Reports the temperature, sky and humidity of a city.",
        parameters=(Parameter("city", "STRING", "The city's name, in any case"),),
        returns="STRING",
        body=f"coalesce({report}, {fallback})",
    )
