"""Strict JSON (RFC 8259) parsing with native Spark expressions.

Spark's parsers are lenient in ways that matter for model output: they ignore trailing text and coerce
numbers to strings. Here the input must be exactly one JSON value or it parses to null, fields keep their
JSON types, and duplicate keys resolve to the last value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def with_parsed_json(
    df: DataFrame, text: str, output_col: str, schema: str = "VARIANT"
) -> DataFrame:
    """Parse the SQL expression ``text`` into ``output_col``, giving null unless it is exactly one valid JSON value.

    ``schema`` is a type composed of ``STRUCT``, ``ARRAY``, ``STRING`` and ``VARIANT``. Any part of the value with a
    mismatched JSON type becomes null. This enables ``spark.sql.variant.allowDuplicateKeys`` on the session.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # In "[text,sentinel]", the sentinel is the second element only if the text is exactly one value.
    # The sentinel is a hash of the text, so the input can't spoof it.
    wrapped_df = df.selectExpr("*", f"{text} AS _text").selectExpr(
        "*", "try_parse_json(concat('[', _text, ',', xxhash64(_text), ']')) AS _sealed"
    )
    # Any JSON value casts to STRING, but only a JSON string casts to BINARY.
    value_sql = f"CAST(try_variant_get(_sealed, '$[0]', '{schema.replace('STRING', 'BINARY')}') AS {schema})"
    validated_sql = f"if(try_variant_get(_sealed, '$[1]', 'BIGINT') = xxhash64(_text), {value_sql}, NULL)"
    return wrapped_df.selectExpr(
        "* EXCEPT (_text, _sealed)", f"{evaluate_once(validated_sql)} AS {output_col}"
    )


def evaluate_once(expression: str) -> str:
    """Wrap an expensive SQL expression so that Spark doesn't inline it into every downstream filter."""
    return f"explode_outer(array({expression}))"


def json_string(leaf: str) -> str:
    """Return SQL for a variant's text if it is a JSON string, else null."""
    return f"string(try_variant_get({leaf}, '$', 'BINARY'))"


def json_number(leaf: str) -> str:
    """Return SQL for a variant as a double if it is a JSON number, else null."""
    return f"if(schema_of_variant({leaf}) RLIKE '^(BIGINT|DECIMAL|DOUBLE)', CAST({leaf} AS DOUBLE), NULL)"


def json_integer(leaf: str) -> str:
    """Return SQL for a variant's value if it is a JSON number with no fraction or exponent, else null."""
    return f"if(schema_of_variant({leaf}) = 'BIGINT', CAST({leaf} AS BIGINT), NULL)"


def json_boolean(leaf: str) -> str:
    """Return SQL for a variant's value if it is a JSON boolean, else null."""
    return f"if(schema_of_variant({leaf}) = 'BOOLEAN', CAST({leaf} AS BOOLEAN), NULL)"
