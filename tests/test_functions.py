"""Tests for JSON, text and catalog functions. The malformed JSON here is synthetic test data."""

import pytest
from pyspark.sql.functions import col, lit

from tests.support import brute_force
from tests.support.compare import assert_rows, get_physical_plan
from threadmill.functions.catalog import (
    CALCULATOR,
    CatalogFunction,
    Parameter,
    weather_lookup,
)
from threadmill.functions.messages import with_formatted_text, with_plain_text
from threadmill.functions.strict_json import json_number, with_parsed_json
from threadmill.functions.text import fill_template, sql_literal
from threadmill.sources.tables import register_table


def texts(spark, values):
    return spark.createDataFrame([(value,) for value in values], "text STRING")


def test_accepts_strict_json_and_rejects_everything_else(spark):
    values = [
        '{"a":1}',
        " [] \n",
        "null",
        '"x"',
        "-0.5e3",
        '{"a":{"b":1,"b":2}}',
        "9" * 60,
        "",
        " ",
        None,
    ]
    values += [
        '{"a":1} x',
        "1,2",
        "1]",
        "1],[2",
        "[1",
        "{'a':1}",
        '{"a":1,}',
        "NaN",
        "01",
        "+1",
        '"\t"',
        "1 2",
        "/**/1",
    ]
    parsed = with_parsed_json(texts(spark, values), "text", "value").selectExpr(
        "text", "value IS NOT NULL"
    )
    assert_rows(
        parsed,
        [
            (value, brute_force.parse(value) is not brute_force.INVALID)
            for value in values
        ],
    )


def test_json_fields_preserve_types_and_duplicate_keys_use_last_value(spark):
    expected = [
        ('{"s": "1", "n": 1}', "1", 1.0),
        ('{"s": 1, "n": "1"}', None, None),
        ('{"s": {"s": "x"}, "n": true}', None, None),
        ('{"S": "x", "N": 2}', None, None),
        ('{"s": "old", "n": 1, "s": "new", "n": null}', "new", None),
        ('[{"s": "x"}]', None, None),
    ]
    parsed = with_parsed_json(
        texts(spark, [row[0] for row in expected]),
        "text",
        "value",
        "STRUCT<s: STRING, n: VARIANT>",
    )
    assert_rows(parsed.selectExpr("text", "value.s", json_number("value.n")), expected)


def test_json_is_parsed_once_with_multiple_filters(spark):
    parsed = with_parsed_json(
        texts(spark, ["{}"]), "text", "value", "STRUCT<a: STRING, b: STRING>"
    )
    assert (
        get_physical_plan(parsed.filter("value.a = 'x' AND value.b = 'y'")).count(
            "parseJson"
        )
        == 1
    )


def test_only_arrays_with_text_blocks_are_unpacked(spark):
    blocks = '[1, {"type": "text", "text": "a"}, {"type": "text", "text": "b"}]'
    unchanged = ["[]", '{"type": "text", "text": "a"}', "[oops", blocks + "!", None]
    expected = [
        (blocks, "a b", True),
        ('[{"type": "text"}]', "", True),
        *((text, text, False) for text in unchanged),
    ]
    assert_rows(
        with_plain_text(texts(spark, [row[0] for row in expected]), "text"), expected
    )


def test_only_long_lines_are_wrapped(spark):
    expected = [
        ("x" * 10, "x" * 10),
        ("x" * 11, "x" * 10 + "\nx"),
        (" a  b\nwell-known fact ", "a  b\nwell-known\nfact"),
    ]
    assert_rows(
        with_formatted_text(
            texts(spark, [row[0] for row in expected]), "text", "formatted", width=10
        ),
        expected,
    )


def test_templates_do_not_expand_placeholders_in_substituted_values(spark):
    rendered = fill_template("{{{a}}} {b}", {"a": col("text"), "b": lit("B")})
    assert texts(spark, ["{b}"]).select(rendered).first()[0] == "{{b}} B"
    with pytest.raises(ValueError, match="unknown slot 'c'"):
        fill_template("{c}", {})


@pytest.mark.parametrize(
    "value",
    [
        "it's",
        "\\",
        "\\'); --",
        "line\nbreak",
        "${spark.app.name}",
        "{braces} %s :name ?",
    ],
)
def test_sql_literals_round_trip_special_characters(spark, value):
    assert spark.sql(f"SELECT {sql_literal(value)}").first()[0] == value
    assert spark.range(1).selectExpr(sql_literal(value)).first()[0] == value


def test_catalog_functions_are_callable_by_name(spark, odd):
    calculator = CALCULATOR.register(spark)
    weather = weather_lookup(
        register_table(spark, odd.folder, "city_weather")
    ).register(spark)
    calls = f"{calculator}('multiply', 7, 6), {calculator}('divide', 1, 0), {weather}('ÅRE'), {weather}('Rome')"
    reports = (
        "Weather in ÅRE: -4°F, Snow, Humidity: 80%",
        "Weather data not available for Rome",
    )
    assert tuple(spark.sql(f"SELECT {calls}").first()) == (42.0, None, *reports)


def test_reregistering_replaces_existing_function(spark):
    for factor in (2, 3):
        function = CatalogFunction(
            "scaled",
            "It's scaled",
            (Parameter("x", "DOUBLE", "Any"),),
            "DOUBLE",
            f"x * {factor}",
        )
        assert spark.sql(f"SELECT {function.register(spark)}(1)").first()[0] == factor
