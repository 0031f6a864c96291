"""Helpers for tokenization, templating and line wrapping."""

from __future__ import annotations

import string
import textwrap
from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, concat, lit

# A word is a sequence of Unicode letters and numbers.
WORD_CHARACTERS = r"\p{L}\p{N}"

# Default blocklist for the lexical safety checks.
UNSAFE_WORDS = ("exploit", "password", "poison", "weapon")


def sql_literal(value: str) -> str:
    """Quote ``value`` as a SQL string literal, also escaping Spark's ``${variable}`` substitution."""
    return "'{}'".format(
        value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
    )


def tokens(text: str) -> str:
    """Return SQL that tokenizes the expression ``text`` into lowercase words, preserving order."""
    return f"regexp_extract_all(lower({text}), r'[{WORD_CHARACTERS}]+', 0)"


def words(text: str) -> str:
    """Return SQL for the distinct lowercased words of the expression ``text``."""
    return f"array_distinct({tokens(text)})"


def ordered_string_agg(value: str, order_by: str, separator: str) -> str:
    """Return a SQL aggregate that concatenates non-null values sorted by ``order_by``. Group sizes must be bounded."""
    items = f"sort_array(collect_list(struct({order_by} AS place, CAST({value} AS STRING) AS item))).item"
    return f"array_join({items}, {sql_literal(separator)})"


def fill_template(template: str, values: Mapping[str, Column]) -> Column:
    """Substitute a template's ``{name}`` placeholders. Values are inserted verbatim, without expanding their braces."""
    parts = []
    for literal, placeholder, _, _ in string.Formatter().parse(template):
        parts.append(lit(literal))
        if placeholder is not None:
            if placeholder not in values:
                raise ValueError(
                    f"The template has the unknown slot {placeholder!r}; known slots are {sorted(values)}."
                )
            parts.append(values[placeholder])
    return concat(*parts)


def wrap_lines(text: Column | str, width: int) -> Column:
    """Strip the text and wrap lines longer than ``width`` code points. Only whitespace changes."""
    if width < 1:
        raise ValueError("The width must be at least 1.")

    @arrow_udf("string")
    def wrap(texts: pa.Array) -> pa.Array:
        fill = textwrap.TextWrapper(width).fill
        encoded = texts.dictionary_encode()
        wrapped = [
            "\n".join(
                fill(line) if len(line) > width else line
                for line in value.strip().split("\n")
            )
            for value in encoded.dictionary.to_pylist()
        ]
        return pa.array(wrapped, pa.string()).take(encoded.indices)

    return wrap(text)
