"""Test helpers for reading corpus tables as Python rows and building small synthetic corpora."""

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from threadmill.llm.jobs import SCHEMAS

# Synthetic test data: null, blank, unusual and very long texts.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "123 456!",
    "  two  spaces \t and\r\na tab ",
    "naïve café, 東京タワー и Москва 🙂🙂",
    "a \N{LOWER ONE EIGHTH BLOCK} marker, a \0 and <s> <0x41>",
    "x" * 30_000,
    "some words again " * 20_000,
]


class Corpus:
    def __init__(self, folder):
        self.folder = str(folder)

    @classmethod
    def write(cls, folder, **rows):
        """Write each corpus table as Parquet from a list of tuples. Omitted tables are written empty."""
        for name, schema in SCHEMAS.items():
            pq.write_table(
                table(rows.get(name, []), schema), folder / f"{name}.parquet"
            )
        return cls(folder)

    def rows(self, name):
        return pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()

    def texts(self):
        return {row["doc_id"]: row["text"] for row in self.rows("documents")}

    def sql(self, query):
        """Run a DuckDB query against the corpus tables and return a list of tuples."""
        with duckdb.connect() as connection:
            for name in SCHEMAS:
                connection.read_parquet(f"{self.folder}/{name}.parquet").create_view(
                    name
                )
            return connection.execute(query).fetchall()


def table(rows, schema):
    schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def create_df(spark, rows, schema="doc_id BIGINT, text STRING"):
    return spark.createDataFrame(table(rows, schema))


def with_conflicting_columns(rows, *names):
    """Add columns whose names may collide with an operator's own, plus one whose name requires quoting."""
    return rows.withColumns({name: lit("clutter") for name in (*names, "odd.name")})


def random_text(rng, n_words):
    """Generate random words from a vocabulary large enough to avoid accidental duplicate n-grams."""
    return " ".join(
        "".join(rng.choices("abcdefghé", k=rng.randint(2, 6))) for _ in range(n_words)
    )
