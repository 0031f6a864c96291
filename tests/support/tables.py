"""A folder of Parquet input tables, readable as Python rows or DuckDB views."""

from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from threadmill.sources.schemas import SCHEMAS


class Tables:
    def __init__(self, folder):
        self.folder = str(folder)

    @classmethod
    def write(cls, folder, **rows):
        """Write every input table from lists of dicts. Omitted tables are written empty."""
        tables = cls(folder)
        for table_name in SCHEMAS:
            tables.deliver(table_name, rows.get(table_name, []))
        return tables

    def deliver(self, table_name, rows):
        """Append rows to a table as a new Parquet part file."""
        folder = Path(self.folder, f"{table_name}.parquet")
        folder.mkdir(parents=True, exist_ok=True)
        table = pa.Table.from_pylist(
            rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
        )
        pq.write_table(table, folder / f"part-{len(list(folder.iterdir()))}.parquet")

    def rows(self, table_name):
        return pq.read_table(f"{self.folder}/{table_name}.parquet").to_pylist(
            maps_as_pydicts="strict"
        )

    def distinct(self, table_name, *key_columns):
        """Return the table's rows, deduplicated and sorted by the key columns."""
        by_key = {
            tuple(row[column] for column in key_columns): row
            for row in self.rows(table_name)
        }
        return [by_key[key] for key in sorted(by_key)]

    def sql(self, query):
        """Run a DuckDB query against the tables and return the result as a list of dicts."""
        with duckdb.connect() as connection:
            for table_name in SCHEMAS:
                path = Path(self.folder, f"{table_name}.parquet")
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table_name)
            result = connection.execute(query)
            column_names = [column[0] for column in result.description]
            return [dict(zip(column_names, row)) for row in result.fetchall()]
