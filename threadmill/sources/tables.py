"""Read input tables in batch or streaming mode, and write results to catalog tables."""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from threadmill.functions.text import sql_literal
from threadmill.sources.schemas import SCHEMAS

DEFAULT_DATABASE = "threadmill"


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table, which may be a single Parquet file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def register_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    database: str = DEFAULT_DATABASE,
) -> str:
    """Register an input as an external table with its declared schema, and return its qualified name."""
    path = table_path(data_dir, table_name)
    if ":" not in path:
        path = os.path.abspath(path)
    qualified_name = (
        f"{database}.{table_name}_{hashlib.sha256(path.encode()).hexdigest()[:12]}"
    )
    ensure_database(spark, qualified_name)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {qualified_name} ({SCHEMAS[table_name]}) USING parquet LOCATION {sql_literal(path)}"
    )
    spark.catalog.refreshTable(qualified_name)
    return qualified_name


def stream_table(
    spark: SparkSession, data_dir: str, table_name: str, files_per_batch: int = 1_000
) -> DataFrame:
    """Read an input table as a file stream with its declared schema."""
    # The file stream source rejects a path to a single file, but accepts a glob pattern that matches one.
    pattern = table_path(data_dir, "{" + table_name + "}")
    return (
        spark.readStream.schema(SCHEMAS[table_name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(pattern)
    )


def ensure_database(spark: SparkSession, qualified_name: str) -> None:
    """Create the database for a table or function name, if the name is qualified and the database does not exist.

    The database gets a unique warehouse directory, since an earlier session's in-memory catalog may have left a
    stale one behind.
    """
    database = qualified_name.rpartition(".")[0]
    if database and not spark.catalog.databaseExists(database):
        location = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/{database}-{uuid.uuid4().hex[:12]}.db"
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {sql_literal(location)}"
        )


def replace_table(df: DataFrame, table_name: str) -> DataFrame:
    """Create or overwrite a managed table, and read it back by name.

    A table with the same schema is overwritten in place, so it is never dropped from the catalog.
    """
    spark = df.sparkSession
    ensure_database(spark, table_name)
    if (
        spark.catalog.tableExists(table_name)
        and spark.table(table_name).dtypes == df.dtypes
    ):
        df.write.insertInto(table_name, overwrite=True)
    else:
        df.write.saveAsTable(table_name, format="parquet", mode="overwrite")
    return spark.table(table_name)
