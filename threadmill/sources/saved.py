"""Versioned Parquet tables that jobs update incrementally across runs.

Each write goes to a new versioned directory and is committed once Spark writes its ``_SUCCESS`` marker. An
interrupted write therefore leaves the table unchanged, and a DataFrame keeps reading the snapshot it was
created from. Files are never deleted. Each table supports only one writer at a time.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from threadmill.functions.text import sql_literal
from threadmill.session import BROADCAST_ROWS, estimate_size_bytes, is_small

log = logging.getLogger(__name__)

# Each directory holds a full snapshot, a single delta, or all deltas since the last snapshot merged into one.
_FULL, _PART, _MERGED = "full", "part", "merged"
# Deltas are merged with each other until they reach this fraction of the base size; then the table is rewritten.
_COMPACTION_RATIO = 0.25
_PAGE_ROWS = 1_024
MAX_PARTS = 24


class AppendOnlyTable:
    """An append-only table that compacts its delta directories once there are more than ``max_parts``."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, max_parts: int = MAX_PARTS
    ):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.schema = StructType.fromDDL(schema)
        self._max_parts = max_parts
        self._live: list[str] = []

    def exists(self) -> bool:
        return bool(self.live_folders())

    def version(self) -> int:
        """Return the current version, which is the number of committed writes."""
        live_paths = self.live_folders()
        return _parse_version(live_paths[-1]) if live_paths else 0

    def read(self) -> DataFrame:
        """Return all rows, or an empty DataFrame if nothing has been written yet."""
        return self._scan(self.live_folders())

    def read_range(self, key: str, like: DataFrame) -> DataFrame:
        """Read rows whose ``key`` is between its min and max in ``like``. Skips old files if IDs increase over time."""
        if not self.exists():
            return self.read()
        return self.read().filter(
            col(key).between(*like.selectExpr(f"min({key})", f"max({key})").first())
        )

    def append(self, df: DataFrame) -> DataFrame:
        """Atomically append ``df`` and return the written rows."""
        written = self._write(df, _PART if self.exists() else _FULL)
        base, *deltas = self.live_folders()
        if len(deltas) > self._max_parts:
            if estimate_size_bytes(
                self._scan(deltas)
            ) < _COMPACTION_RATIO * estimate_size_bytes(self._scan([base])):
                self._write(self._merged(deltas), _MERGED)
            else:
                self.compact()
        return written

    def replace(self, df: DataFrame) -> DataFrame:
        """Replace the table's contents with ``df`` and return the written rows."""
        return self._write(df, _FULL)

    def compact(self) -> None:
        """Rewrite the table as a single full snapshot to make reads cheaper."""
        self.replace(self.read())

    def live_folders(self) -> list[str]:
        """Return the directories that make up the current version, oldest first. All others may be archived.

        Only the first call lists the full history; later calls just check for the next version.
        """
        live_paths = self._live
        while dir_names := self._finished(
            f"{_parse_version(live_paths[-1]) + 1:010d}-*" if live_paths else "*"
        ):
            for dir_name in dir_names:
                n_retained = {_FULL: 0, _MERGED: 1}.get(dir_name.rpartition("-")[2])
                live_paths = [*live_paths[:n_retained], f"{self.path}/{dir_name}"]
        self._live = live_paths
        return live_paths

    def _finished(self, pattern: str) -> list[str]:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(
            f"{self.path}/{pattern}/_SUCCESS"
        )
        markers = (
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(path)
            or []
        )
        return sorted(marker.getPath().getParent().getName() for marker in markers)

    def _merged(self, paths: Sequence[str]) -> DataFrame:
        return self._scan(paths)

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return self.spark.sql(
                f"SELECT inline(CAST(NULL AS ARRAY<{self.schema.simpleString()}>)) LIMIT 0"
            )
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write

    def _write(self, df: DataFrame, write_type: str) -> DataFrame:
        version_path = (
            f"{self.path}/{self.version() + 1:010d}-{uuid.uuid4().hex[:8]}-{write_type}"
        )
        cast_exprs = (
            f"CAST({field.name} AS {field.dataType.simpleString()}) AS {field.name}"
            for field in self.schema
        )
        writer = self._writer(df.selectExpr(*cast_exprs))
        writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        ).parquet(version_path)
        return self._scan([version_path])


class UpsertTable(AppendOnlyTable):
    """A merge-on-read table with one row per key and last-write-wins semantics. Keys must not be null.

    An upsert writes only the changed rows. Reads merge these deltas with the base snapshot, which is scanned
    without a shuffle as long as the deltas are small. Every file is sorted by key and has small pages, so
    point lookups can use the Parquet page index to skip most of the data.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        max_parts: int = MAX_PARTS,
    ):
        super().__init__(spark, path, schema, max_parts)
        self.keys = list(keys)

    def read(self) -> DataFrame:
        live_paths = self.live_folders()
        base_df = self._scan(live_paths[:1])
        delta_paths = live_paths[1:]
        if not delta_paths:
            return base_df
        return self._merged(delta_paths).unionByName(
            base_df.join(self._scan(delta_paths), self.keys, "left_anti")
        )

    def matching(self, lookup_df: DataFrame) -> DataFrame:
        """Return the rows whose keys appear in ``lookup_df``. Small key sets are pushed down as scan filters."""
        df = self.read()
        lookup_keys = lookup_df.selectExpr(*self.keys).distinct()
        if not is_small(self._scan(self.live_folders())):
            collected_keys = lookup_keys.limit(
                BROADCAST_ROWS.of(self.spark) + 1
            ).toArrow()
            if len(collected_keys) <= BROADCAST_ROWS.of(self.spark):
                lookup_keys = self.spark.createDataFrame(collected_keys)
                for key in self.keys:
                    df = df.filter(
                        _build_key_filter(
                            key, collected_keys[key].drop_null().unique().to_pylist()
                        )
                    )
        return df.join(lookup_keys, self.keys, "left_semi")

    def upsert(self, df: DataFrame) -> DataFrame:
        """Upsert ``df``, which must have at most one row per key, and return the written rows."""
        return self.append(df)

    def _merged(self, paths: Sequence[str]) -> DataFrame:
        """Deduplicate by key across ``paths``, keeping the row from the latest version."""
        df = self._scan(paths)
        if len(paths) == 1:
            return df
        rank_expr = f"row_number() OVER (PARTITION BY {', '.join(self.keys)} ORDER BY _metadata.file_path DESC)"
        return (
            df.selectExpr("*", f"{rank_expr} AS _age").filter("_age = 1").drop("_age")
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.sortWithinPartitions(*self.keys).write.option(
            "parquet.page.row.count.limit", _PAGE_ROWS
        )


def _parse_version(path: str) -> int:
    return int(path.rpartition("/")[2].partition("-")[0])


def _build_key_filter(key: str, values: Sequence[object]) -> str:
    """Build a SQL ``IN`` predicate for a string or integer key. Keys of other types are not filtered."""
    if not values or not isinstance(values[0], str | int):
        return str(bool(values))
    return f"{key} IN ({', '.join(sql_literal(value) if isinstance(value, str) else str(value) for value in values)})"


def save_report(df: DataFrame, path: str) -> DataFrame:
    """Save ``df`` as the latest version of the report under ``path``, and return the written rows."""
    log.info("Saving a report to %s.", path)
    return AppendOnlyTable(
        df.sparkSession, path, df.schema.toNullable().toDDL()
    ).replace(df)
