"""Persist a fitted model's arrays to any Spark-writable path, so later jobs can reuse it without refitting."""

from __future__ import annotations

import io

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import SparkSession

from threadmill.sources.saved import AppendOnlyTable

_SCHEMA = "arrays BINARY"


def save_arrays(spark: SparkSession, path: str, **arrays: ArrayLike) -> None:
    """Atomically save named arrays to ``path``, replacing any previously saved there."""
    buffer = io.BytesIO()
    np.savez_compressed(buffer, **arrays)
    AppendOnlyTable(spark, path, _SCHEMA).replace(
        spark.createDataFrame(pa.table({"arrays": [buffer.getvalue()]}))
    )


def load_arrays(spark: SparkSession, path: str) -> dict[str, np.ndarray]:
    """Load the latest arrays saved to ``path``. Pickle is disabled to prevent arbitrary code execution."""
    table = AppendOnlyTable(spark, path, _SCHEMA)
    if not table.exists():
        raise FileNotFoundError(f"No model was saved under {path}.")
    return dict(np.load(io.BytesIO(table.read().first().arrays), allow_pickle=False))
