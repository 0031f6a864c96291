"""K-means clustering of L2-normalized vectors into cells, so that a search only needs to probe a few.

Each iteration is one scan. Tasks compute partial sums per cell and Spark aggregates them. Only the centroid
matrix, whose size is bounded, is collected to the driver and broadcast again.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, expr

from threadmill.functions.similarity import TIE_DECIMALS
from threadmill.functions.vectors import VectorBlock, matrix_to_list_array

MAX_CENTROID_COMPONENTS = 1 << 22
CENTROIDS_SCHEMA = "cell INT, centre ARRAY<DOUBLE>, mean ARRAY<DOUBLE>"

# Components are rounded to multiples of this before summing. That makes sums up to about half a million
# exact, and therefore independent of summation order.
_ROUNDING_STEP = 2.0**-34
_SLICE_ROWS = 512


@dataclass(frozen=True)
class KMeansCells:
    """A fitted k-means model. Rows are assigned to the nearest of ``centres``; ``means`` holds each cell's mean."""

    centres: np.ndarray
    means: np.ndarray

    @classmethod
    def of(cls, df: DataFrame) -> KMeansCells:
        """Load a model from the output of :meth:`as_table`."""
        table = df.toArrow().sort_by("cell")
        return cls(
            np.stack(table["centre"].to_numpy()), np.stack(table["mean"].to_numpy())
        )

    def assign(self, df: DataFrame) -> DataFrame:
        """Add ``cell`` and ``distance_sq``, the squared distance from the normalized vector to the cell's mean."""
        broadcast = df.sparkSession.sparkContext.broadcast((self.centres, self.means))

        @arrow_udf("cell INT, distance_sq DOUBLE")
        def assign_cells(vectors: pa.Array) -> pa.Array:
            centroids, means = broadcast.value
            cells, distances = [], []
            for block in _iter_normalized_blocks(vectors):
                cells.append(
                    _centroid_distances(block, centroids)
                    .argmin(axis=1)
                    .astype(np.int32)
                )
                distances.append(
                    ((block.matrix(means.shape[1]) - means[cells[-1]]) ** 2).sum(axis=1)
                )
            return pa.StructArray.from_arrays(
                [np.concatenate(cells), np.concatenate(distances)],
                ["cell", "distance_sq"],
            )

        return df.withColumn("_place", assign_cells("vector")).selectExpr(
            "* EXCEPT (_place)", "_place.*"
        )

    def with_nearest_cells(self, df: DataFrame, n: int) -> DataFrame:
        """Add ``cells``: the ids of the ``n`` cells with the nearest centroids, nearest first."""
        broadcast = df.sparkSession.sparkContext.broadcast(self.centres)

        @arrow_udf("array<int>")
        def find_nearest_cells(vectors: pa.Array) -> pa.Array:
            blocks = _iter_normalized_blocks(vectors)
            cell_ids = [
                _centroid_distances(block, broadcast.value).argsort(
                    axis=1, kind="stable"
                )[:, :n]
                for block in blocks
            ]
            return matrix_to_list_array(np.concatenate(cell_ids).astype(np.int32))

        return df.withColumn("cells", find_nearest_cells("vector"))

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per ``cell``, with its ``centre`` and ``mean``."""
        cell_ids = np.arange(len(self.centres), dtype=np.int32)
        return spark.createDataFrame(
            pa.table(
                {
                    "cell": cell_ids,
                    "centre": matrix_to_list_array(self.centres),
                    "mean": matrix_to_list_array(self.means),
                }
            )
        )


def fit_cells(
    vectors: DataFrame, width: int, k: int, tolerance: float = 0.04
) -> KMeansCells:
    """Fit k-means on the ``vector`` column with Lloyd's algorithm, seeded with ``k`` distinct vectors picked by hash.

    Stops when the fraction of rows that would change cells is at most ``tolerance``. The input is scanned
    once per iteration, so it should come from a persisted table.
    """
    if k * width > MAX_CENTROID_COMPONENTS:
        raise ValueError(f"{k} centres of width {width} are too many to broadcast.")
    vectors = vectors.selectExpr("vector")
    seeds = (
        vectors.distinct()
        .orderBy(expr("xxhash64(vector)"))
        .limit(k)
        .toArrow()["vector"]
    )
    centroids = means = (
        VectorBlock.of(seeds.combine_chunks()).scaled_to_unit().matrix(width)
    )
    for iteration in itertools.count() if len(seeds) else ():
        sums, sizes, n_reassigned = _reassign(vectors, centroids, means)
        if iteration and n_reassigned <= tolerance * sizes.sum():
            break
        centroids = means
        means = np.where(
            sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], means
        )
    return KMeansCells(centroids, means)


def _reassign(
    vectors: DataFrame, old_centroids: np.ndarray, new_centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return per-cell vector sums and sizes under ``new_centroids``, and the number of rows that changed cells."""
    k, width = new_centroids.shape
    broadcast = vectors.sparkSession.sparkContext.broadcast(
        np.vstack([old_centroids, new_centroids])
    )

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((k, width + 2))
        for block in (
            chunk
            for batch in batches
            for chunk in _iter_normalized_blocks(batch["vector"])
        ):
            distances = _centroid_distances(block, broadcast.value)
            old_cells = distances[:, :k].argmin(axis=1)
            new_cells = distances[:, k:].argmin(axis=1)
            flat_indices = new_cells[block.rows] * width + block.columns()
            totals[:, :width] += np.bincount(
                flat_indices, np.rint(block.weights / _ROUNDING_STEP), k * width
            ).reshape(k, -1)
            totals[:, width] += np.bincount(new_cells, minlength=k)
            totals[0, width + 1] += (old_cells != new_cells).sum()
        nonzero_indices = np.flatnonzero(totals)
        yield pa.record_batch(
            {"slot": nonzero_indices, "total": totals.ravel()[nonzero_indices]}
        )

    sums = (
        vectors.mapInArrow(sum_partition, "slot BIGINT, total DOUBLE")
        .groupBy("slot")
        .sum("total")
        .toArrow()
    )
    broadcast.unpersist()
    totals = np.zeros((k, width + 2))
    totals.ravel()[sums[0].to_numpy()] = sums[1].to_numpy()
    return (
        totals[:, :width] * _ROUNDING_STEP,
        totals[:, width],
        int(totals[:, width + 1].sum()),
    )


def _iter_normalized_blocks(vectors: pa.Array) -> Iterator[VectorBlock]:
    for start in range(0, len(vectors), _SLICE_ROWS):
        yield VectorBlock.of(vectors[start : start + _SLICE_ROWS]).scaled_to_unit()


def _centroid_distances(block: VectorBlock, centroids: np.ndarray) -> np.ndarray:
    """Return squared distances minus each row's squared norm, rounded so identical rows break ties consistently."""
    return (
        (centroids**2).sum(axis=1)
        - 2 * (block.matrix(centroids.shape[1]) @ centroids.T)
    ).round(TIE_DECIMALS)
