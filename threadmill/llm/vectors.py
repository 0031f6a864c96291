"""Shared vector search utilities: input cleaning, k-means clustering, size-bounded sharding and top-k ranking."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, from_json, lit, pmod, xxhash64

from threadmill.llm.texts import (
    make_list_array,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)

# Number of rows per block when multiplying by a wide matrix.
BLOCK_ROWS = 256


def finite_vectors(rows: DataFrame) -> DataFrame:
    """Select ``id`` and ``vector``, dropping rows where either is null or any component is null or non-finite.

    Rows are deduplicated by id, keeping the lexicographically smallest vector.
    """
    is_finite = (
        "forall(vector, x -> x IS NOT NULL AND abs(double(x)) < double('infinity'))"
    )
    valid_df = rows.selectExpr("bigint(id) AS id", "vector").filter(
        f"id IS NOT NULL AND {is_finite}"
    )
    return valid_df.groupBy("id").agg(F.min("vector").alias("vector"))


def matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int, dtype: type = np.float64
) -> np.ndarray:
    """Stack vectors as rows, zero-padded or truncated to ``width``. Dot products with vectors of that width are preserved."""
    lengths = pc.list_value_length(vectors).to_numpy()
    values = pc.list_flatten(vectors).to_numpy()
    if (lengths == width).all():
        return values.reshape(len(lengths), width).astype(dtype)
    padded = np.zeros((len(lengths), width), dtype)
    padded[np.arange(width) < lengths[:, None]] = values[
        concat_ranges(lengths_to_offsets(lengths)[:-1], np.minimum(lengths, width))
    ]
    return padded


def matrix_to_list_array(rows: np.ndarray) -> pa.ListArray:
    return make_list_array(rows.ravel(), np.arange(len(rows) + 1) * rows.shape[1])


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(start, BLOCK_ROWS)
        for batch in batches
        for start in range(0, len(batch), BLOCK_ROWS)
    )


def sample_vectors(rows: DataFrame, n_rows: int) -> pa.Table:
    """Return a deterministic sample of up to ``n_rows`` ids and vectors, selected and ordered by id hash."""
    return rows.select("id", "vector").orderBy(xxhash64("id")).limit(n_rows).toArrow()


def nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_squared_norms = np.square(centroids).sum(axis=1) / 2
    chunks = np.split(points, range(BLOCK_ROWS, len(points), BLOCK_ROWS))
    return np.concatenate(
        [(chunk @ centroids.T - half_squared_norms).argmax(axis=1) for chunk in chunks]
    )


def fit_centroids(sample: np.ndarray, n_centroids: int, passes: int) -> np.ndarray:
    """Run Lloyd's k-means, initialized from the first distinct points of a shuffled sample.

    An empty sample yields a single zero centroid.
    """
    if not len(sample):
        return np.zeros((1, sample.shape[1]), sample.dtype)
    centroids = np.unique(sample[:n_centroids], axis=0)
    for _ in range(passes):
        cells = nearest_centroids(sample, centroids)
        order = np.argsort(cells, kind="stable")
        offsets = run_offsets(cells[order])
        centroids = np.add.reduceat(sample[order], offsets[:-1]) / np.diff(offsets)[
            :, None
        ].astype(sample.dtype)
    return centroids


@dataclass(frozen=True)
class Shards:
    """Maps cells to shards of a target size. Small cells share a shard; large cells are hash-partitioned."""

    sizes: np.ndarray
    firsts: np.ndarray
    parts: np.ndarray

    @classmethod
    def of(
        cls, rows: DataFrame, n_cells: int, shard_rows: int, min_shards: int = 16
    ) -> Shards:
        """Build the shard layout from the row count of each ``cell``, an index below ``n_cells``.

        Small inputs use smaller shards to preserve parallelism.
        """
        counts = rows.groupBy("cell").count().toArrow()
        sizes = np.zeros(n_cells, np.int64)
        sizes[counts["cell"].to_numpy()] = counts["count"].to_numpy()
        shard_rows = min(shard_rows, max(BLOCK_ROWS, sizes.sum() // min_shards))
        return cls(
            sizes, lengths_to_offsets(sizes)[:-1] // shard_rows, -(-sizes // shard_rows)
        )

    def column(self) -> Column:
        """Return an expression that computes a row's shard from its ``cell`` and ``id``."""
        starts, counts = (
            from_json(lit(str(arr.tolist())), "ARRAY<BIGINT>")
            for arr in (self.firsts, self.parts)
        )
        return starts[col("cell")] + pmod(xxhash64("id"), counts[col("cell")])

    def holding(self, cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the shards that each cell spans, as parallel arrays of indices into ``cells`` and shard ids."""
        return np.repeat(np.arange(len(cells)), self.parts[cells]), concat_ranges(
            self.firsts[cells], self.parts[cells]
        )


def top_k_indices(
    query_ids: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each query's top ``k`` hits, ordered by query and rank."""
    order = np.lexsort((ids, -scores, query_ids))
    offsets = run_offsets(query_ids[order])
    return order[concat_ranges(offsets[:-1], np.minimum(np.diff(offsets), k))]


def top_k_hits(
    query_ids: np.ndarray,
    ids: np.ndarray,
    scores: np.ndarray,
    k: int,
    exclude_self: bool,
) -> pa.Table:
    """Return the top ``k`` hits for each row of a score matrix."""
    n_candidates = min(k + exclude_self, len(ids))
    rows, columns = np.nonzero(
        scores >= np.partition(scores, -n_candidates, axis=1)[:, [-n_candidates]]
    )
    if exclude_self:
        rows, columns = np.compress(
            query_ids[rows] != ids[columns], [rows, columns], axis=1
        )
    hits = {
        "query_id": query_ids[rows],
        "id": ids[columns],
        "score": scores[rows, columns],
    }
    return pa.table(hits).take(top_k_indices(*hits.values(), k))


def ranked(hits: DataFrame, k: int) -> DataFrame:
    """Return each query's top ``k`` hits as ``query_id``, 1-based ``rank``, ``id`` and ``score``.

    Ties are broken by ascending id.
    """
    rank_expr = (
        "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, id) AS rank"
    )
    return hits.selectExpr("query_id", rank_expr, "id", "score").filter(
        col("rank") <= k
    )
