"""Exact top-k inner product search using a Voronoi kNN join (Lu, Shen, Chen and Ooi, VLDB 2012).

Queries and data are partitioned by nearest pivot. A vector at distance d from its pivot p scores at least
``q.p - |q| d``, so the vectors closest to each pivot give a lower bound on a query's k-th best score. The exact scores
of a few sampled vectors (the witnesses) give another. Any vector that meets the bound and does not exceed its cell's
maximum norm lies in a spherical cap. Vectors closer to the pivot than that cap cannot be hits, so they are pruned and
only the remaining candidates are replicated to each query group.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, transform, when
from pyspark.sql.types import IntegralType

from threadmill.llm import vectors
from threadmill.llm.joins import apply_per_group
from threadmill.llm.vectors import Shards, matrix
from threadmill.session import materialize

# Bounds are widened by this fraction of the maximum possible score to absorb floating-point error.
_TOLERANCE = 1e-6
_PROBES_SCHEMA = "group BIGINT, shard BIGINT, cell INT, least DOUBLE"


def quantize(vector: Column | str, scale: int) -> Column:
    """Quantize each component x to floor(scale * x), computed in double precision. Non-finite values become null."""
    return transform(
        vector, lambda x: when(F.abs(x) < math.inf, floor(x.cast("double") * scale))
    )


@dataclass(frozen=True)
class VoronoiJoin:
    """Exact top-``k`` inner product search over integer vectors.

    The number of pivots is roughly the square root of the data's row count, capped at ``max_pivots``. They are fitted
    on a sample of ``sample_rows`` vectors, up to ``witness_rows`` of which are sent to the tasks that compute bounds.
    Each task joins about ``group_rows`` queries with about ``shard_rows`` vectors. None of these tuning parameters
    affects the result.
    """

    k: int = 10
    max_pivots: int = 2_048
    sample_rows: int = 16_384
    witness_rows: int = 2_048
    group_rows: int = 2_048
    shard_rows: int = 8_192

    def search(
        self, queries: DataFrame, data: DataFrame, exclude_self: bool = False
    ) -> DataFrame:
        """Return each query's top ``k`` hits as ``query_id``, ``rank``, ``id`` and ``score``.

        Both inputs need ``id`` and ``vector`` columns; other columns are ignored. Rows with a null id, vector or
        component are dropped, and duplicate ids keep the lexicographically smallest vector. Shorter vectors are
        zero-padded.

        Ties are broken by ascending id. A query with fewer than ``k`` candidates returns all of them, and
        ``exclude_self`` omits the candidate with the query's own id. The job fails if vector norms are large enough
        that a score could overflow 64 bits. The result is empty if either input is empty.
        """
        task_queries, candidates, width = self.replicate(queries, data, exclude_self)

        def search_shard(query_group: pa.Table, shard: pa.Table) -> pa.Table:
            ids = shard["id"].to_numpy()
            points = matrix(shard["vector"], width, np.int64)
            hits = [
                pa.schema(
                    {"query_id": pa.int64(), "id": pa.int64(), "score": pa.int64()}
                ).empty_table()
            ]
            for block in vectors.blocks(
                query_group.combine_chunks().to_batches() if len(ids) else []
            ):
                scores = _exact_products(
                    matrix(block["vector"], width, np.int64), points
                )
                hits.append(
                    vectors.top_k_hits(
                        block["id"].to_numpy(), ids, scores, self.k, exclude_self
                    )
                )
            return pa.concat_tables(hits)

        cogrouped = task_queries.groupBy("group", "shard").cogroup(
            candidates.groupBy("group", "shard")
        )
        return vectors.ranked(
            cogrouped.applyInArrow(
                search_shard, "query_id BIGINT, id BIGINT, score BIGINT"
            ),
            self.k,
        )

    def replicate(
        self, queries: DataFrame, data: DataFrame, exclude_self: bool
    ) -> tuple[DataFrame, DataFrame, int]:
        """Return the queries and candidate vectors for each (``group``, ``shard``) task, and the data's dimension."""
        if not all(
            isinstance(df.schema["vector"].dataType.elementType, IntegralType)
            for df in (queries, data)
        ):
            raise TypeError("Vectors must hold integers; see quantize.")
        data = materialize(vectors.finite_vectors(data))
        n_rows, width = data.selectExpr(
            "count(*)", "greatest(max(size(vector)), 1)"
        ).first()
        sample = matrix(vectors.sample_vectors(data, self.sample_rows)["vector"], width)
        pivots = vectors.fit_centroids(
            sample, min(self.max_pivots, math.isqrt(n_rows)), passes=3
        )
        data, queries = _assign_cells(data, pivots), _assign_cells(
            vectors.finite_vectors(queries), pivots
        )
        cell_stats = _CellStats.of(
            data,
            pivots,
            sample[: self.witness_rows],
            self.k + exclude_self,
            self.shard_rows,
        )
        group_col = Shards.of(
            queries, len(pivots), self.group_rows, min_shards=1
        ).column()
        queries = queries.select(group_col.alias("group"), "id", "vector")
        probes = materialize(
            apply_per_group(queries, "group", cell_stats.needs, _PROBES_SCHEMA)
        )
        candidates = data.withColumn("shard", cell_stats.shards.column()).join(
            probes, ["shard", "cell"]
        )
        task_queries = queries.join(probes.select("group", "shard").distinct(), "group")
        cols = "group", "shard", "id", "vector"
        return (
            task_queries.select(*cols),
            candidates.filter("distance >= least").select(*cols).toDF(*cols),
            width,
        )


@dataclass(frozen=True)
class _CellStats:
    """Per-cell pruning statistics: pivot, radius, maximum norm and smallest pivot distances (padded with infinity)."""

    pivots: np.ndarray
    radii: np.ndarray
    longest: np.ndarray
    nearest: np.ndarray
    witnesses: np.ndarray
    shards: Shards

    @classmethod
    def of(
        cls,
        data: DataFrame,
        pivots: np.ndarray,
        witnesses: np.ndarray,
        k: int,
        shard_rows: int,
    ) -> _CellStats:
        radii, max_norms, nearest_distances = *np.zeros((2, len(pivots))), np.full(
            (len(pivots), k), np.inf
        )
        cells, distances, norms = (
            data.groupBy("cell").max("distance", "length").toArrow().columns
        )
        radii[cells.to_numpy()], max_norms[cells.to_numpy()] = (
            distances.to_numpy(),
            norms.to_numpy(),
        )
        ranked = data.selectExpr(
            "cell",
            "row_number() OVER (PARTITION BY cell ORDER BY distance) AS place",
            "distance",
        )
        cells, ranks, distances = ranked.filter(col("place") <= k).toArrow().columns
        nearest_distances[cells.to_numpy(), ranks.to_numpy() - 1] = distances.to_numpy()
        return cls(
            pivots,
            radii,
            max_norms,
            nearest_distances,
            witnesses,
            Shards.of(data, len(pivots), shard_rows),
        )

    def needs(self, query_group: pa.Table) -> pa.Table:
        """Return the cells and shards a query group must probe, each with its minimum pivot distance (``least``)."""
        blocks = vectors.blocks(query_group.combine_chunks().to_batches())
        bounds = np.min(
            [
                self._least_distances(matrix(b["vector"], self.pivots.shape[1]))
                for b in blocks
            ],
            axis=0,
        )
        cells = np.flatnonzero(bounds <= self.radii)
        cell_indices, shards = self.shards.holding(cells)
        cells = cells[cell_indices].astype(np.int32)
        group_ids = pa.repeat(query_group["group"][0], len(cell_indices))
        return pa.table(
            {"group": group_ids, "shard": shards, "cell": cells, "least": bounds[cells]}
        )

    def _least_distances(self, queries: np.ndarray) -> np.ndarray:
        """Return a per-cell lower bound on the distance from the pivot to a hit for any of the queries.

        The bound combines the components parallel and orthogonal to the query.
        """
        directions = queries / np.maximum(
            np.linalg.norm(queries, axis=1, keepdims=True), 1
        )
        projections = directions @ self.pivots.T
        pivot_norms = np.linalg.norm(self.pivots, axis=1)
        tolerance = _TOLERANCE * np.max(pivot_norms + self.radii)
        score_bounds = self._floors(directions, projections) - tolerance
        orthogonal_gaps = _other_leg(pivot_norms, projections) - _other_leg(
            self.longest, np.maximum(score_bounds, 0)
        )
        distances = np.hypot(
            np.maximum(score_bounds - projections, 0), np.maximum(orthogonal_gaps, 0)
        )
        return (
            np.where(score_bounds > self.longest, np.inf, distances).min(axis=0)
            - tolerance
        )

    def _floors(self, directions: np.ndarray, projections: np.ndarray) -> np.ndarray:
        """Return a column vector of lower bounds on the k-th best score for each query direction."""
        k = self.nearest.shape[1]
        bounds = (projections[:, :, None] - self.nearest).reshape(
            len(directions), -1
        ), directions @ self.witnesses.T
        return np.max(
            [
                np.partition(scores, -k, axis=1)[:, [-k]]
                for scores in bounds
                if scores.shape[1] >= k
            ],
            axis=0,
        )


def _other_leg(hypotenuse: np.ndarray, leg: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(np.square(hypotenuse) - np.square(leg), 0))


def _assign_cells(df: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Add each row's Voronoi ``cell``, its ``distance`` to that cell's pivot, and its L2 norm (``length``)."""

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = matrix(batch["vector"], pivots.shape[1])
            cells = vectors.nearest_centroids(points, pivots)
            distances = np.linalg.norm(points - pivots[cells], axis=1)
            norms = np.linalg.norm(points, axis=1)
            with_cell = batch.append_column("cell", cells.astype(np.int32))
            yield with_cell.append_column("distance", distances).append_column(
                "length", norms
            )

    return materialize(
        df.mapInArrow(
            assign_batches,
            f"{df.schema.toDDL()}, cell INT, distance DOUBLE, length DOUBLE",
        )
    )


def _exact_products(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Compute exact pairwise inner products of integer rows, using much faster float math when it is lossless."""
    left = queries.astype(float)
    right = points.astype(float)
    upper_bound = (
        np.linalg.norm(left, axis=1).max()
        * np.linalg.norm(right, axis=1).max()
        * (1 + _TOLERANCE)
    )
    if upper_bound >= 2.0**63:
        raise OverflowError(
            "Inner products may exceed 64 bits; quantize with a smaller scale."
        )
    return (
        (left @ right.T).astype(np.int64)
        if upper_bound < 2.0**53
        else queries @ points.T
    )
