"""Approximate top-k inner product search over inverted lists (IVF), scanned one block of dimensions at a time.

After a random rotation, the fraction of any squared distance in the first d of D coordinates follows a
Beta(d/2, (D - d)/2) distribution. A candidate whose partial distance is improbably large is pruned before its
remaining blocks are read (Gao and Long, "High-Dimensional Approximate Nearest Neighbor Search", SIGMOD 2023).
Distances are between unit vectors: for a unit query, x scores ``|x| (1 - distance^2 / 2)``.
"""

from __future__ import annotations

import logging
import math
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import ceil, col, count, expr, lit

from threadmill.llm import vectors
from threadmill.llm.joins import materialize_for_join
from threadmill.llm.model_files import load_arrays, save_arrays
from threadmill.llm.texts import make_list_array, run_offsets
from threadmill.llm.vectors import Shards, matrix
from threadmill.session import materialize

log = logging.getLogger(__name__)

_HITS_SCHEMA = "query_id BIGINT, id BIGINT, score DOUBLE"
# Upper bound on the rounding error of a single-precision squared distance between unit vectors.
_ROUNDING_TOLERANCE = 1e-4
# While more than this fraction of pairs is active, a full matrix product is cheaper than gathering those pairs.
_DENSE_FRACTION = 1 / 16


@dataclass(frozen=True)
class IndexLayout:
    """The rotation matrix, the inverted lists' rotated unit centroids, and the end dimension of each column block."""

    rotation: np.ndarray
    centres: np.ndarray
    block_ends: list[int]

    @property
    def block_names(self) -> list[str]:
        return [f"block_{i}" for i in range(len(self.block_ends))]

    def points(self, batch: pa.Table | pa.RecordBatch) -> np.ndarray:
        return matrix(batch["vector"], len(self.rotation))

    def directions(self, points: np.ndarray) -> np.ndarray:
        return (_normalize(points) @ self.rotation).astype(np.float32)

    def in_blocks(self, directions: np.ndarray) -> list[np.ndarray]:
        return np.hsplit(directions, self.block_ends[:-1])

    def stored_blocks(self, table: pa.Table) -> list[np.ndarray]:
        widths = np.diff(self.block_ends, prepend=0)
        return [
            matrix(table[name], width, np.float32)
            for name, width in zip(self.block_names, widths)
        ]

    def probe_order(self, queries: pa.Table | pa.RecordBatch) -> np.ndarray:
        """Return all inverted list indices for each query, sorted from nearest to farthest."""
        return np.argsort(
            -self.directions(self.points(queries)) @ self.centres.T,
            axis=1,
            kind="stable",
        )

    def lay_out(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            directions = self.directions(self.points(batch))
            cells = vectors.nearest_centroids(directions, self.centres).astype(np.int32)
            blocks = map(vectors.matrix_to_list_array, self.in_blocks(directions))
            yield pa.record_batch(
                [*batch.columns, cells, *blocks],
                ["id", "vector", "cell", *self.block_names],
            )


@dataclass(frozen=True)
class AdaptiveIndex:
    """An index storing each valid vector with its inverted list (``cell``), ``shard`` and rotated unit vector blocks.

    Inputs need ``id`` and ``vector`` columns; others are ignored. Rows are dropped if the id is null or the vector
    is null, zero or has a null or non-finite component. Rows are deduplicated by id, keeping the vector that sorts
    first. Shorter vectors are zero-padded. An empty input produces an index that returns no hits.
    """

    rows: DataFrame
    layout: IndexLayout
    shards: Shards

    @classmethod
    def build(
        cls,
        df: DataFrame,
        sample_rows: int = 32_768,
        n_iter: int = 8,
        block_dims: int = 16,
        shard_rows: int = 8_192,
    ) -> AdaptiveIndex:
        """Build an index over ``df`` with roughly sqrt(row count) inverted lists.

        Centroids are fitted in ``n_iter`` iterations on at most ``sample_rows`` rows, at least eight per centroid.
        """
        df = materialize(_filter_valid_vectors(df))
        n_rows, n_dims = df.selectExpr(
            "count(*)", "greatest(max(size(vector)), 1)"
        ).first()
        rotation = np.linalg.qr(
            np.random.default_rng(0).standard_normal((n_dims, n_dims))
        ).Q
        sample = (
            _normalize(
                matrix(vectors.sample_vectors(df, sample_rows)["vector"], n_dims)
            )
            @ rotation
        ).astype(np.float32)
        centroids = vectors.fit_centroids(
            sample, max(1, min(math.isqrt(n_rows), len(sample) // 8)), n_iter
        )
        layout = IndexLayout(
            rotation,
            _normalize(centroids),
            [*range(block_dims, n_dims, block_dims), n_dims],
        )
        blocks_ddl = ", ".join(f"{name} ARRAY<FLOAT>" for name in layout.block_names)
        index_df = materialize(
            df.mapInArrow(
                layout.lay_out, f"{df.schema.toDDL()}, cell INT, {blocks_ddl}"
            )
        )
        shards = Shards.of(index_df, len(centroids), shard_rows)
        return cls(index_df.withColumn("shard", shards.column()), layout, shards)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> AdaptiveIndex:
        """Load the most recently saved index from ``path``."""
        arrays = load_arrays(spark, f"{path}/layout")
        layout = IndexLayout(
            arrays["rotation"], arrays["centres"], arrays["block_ends"].tolist()
        )
        shards = Shards(arrays["sizes"], arrays["firsts"], arrays["parts"])
        return cls(spark.read.parquet(f"{path}/{arrays['rows']}"), layout, shards)

    def save(self, path: str) -> None:
        """Save the index. The layout is written last, so an interrupted save leaves the previous version intact."""
        folder = f"rows-{uuid.uuid4().hex}"
        self.rows.write.parquet(f"{path}/{folder}")
        save_arrays(
            self.rows.sparkSession,
            f"{path}/layout",
            rows=folder,
            **vars(self.layout),
            **vars(self.shards),
        )

    def search(
        self,
        queries_df: DataFrame,
        k: int,
        n_probes: int,
        exclude_self: bool = False,
        significance: float = 0.002,
        task_queries: int = 2_048,
    ) -> DataFrame:
        """Return each query's top ``k`` hits from its ``n_probes`` nearest inverted lists.

        The output has ``query_id``, ``rank``, ``id`` and ``score`` columns. Scores are exact, computed from the
        original vectors in double precision, and ties go to the smaller id. More lists are probed if the nearest
        have too few rows, so a query gets ``k`` hits, or all rows if there are fewer. ``exclude_self`` excludes the
        query's own id. ``significance`` is the probability that a single test prunes a true hit.

        Each query first scans the shard of its nearest list. Those hits set the score threshold for all other shards.
        """
        scanner = _Scanner(
            self.layout,
            self.shards,
            k,
            exclude_self,
            _distance_fraction_bounds(self.layout, significance),
        )
        queries_df = _filter_valid_vectors(queries_df)
        schema = f"{queries_df.schema.toDDL()}, shard BIGINT, cells ARRAY<BIGINT>, is_home BOOLEAN"
        probes_df = materialize(
            queries_df.mapInArrow(partial(scanner.route, n_probes), schema)
        )
        primary_probes_df = probes_df.filter("is_home").withColumn(
            "bar", lit(-math.inf)
        )
        primary_hits_df = materialize(
            self._scan(primary_probes_df, scanner, task_queries)
        )
        thresholds_df = (
            vectors.ranked(primary_hits_df, k)
            .filter(col("rank") == k)
            .selectExpr("query_id AS id", "score AS bar")
        )
        secondary_probes_df = (
            probes_df.filter("NOT is_home")
            .join(thresholds_df, "id", "left")
            .fillna({"bar": -math.inf})
        )
        return vectors.ranked(
            primary_hits_df.unionByName(
                self._scan(secondary_probes_df, scanner, task_queries)
            ),
            k,
        )

    def exact_sample(
        self, queries_df: DataFrame, k: int, n_queries: int, exclude_self: bool = False
    ) -> GroundTruthSample:
        """Compute exact top ``k`` hits by brute force for a hash-based sample of at most ``n_queries`` queries."""
        sample = vectors.sample_vectors(_filter_valid_vectors(queries_df), n_queries)
        layout = self.layout
        ids = sample["id"].to_numpy()
        points = layout.points(sample)

        def brute_force(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                hits = vectors.top_k_hits(
                    ids,
                    batch["id"].to_numpy(),
                    points @ layout.points(batch).T,
                    k,
                    exclude_self,
                )
                yield from hits.to_batches()

        hits_df = vectors.ranked(
            self.rows.select("id", "vector").mapInArrow(brute_force, _HITS_SCHEMA), k
        )
        hits_df = materialize(
            self.rows.select("id", "cell").join(materialize_for_join(hits_df), "id")
        )
        return GroundTruthSample(
            hits_df,
            dict(zip(ids.tolist(), np.argsort(layout.probe_order(sample), axis=1))),
        )

    def _scan(
        self, probes_df: DataFrame, scanner: _Scanner, task_queries: int
    ) -> DataFrame:
        """Scan each probed shard, salting its queries across tasks and replicating the shard to each task."""
        task_counts_df = materialize_for_join(
            probes_df.groupBy("shard").agg(
                ceil(count("*") / task_queries).alias("n_tasks")
            )
        )
        probes_df = probes_df.join(task_counts_df, "shard").withColumn(
            "task", expr("pmod(xxhash64(id), n_tasks)")
        )
        replicated_df = self.rows.join(task_counts_df, "shard").withColumn(
            "task", expr("explode(sequence(0L, n_tasks - 1))")
        )
        cogrouped = probes_df.groupBy("shard", "task").cogroup(
            replicated_df.groupBy("shard", "task")
        )
        return cogrouped.applyInArrow(
            lambda probes, shard: scanner.scan(probes, shard), _HITS_SCHEMA
        )


@dataclass(frozen=True)
class GroundTruthSample:
    """Exact ``hits`` for sampled queries. ``places`` maps each query to the rank of every list in its probe order."""

    hits: DataFrame
    places: dict[int, np.ndarray]

    def probes_for(self, recall: float) -> int:
        """Return the minimum number of probes needed to reach the target ``recall``."""
        required_probes = [
            self.places[query_id][cell] + 1
            for query_id, cell in self.hits.select("query_id", "cell").collect()
        ]
        n_probes = int(np.quantile(required_probes or [1], recall, method="higher"))
        log.info("A recall of %s takes %d probes.", recall, n_probes)
        return n_probes

    def recall(self, results_df: DataFrame) -> float:
        """Return the fraction of true hits present in ``results_df``, or 1 if there are no true hits."""
        n_true = self.hits.count()
        return (
            results_df.join(
                materialize_for_join(self.hits), ["query_id", "id"], "left_semi"
            ).count()
            / n_true
            if n_true
            else 1.0
        )


@dataclass(frozen=True)
class _Scanner:
    """Executor-side search logic. ``shares`` bounds the fraction of a squared distance expected after each block."""

    layout: IndexLayout
    shards: Shards
    k: int
    exclude_self: bool
    shares: list[float]

    def route(
        self, n_probes: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Route queries to the shards containing their probed lists, emitting one row per query and shard."""
        for block in vectors.blocks(batches):
            order = self.layout.probe_order(block)
            sizes = self.shards.sizes[order]
            is_probed = (np.arange(order.shape[1]) < n_probes) | (
                np.cumsum(sizes, axis=1) - sizes <= self.k
            )
            probe_indices, shards = self.shards.holding(order[is_probed])
            query_rows = np.nonzero(is_probed)[0][probe_indices]
            cells = order[is_probed][probe_indices]
            is_primary = shards == shards[np.searchsorted(query_rows, query_rows)]
            sort_indices = np.lexsort((shards, query_rows))
            offsets = run_offsets(query_rows[sort_indices], shards[sort_indices])
            group_starts = sort_indices[offsets[:-1]]
            routed_queries = block.take(query_rows[group_starts])
            routing_columns = {
                "shard": shards[group_starts],
                "cells": make_list_array(cells[sort_indices], offsets),
                "is_home": is_primary[group_starts],
            }
            yield pa.record_batch(
                {
                    "id": routed_queries["id"],
                    "vector": routed_queries["vector"],
                    **routing_columns,
                }
            )

    def scan(self, probes: pa.Table, shard: pa.Table) -> pa.Table:
        """Scan each list in a shard for the queries that probe it, tightening their thresholds after each list."""
        probes = probes.combine_chunks()
        shard = shard.sort_by([("cell", "ascending"), ("id", "ascending")])
        queries = self.layout.points(probes)
        points = self.layout.points(shard)
        query_ids = probes["id"].to_numpy()
        ids = shard["id"].to_numpy()
        cells = shard["cell"].to_numpy()
        query_norms = _norms(queries)
        norms = _norms(points)
        query_blocks = self.layout.in_blocks(self.layout.directions(queries))
        blocks = self.layout.stored_blocks(shard)
        probe_rows = pc.list_parent_indices(probes["cells"]).to_numpy()
        probed_cells = pc.list_flatten(probes["cells"]).to_numpy()
        top_k = _TopKHits(probes["bar"].to_numpy(), self.k)
        offsets = run_offsets(cells, np.arange(len(cells)) // vectors.BLOCK_ROWS)
        for chunk in map(slice, offsets[:-1], offsets[1:]):
            query_rows = probe_rows[probed_cells == cells[chunk.start]]
            max_dist_sq = (
                2
                - 2
                * top_k.bars(query_rows)[:, None]
                / query_norms[query_rows]
                / norms[chunk].T
            )
            rows, columns = self._survivors(
                [block[query_rows] for block in query_blocks],
                [block[chunk] for block in blocks],
                max_dist_sq,
            )
            rows = query_rows[rows]
            columns = columns + chunk.start
            if self.exclude_self:
                rows, columns = np.compress(
                    query_ids[rows] != ids[columns], [rows, columns], axis=1
                )
            top_k.offer(
                rows, ids[columns], _paired_products(queries, points, rows, columns)
            )
        rows, ranks = np.nonzero(top_k.scores > -np.inf)
        return pa.table(
            {
                "query_id": query_ids[rows],
                "id": top_k.ids[rows, ranks],
                "score": top_k.scores[rows, ranks],
            }
        )

    def _survivors(
        self,
        query_blocks: list[np.ndarray],
        point_blocks: list[np.ndarray],
        max_dist_sq: np.ndarray,
    ) -> np.ndarray:
        """Return the query and point indices of pairs that pass every partial distance test against ``max_dist_sq``."""
        max_dist_sq = np.clip(max_dist_sq + _ROUNDING_TOLERANCE, -1, 1e9).astype(
            np.float32
        )
        is_active = np.ones(max_dist_sq.shape, bool)
        dist_sq = np.zeros_like(max_dist_sq)
        for left, right, fraction in zip(query_blocks, point_blocks, self.shares):
            if np.count_nonzero(is_active) > _DENSE_FRACTION * is_active.size:
                dist_sq += (
                    np.square(left).sum(axis=1)[:, None]
                    + np.square(right).sum(axis=1)
                    - 2 * left @ right.T
                )
                is_active &= dist_sq <= fraction * max_dist_sq
            else:
                rows, columns = pairs = np.nonzero(is_active)
                dist_sq[pairs] += np.square(left[rows] - right[columns]).sum(axis=1)
                is_active[pairs] = dist_sq[pairs] <= fraction * max_dist_sq[pairs]
        return np.array(np.nonzero(is_active))


class _TopKHits:
    """The running top ``k`` hits for each query, sorted by descending score."""

    def __init__(self, thresholds: np.ndarray, k: int):
        self._given = thresholds
        self.scores = np.full((len(thresholds), k), -np.inf)
        self.ids = np.zeros((len(thresholds), k), np.int64)

    def bars(self, query_rows: np.ndarray) -> np.ndarray:
        """Return each query's score threshold for new hits."""
        return np.maximum(self._given[query_rows], self.scores[query_rows, -1])

    def offer(
        self, query_rows: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        unique_rows = np.unique(query_rows)
        k = self.scores.shape[1]
        ids = np.append(self.ids[unique_rows], ids)
        scores = np.append(self.scores[unique_rows], scores)
        top_indices = vectors.top_k_indices(
            np.append(np.repeat(unique_rows, k), query_rows), ids, scores, k
        )
        self.ids[unique_rows], self.scores[unique_rows] = ids[top_indices].reshape(
            -1, k
        ), scores[top_indices].reshape(-1, k)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    return vectors.finite_vectors(
        df.select("id", "vector").filter("exists(vector, x -> x != 0)")
    )


def _norms(points: np.ndarray) -> np.ndarray:
    """Return row-wise L2 norms as a column vector, replacing 0 with 1."""
    norms = np.linalg.norm(points, axis=1, keepdims=True)
    return np.where(norms > 0, norms, 1)


def _normalize(points: np.ndarray) -> np.ndarray:
    return points / _norms(points)


def _distance_fraction_bounds(layout: IndexLayout, significance: float) -> list[float]:
    """Estimate, per block, the cumulative fraction of squared distance exceeded with probability ``significance``."""
    rng = np.random.default_rng(0)
    n_dims = len(layout.rotation)
    samples = (
        rng.beta(end / 2, (n_dims - end) / 2, 100_000) for end in layout.block_ends[:-1]
    )
    return [
        *(
            float(np.quantile(fractions, 1 - significance)) if significance else 1.0
            for fractions in samples
        ),
        1.0,
    ]


def _paired_products(
    left: np.ndarray, right: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Compute each pair's inner product, summing in dimension order so identical vectors get identical scores."""
    products = np.zeros(len(rows))
    for left_values, right_values in zip(left.T, right.T):
        products += left_values[rows] * right_values[columns]
    return products
