"""Approximate nearest neighbour (ANN) top-k joins, for when both sides are too large to score every pair.

An index assigns corpus rows to cells and routes each query to a few of them; ``effort`` controls how much of
the corpus a query searches. Scores are always exact cosine similarities. Only candidate selection is approximate.
"""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from threadmill.functions.vectors import VECTOR, norm_sq
from threadmill.operators.cells import (
    CENTROIDS_SCHEMA,
    MAX_CENTROID_COMPONENTS,
    KMeansCells,
    fit_cells,
)
from threadmill.operators.nearest import nearest, nearest_in_cells
from threadmill.operators.ordered import OrderedGroups, running_sum
from threadmill.session import materialize, materialize_and_count, spread
from threadmill.sources.saved import AppendOnlyTable

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RecallTarget:
    """Selects the minimum effort that achieves a recall of ``share`` on ``sample_queries`` sampled queries."""

    share: float = 0.9
    sample_queries: int = 300

    def __post_init__(self) -> None:
        if not 0 < self.share <= 1:
            raise ValueError("The recall must be above 0 and at most 1.")


SearchEffort = int | RecallTarget
DEFAULT_EFFORT = RecallTarget()


class AnnIndex(Protocol):
    """An approximate nearest neighbour index over ``corpus`` (``id``, ``vector``), persisted under ``path``."""

    corpus: DataFrame
    path: str

    def members(self, effort: int) -> DataFrame:
        """Return each corpus row once per ``cell`` it is assigned to."""

    def visits(self, queries: DataFrame, effort: int) -> DataFrame:
        """Return each query once per ``cell`` it probes."""

    def effort_to_find(self, pairs: DataFrame) -> DataFrame:
        """Return the minimum ``effort`` that makes each ``id`` a candidate for its query (``query_id``, ``vector``)."""


def approximate_nearest(
    queries: DataFrame,
    index: AnnIndex,
    k: int,
    effort: SearchEffort = DEFAULT_EFFORT,
    *,
    skip_self: bool = False,
) -> DataFrame:
    """Return the top ``k`` candidates for each query, with ``score`` and ``hit_rank``.

    Queries with fewer than ``k`` positive-score candidates fall back to exact search; a warning logs their count.
    """
    queries, n_queries = materialize_and_count(queries)
    if isinstance(effort, RecallTarget):
        effort = calibrate_effort(queries, index, k, effort, skip_self)
    hits = nearest_in_cells(
        index.visits(queries, effort), index.members(effort), k, skip_self=skip_self
    )
    has_k_hits = f"hit_rank = {k} AND score > 0"
    hits, n_complete = materialize_and_count(hits.distinct(), has_k_hits)
    if n_complete == n_queries:
        return hits
    log.warning(
        "%d of %d queries met too few similar rows, and are searched exactly.",
        n_queries - n_complete,
        n_queries,
    )
    fallback_queries = materialize(
        queries.join(hits.filter(has_k_hits), "query_id", "left_anti")
    )
    exact_hits = nearest(fallback_queries, index.corpus, k, skip_self=skip_self)
    return hits.join(fallback_queries, "query_id", "left_anti").unionByName(exact_hits)


def calibrate_effort(
    queries: DataFrame,
    index: AnnIndex,
    k: int,
    recall: RecallTarget,
    skip_self: bool = False,
) -> int:
    """Estimate the effort needed to reach ``recall``, using an exact search on a sample of the queries.

    The result is cached with the index for later batches, unless there were too few queries for a full sample.
    """
    spark = queries.sparkSession
    cache = AppendOnlyTable(
        spark,
        f"{index.path}/effort/{k}-{recall.share}-{recall.sample_queries}",
        "effort INT",
    )
    if cache.exists():
        return cache.read().first().effort
    sample = queries.orderBy(expr("xxhash64(query_id)")).limit(recall.sample_queries)
    ground_truth = nearest(
        sample.selectExpr("*", "vector AS asked"), index.corpus, k, skip_self=skip_self
    )
    efforts = index.effort_to_find(
        ground_truth.filter("score > 0").selectExpr("query_id", "asked AS vector", "id")
    )
    effort = int(
        efforts.selectExpr(
            f"percentile_disc({recall.share}) WITHIN GROUP (ORDER BY effort)"
        ).first()[0]
        or 1
    )
    if queries.count() >= recall.sample_queries:
        cache.replace(spark.sql(f"SELECT {effort} AS effort"))
    return effort


def _signed_position(position: str, weight: str) -> str:
    return f"2 * {position} + int({weight} > 0)"


class SparseInvertedIndex:
    """An inverted index for sparse vectors, persisted under ``path`` for later batches.

    Each (position, sign) pair has a posting list, sorted by descending absolute normalized weight. A query
    searches the posting lists of its own components, truncated to ``effort`` entries. This prunes the long
    lists of common terms, which are the most expensive and least informative.

    The truncated lists are cached with their vectors on the first search, so later batches don't scan the corpus
    to populate them. They hold at most ``2 * width * effort`` rows, regardless of corpus size.
    """

    def __init__(self, corpus: DataFrame, path: str):
        self.corpus = corpus.selectExpr("id", "vector")
        self.path = path
        self._postings = AppendOnlyTable(
            corpus.sparkSession, path, "cell INT, depth BIGINT, id BIGINT"
        )

    def exists(self) -> bool:
        return self._postings.exists()

    def build(self) -> SparseInvertedIndex:
        """Build and overwrite the posting lists. Call this again whenever the corpus changes."""
        postings = self.corpus.selectExpr(
            "id", "vector", f"sqrt({norm_sq('vector')}) AS length"
        ).selectExpr(
            "id",
            "length",
            "inline(arrays_zip(vector.positions, vector.weights)) AS (position, weight)",
        )
        postings = postings.selectExpr(
            f"{_signed_position('position', 'weight')} AS cell",
            "length / abs(weight) AS dilution",
            "id",
        )
        posting_lists = OrderedGroups(["cell"], ["dilution", "id"], like=postings)
        self._postings.replace(posting_lists.scan(postings, depth=running_sum("1")))
        return self

    def members(self, effort: int) -> DataFrame:
        path = f"{self.path}/heads/{self._postings.version()}-{effort}"
        top_postings = AppendOnlyTable(
            self.corpus.sparkSession, path, f"id BIGINT, cell INT, vector {VECTOR}"
        )
        if top_postings.exists():
            return top_postings.read()
        return top_postings.replace(
            self._postings.read().filter(f"depth <= {effort}").join(self.corpus, "id")
        )

    def visits(self, queries: DataFrame, effort: int = 0) -> DataFrame:
        cells = f"zip_with(vector.positions, vector.weights, (p, x) -> {_signed_position('p', 'x')})"
        return queries.selectExpr("*", f"explode({cells}) AS cell")

    def effort_to_find(self, pairs: DataFrame) -> DataFrame:
        matches = self.visits(pairs).join(self._postings.read(), ["cell", "id"])
        return matches.groupBy("query_id", "id").agg(expr("min(depth) AS effort"))


class IvfIndex:
    """An inverted file (IVF) index for dense vectors (Jegou et al., TPAMI 2011).

    Each row is assigned to the cell of its nearest centroid, and ``effort`` is the number of cells a query probes.
    Centroids are loaded from ``path`` if present. Otherwise they are fitted on all rows, until the fraction that
    would change cells is at most ``tolerance``, and saved there.
    """

    def __init__(
        self,
        corpus: DataFrame,
        width: int,
        path: str,
        n_cells: int | None = None,
        tolerance: float = 0.25,
    ):
        self.corpus = spread(corpus.selectExpr("id", "vector"))
        self.path = f"{path}/{n_cells or 'default'}-cells"
        centroids_table = AppendOnlyTable(
            corpus.sparkSession, f"{self.path}/centres", CENTROIDS_SCHEMA
        )
        if centroids_table.exists():
            self._cells = KMeansCells.of(centroids_table.read())
        else:
            n_cells = n_cells or default_cell_count(corpus.count(), width)
            self._cells = fit_cells(self.corpus, width, n_cells, tolerance)
            if len(self._cells.centres):
                centroids_table.replace(self._cells.as_table(corpus.sparkSession))

    def members(self, effort: int = 0) -> DataFrame:
        return self._cells.assign(self.corpus).drop("distance_sq")

    def visits(self, queries: DataFrame, effort: int) -> DataFrame:
        return self._cells.with_nearest_cells(queries, effort).selectExpr(
            "* EXCEPT (cells)", "explode_outer(cells) AS cell"
        )

    def effort_to_find(self, pairs: DataFrame) -> DataFrame:
        probes = self._cells.with_nearest_cells(pairs, len(self._cells.centres)).drop(
            "vector"
        )
        return self._cells.assign(probes.join(self.corpus, "id")).selectExpr(
            "array_position(cells, cell) AS effort"
        )


def default_cell_count(
    n_rows: int, width: int, min_cell_rows: int = 2_048, base_cells: int = 32
) -> int:
    """Return the square root of the row count, capped at the number of centroids that can be broadcast.

    Probing a cell costs about as much as scoring ``min_cell_rows`` pairs, so the count only exceeds ``base_cells``
    if cells still average at least that many rows.
    """
    return min(
        math.isqrt(n_rows),
        max(n_rows // min_cell_rows, base_cells),
        MAX_CENTROID_COMPONENTS // width,
    )
