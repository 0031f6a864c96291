"""Exact top-k similarity joins.

Queries have the columns ``query_id`` and ``vector``, and the corpus has ``id`` and ``vector``. The
queries' other columns are carried into the hits. Hits are ranked by score rounded to nine decimals, then
by lower id.

Pairs never become rows. A task scores a block of each side at a time and emits only each query's best ``k``,
and a window over those few rows picks the overall best.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.types import DoubleType, StructField, StructType

from threadmill.functions.batches import SLICE_BYTES, in_blocks, in_runs, in_slices
from threadmill.functions.similarity import TIE_DECIMALS, Hidden, best_matches, best_of
from threadmill.functions.vectors import VectorBlock
from threadmill.operators.lookup import lookup
from threadmill.session import (
    BROADCAST_BYTES,
    BROADCAST_ROWS,
    TILE_ROWS,
    is_small,
    materialize,
    rare_rows,
    shuffle_partitions,
    summarize,
)

_SEARCH_COLUMNS = {"vector", "cell", "moment", "valid_from", "valid_to"}
# A query column, a comparison and a corpus column that keep a pair apart, wherever the columns are present.
_HIDDEN_IF = [
    ("tile_number", np.not_equal, "tile_number"),
    ("moment", np.less, "valid_from"),
    ("moment", np.greater_equal, "valid_to"),
]
# Small tiles are matched together up to this many rows, and a cell of more pairs than this gets several tasks.
_PACK_ROWS = 512
_TASK_PAIRS = 1 << 25
_COMPONENT_BYTES, _HIT_BYTES = 12, 64

# Per candidate: the row of its query, its corpus columns and its score.
_Candidates = tuple[np.ndarray, pa.RecordBatch, np.ndarray]


def nearest(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    *,
    fetch: Sequence[str] = (),
    cosine: bool = True,
    skip_self: bool = False,
) -> DataFrame:
    """Each query's ``k`` best rows of the whole corpus, with ``score`` and ``hit_rank``.

    Queries are computed once. If they prove few and narrow they are broadcast, and the corpus is scanned where it
    lies. A larger batch meets the corpus in tiles. The corpus columns in ``fetch`` are looked up for the final hits.
    Without ``cosine`` the score is the inner product. With ``skip_self`` a query never finds the row whose
    ``id`` is its ``query_id``.
    """
    vectors = corpus.selectExpr("id", "vector")
    matcher = _Matcher.of(queries, vectors, k + skip_self, cosine)
    queries, most_bytes = materialize(queries), BROADCAST_BYTES.of(queries.sparkSession)
    n_queries, n_bytes = summarize(
        queries, "count(*)", f"{_COMPONENT_BYTES} * sum(size(vector.weights))"
    )
    fetched = corpus.selectExpr(*dict.fromkeys(["id", *fetch]))
    if (
        n_queries <= BROADCAST_ROWS.of(queries.sparkSession)
        and (n_bytes or 0) <= most_bytes
    ):
        batch = queries.toArrow()
        hits = _ranked(_match_broadcast(batch, vectors, matcher), k, skip_self)
        if (
            fetch
            and k
            * (n_queries * _HIT_BYTES + batch.select(matcher.query_columns).nbytes)
            <= most_bytes
        ):
            return broadcast(hits).join(fetched, "id")
    else:
        tiles = _in_tiles(_both_sides(queries, vectors).selectExpr("*", "0 AS cell"))
        hits = _ranked(_match_tiles(tiles, matcher), k, skip_self)
    return lookup(materialize(hits), fetched, "id", "inner") if fetch else hits


def nearest_in_cells(
    queries: DataFrame, corpus: DataFrame, k: int, *, skip_self: bool = False
) -> DataFrame:
    """Each query's ``k`` best rows by cosine among those with the same non-null ``cell``.

    A query may visit several cells, as one row per cell. If queries have a ``moment``, they see only corpus
    rows with ``valid_from <= moment < valid_to``. The other columns of both sides are carried into the
    hits. A cell too large for one task is cut into tiles.
    """
    matcher = _Matcher.of(queries, corpus, k + skip_self, cosine=True)
    both = _both_sides(queries, corpus)
    tiles = _in_whole_cells(both) if is_small(both) else _in_tiles(both)
    return _ranked(_match_tiles(tiles, matcher), k, skip_self)


def _ranked(hits: DataFrame, k: int, skip_self: bool = False) -> DataFrame:
    """Keep each query's ``k`` best candidates and number them. A candidate found twice has one rank."""
    if k < 1:
        raise ValueError("The number of results must be at least 1.")
    if skip_self:
        hits = hits.filter("id <> query_id")
    order = f"PARTITION BY query_id ORDER BY rint(score * 1e{TIE_DECIMALS}) DESC, id"
    return hits.selectExpr("*", f"dense_rank() OVER ({order}) AS hit_rank").filter(
        f"hit_rank <= {k}"
    )


@dataclass(frozen=True)
class _Matcher:
    """Matches Arrow blocks inside a task."""

    query_columns: list[str]
    corpus_columns: list[str]
    schema: StructType
    k: int
    cosine: bool

    @classmethod
    def of(
        cls, queries: DataFrame, corpus: DataFrame, k: int, cosine: bool
    ) -> _Matcher:
        asked, found = (
            [
                StructField(field.name, field.dataType)
                for field in side.schema
                if field.name not in _SEARCH_COLUMNS
            ]
            for side in (queries, corpus)
        )
        schema = StructType(
            [*asked, *found, StructField("score", DoubleType())]
        ).toNullable()
        return cls([f.name for f in asked], [f.name for f in found], schema, k, cosine)

    def match(
        self, queries: pa.RecordBatch, corpus: Iterable[pa.RecordBatch]
    ) -> pa.RecordBatch:
        """Each query's best hits in one or more blocks of the corpus, of which only one is held at a time.

        The corpus is sorted by id, within each ``tile_number`` if the blocks have one.
        """
        vectors = VectorBlock.of(queries["vector"])

        def candidates(block: pa.RecordBatch) -> _Candidates:
            offered = VectorBlock.of(block["vector"])
            hidden = _hidden_pairs(queries, block)
            query_rows, corpus_rows, scores = best_matches(
                vectors, offered, self.k, self.cosine, hidden
            )
            return (
                query_rows,
                block.select(self.corpus_columns).take(corpus_rows),
                scores,
            )

        query_rows, found, scores = reduce(self._best_of_both, map(candidates, corpus))
        asked = queries.select(self.query_columns).take(query_rows)
        return pa.record_batch(
            [*asked.columns, *found.columns, pa.array(scores)], names=self.schema.names
        )

    def _best_of_both(self, earlier: _Candidates, later: _Candidates) -> _Candidates:
        query_rows, found, scores = zip(earlier, later)
        found = pa.concat_batches(found)
        places = np.arange(len(found))
        query_rows, places, scores = best_of(
            np.concatenate(query_rows), places, np.concatenate(scores), self.k
        )
        return query_rows, found.take(places), scores


def _hidden_pairs(queries: pa.RecordBatch, corpus: pa.RecordBatch) -> Hidden | None:
    rules = [
        (queries[asked].to_numpy(), apart, corpus[found].to_numpy())
        for asked, apart, found in _HIDDEN_IF
        if asked in queries.schema.names
    ]

    def hidden(strip: slice, slab: slice) -> np.ndarray:
        return reduce(
            np.logical_or,
            (apart(asked[strip, None], found[slab]) for asked, apart, found in rules),
        )

    return hidden if rules else None


def _match_broadcast(
    queries: pa.Table, corpus: DataFrame, matcher: _Matcher
) -> DataFrame:
    """Scan the corpus where it lies. A task keeps each query's best so far, and emits them once, at its end."""
    shared = corpus.sparkSession.sparkContext.broadcast(queries.combine_chunks())
    # The queries are prepared again for every slice of the corpus, so a slice should outweigh them.
    slice_bytes = max(SLICE_BYTES, 2 * queries.nbytes)

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = VectorBlock.of(shared.value["vector"].combine_chunks())
        best = None
        for block in in_slices(batches, slice_bytes):
            block = block.sort_by("id")
            query_rows, rows, scores = best_matches(
                asked, VectorBlock.of(block["vector"]), matcher.k, matcher.cosine
            )
            found = query_rows, block["id"].to_numpy(zero_copy_only=False)[rows], scores
            best = (
                best_of(*map(np.concatenate, zip(best, found)), matcher.k)
                if best
                else found
            )
        if best:
            query_rows, ids, scores = best
            hits = shared.value.select(matcher.query_columns).take(query_rows)
            columns = [*hits.columns, pa.array(ids, block["id"].type), pa.array(scores)]
            yield from pa.table(columns, names=matcher.schema.names).to_batches()

    return (corpus if queries.num_rows else corpus.limit(0)).mapInArrow(
        match_partition, matcher.schema
    )


def _match_tiles(tiles: DataFrame, matcher: _Matcher) -> DataFrame:
    """Match each tile's queries with its corpus rows. A task takes many tiles in turn."""
    block_rows = TILE_ROWS.of(tiles.sparkSession)

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for large_tile, rows in in_runs(batches, "large_tile"):
            yield from (
                _match_large_tile(rows, matcher, block_rows)
                if large_tile
                else _match_whole_cells(rows, matcher)
            )

    return tiles.sortWithinPartitions("tile", "is_query", "id").mapInArrow(
        match_partition, matcher.schema
    )


def _match_whole_cells(
    batches: Iterator[pa.RecordBatch], matcher: _Matcher
) -> Iterator[pa.RecordBatch]:
    for block in _packed_tiles(batches):
        is_query = block["is_query"]
        if 0 < is_query.true_count < len(block):
            yield matcher.match(
                block.filter(is_query), [block.filter(pc.invert(is_query))]
            )


def _match_large_tile(
    batches: Iterator[pa.RecordBatch], matcher: _Matcher, block_rows: int
) -> Iterator[pa.RecordBatch]:
    """Match a tile of any size. Its corpus rows come first, and wait in a temporary file for each block of queries."""
    with tempfile.TemporaryFile() as corpus:
        sizes = []
        for is_query, side in in_runs(batches, "is_query"):
            for block in in_blocks(side, block_rows):
                if not is_query:
                    sizes.append(corpus.write(block.serialize()))
                elif sizes:
                    corpus.seek(0)
                    yield matcher.match(
                        block,
                        (
                            pa.ipc.read_record_batch(corpus.read(n), block.schema)
                            for n in sizes
                        ),
                    )


def _both_sides(queries: DataFrame, corpus: DataFrame) -> DataFrame:
    asked = queries.selectExpr("*", "true AS is_query")
    offered = corpus.selectExpr("*", "false AS is_query")
    return asked.unionByName(offered, allowMissingColumns=True)


def _in_whole_cells(both: DataFrame) -> DataFrame:
    return both.selectExpr(
        "* EXCEPT (cell)", "string(cell) AS tile", "'' AS large_tile"
    ).repartition("tile")


def _in_tiles(both: DataFrame) -> DataFrame:
    """Partition by ``tile``: a whole cell, or a pair of hashed blocks of a cell that is too much for one task.

    The latter are also named in ``large_tile``. A cell has no more tiles than there are tasks, so that the number
    of copies of a row doesn't keep growing with the data.
    """
    tile_rows = TILE_ROWS.of(both.sparkSession)
    n_tasks = shuffle_partitions(both.sparkSession)
    # Square tiles need the fewest copies.
    for_squares = f"floor(sqrt({n_tasks} * n_queries / greatest(n_corpus, 1)))"
    query_blocks = f"least(ceil(n_queries / {tile_rows}), {for_squares}, {n_tasks})"
    for_work = f"ceil(double(n_queries) * n_corpus / {_TASK_PAIRS} / query_blocks)"
    corpus_blocks = f"least(greatest(ceil(n_corpus / {tile_rows}), {for_work}), {n_tasks} DIV query_blocks)"
    oversized = rare_rows(
        both.groupBy("cell")
        .agg(
            expr("count_if(is_query) AS n_queries"),
            expr("count_if(NOT is_query) AS n_corpus"),
        )
        .filter(
            f"greatest(n_queries, n_corpus) > {tile_rows} OR double(n_queries) * n_corpus > {_TASK_PAIRS}"
        )
        .selectExpr("*", f"greatest({query_blocks}, 1) AS query_blocks")
        .selectExpr(
            "cell", "query_blocks", f"greatest({corpus_blocks}, 1) AS corpus_blocks"
        )
    )
    if oversized is None:
        return _in_whole_cells(both)
    number = """if(is_query, pmod(xxhash64(query_id), query_blocks), partner) * corpus_blocks
        + if(is_query, partner, pmod(xxhash64(id), corpus_blocks))"""
    # A cell's tiles are dealt to the tasks in turn. They are few and heavy, so hashing would load tasks unevenly.
    return (
        both.join(oversized, "cell", "left")
        .selectExpr("*", "query_blocks IS NOT NULL AS is_large")
        .fillna(1, ["query_blocks", "corpus_blocks"])
        .selectExpr(
            "*",
            "explode(sequence(0L, if(is_query, corpus_blocks, query_blocks) - 1)) AS partner",
        )
        .selectExpr(
            "* EXCEPT (query_blocks, corpus_blocks, partner)", f"{number} AS number"
        )
        .repartitionById(n_tasks, expr(f"int(pmod(hash(cell) + number, {n_tasks}))"))
        .selectExpr("* EXCEPT (cell, number)", "concat(number, ':', cell) AS tile")
        .selectExpr("* EXCEPT (is_large)", "if(is_large, tile, '') AS large_tile")
    )


def _packed_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup batches sorted by tile into blocks of one large tile, or of many small ones with a ``tile_number``.

    Most users have a handful of memories, and matching each user alone would cost more than the arithmetic.
    """
    for block in _whole_tiles(batches):
        ends = pc.run_end_encode(block["tile"]).run_ends.to_numpy()
        sizes = np.diff(ends, prepend=0)
        numbered = block.append_column(
            "tile_number", pa.array(np.repeat(np.arange(len(ends)), sizes))
        )
        first = 0
        while first < len(ends):
            start = ends[first] - sizes[first]
            last = max(first, np.searchsorted(ends, start + _PACK_ROWS) - 1)
            yield (numbered if last > first else block)[start : ends[last]]
            first = last + 1


def _whole_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup batches sorted by tile into blocks that split no tile."""
    waiting: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        tiles = batch["tile"]
        last_start = pc.index(tiles, tiles[-1]).as_py()
        if last_start or (waiting and waiting[-1]["tile"][-1] != tiles[0]):
            yield pa.concat_batches([*waiting, batch[:last_start]])
            waiting = []
        waiting.append(batch[last_start:])
    if waiting:
        yield pa.concat_batches(waiting)
