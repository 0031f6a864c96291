"""What one task does in a similarity join: score two blocks of vectors and keep each query's best."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np

from threadmill.functions.vectors import VectorBlock, ranges

# Scores that agree to this many decimals are ties.
TIE_DECIMALS = 9

# A strip of queries meets a slab of the corpus at a time, so that their scores stay in the processor's cache.
_SLAB_ROWS = 2_048
_STRIP_CELLS = 1 << 17
# A position that more than this share of all pairs have in common is cheaper to multiply densely.
_DENSE_SHARE = 1 / 200
# Dense vectors are screened in squares of this many rows, which leave a query one rough score per thin slab.
_SCREEN_ROWS = 512
_THIN_ROWS = 64

Products = Callable[[slice], np.ndarray]
Hidden = Callable[[slice, slice], np.ndarray]
# Some query rows, a slab of the corpus, and the scores between them.
Scored = tuple[np.ndarray, slice, np.ndarray]


def best_matches(
    queries: VectorBlock,
    corpus: VectorBlock,
    k: int,
    cosine: bool = True,
    hidden: Hidden | None = None,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each query's ``k`` best corpus rows, as arrays of query row, corpus row and score.

    The score is the cosine or else the inner product. Ties go to the earlier corpus row. ``hidden`` gives,
    for slices of the queries and the corpus, the mask of pairs that may not match.
    """
    query_norms = queries.norms_sq() if cosine else np.ones(queries.size)
    corpus_norms = corpus.norms_sq() if cosine else np.ones(corpus.size)
    asked = queries.scaled(10.0**TIE_DECIMALS / np.sqrt(query_norms))
    offered = corpus.scaled(1 / np.sqrt(corpus_norms))
    grades = np.full((queries.size, min(k, corpus.size)), -np.inf)
    best = np.zeros(grades.shape, np.int64)
    screen = (
        corpus.is_dense
        and hidden is None
        and queries.size >= _THIN_ROWS
        and corpus.size > 4 * k * _THIN_ROWS
    )
    for rows, slab, scores in (
        _screened_scores(asked, offered, k)
        if screen
        else _all_scores(asked, offered, hidden)
    ):
        _admit(scores, rows, slab.start, grades, best)
    query_rows, places = np.nonzero(grades > -np.inf)
    corpus_rows = best[query_rows, places]
    lengths = np.sqrt(query_norms[query_rows] * corpus_norms[corpus_rows])
    return (
        query_rows,
        corpus_rows,
        _pair_products(queries, query_rows, corpus, corpus_rows) / lengths,
    )


def best_of(
    query_rows: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Narrow candidates down to each query's ``k`` best. Ties go to the lower id."""
    order = np.lexsort((ids, -np.rint(scores * 10.0**TIE_DECIMALS), query_rows))
    grouped = query_rows[order]
    kept = order[np.arange(len(order)) - np.searchsorted(grouped, grouped) < k]
    return query_rows[kept], ids[kept], scores[kept]


def _slices(size: int, step: int) -> list[slice]:
    return [slice(start, min(start + step, size)) for start in range(0, size, step)]


def _all_scores(
    queries: VectorBlock, corpus: VectorBlock, hidden: Hidden | None
) -> Iterator[Scored]:
    for slab in _slices(corpus.size, _SLAB_ROWS):
        products = (_dense_products if corpus.is_dense else _sparse_products)(
            queries, corpus, slab
        )
        for strip in _slices(queries.size, _STRIP_CELLS // (slab.stop - slab.start)):
            scores = products(strip)
            if hidden is not None:
                scores[hidden(strip, slab)] = -np.inf
            yield np.arange(strip.start, strip.stop), slab, scores


def _screened_scores(
    queries: VectorBlock, corpus: VectorBlock, k: int
) -> Iterator[Scored]:
    """Score dense vectors in double precision, but only the thin slabs that can hold one of a query's ``k`` best.

    All pairs are first multiplied in single precision. A slab is ruled out if ``k`` others beat it by more than
    both their rounding errors and the width of a tie, so no hit is lost.
    """
    left = queries.weights.reshape(queries.size, -1)
    right = corpus.weights.reshape(corpus.size, -1)
    lengths = np.sqrt(np.vecdot(left, left))
    longest = np.sqrt(np.vecdot(right, right).max()) or 1.0
    lengths[lengths == 0] = 1.0
    tops = _slab_tops(_single(left, lengths[:, None]), _single(right, longest))
    slack = 2 * (left.shape[1] + 2) * np.finfo(np.float32).eps + 1 / (lengths * longest)
    floors = np.partition(tops, -k, axis=0)[-k] - slack
    for slab, top in zip(_slices(corpus.size, _THIN_ROWS), tops):
        rows = np.flatnonzero(top >= floors)
        yield rows, slab, left[rows] @ right[slab].T


def _single(matrix: np.ndarray, divisor: np.ndarray | float) -> np.ndarray:
    return np.multiply(matrix, 1 / divisor, out=np.empty(matrix.shape, np.float32))


def _slab_tops(queries: np.ndarray, corpus: np.ndarray) -> np.ndarray:
    """The largest inner product per thin slab and query."""
    tops = np.empty((-(-len(corpus) // _THIN_ROWS), len(queries)), queries.dtype)
    for part in _slices(len(corpus), _SCREEN_ROWS):
        # Repeating the last row fills the last slab without changing its largest product.
        rows = np.pad(corpus[part], ((0, -part.stop % _THIN_ROWS), (0, 0)), "edge")
        found = tops[part.start // _THIN_ROWS :][: len(rows) // _THIN_ROWS]
        for strip in _slices(len(queries), _SCREEN_ROWS):
            found[:, strip] = (
                (rows @ queries[strip].T)
                .reshape(len(found), _THIN_ROWS, -1)
                .max(axis=1)
            )
    return tops


def _admit(
    scores: np.ndarray,
    query_rows: np.ndarray,
    first_row: int,
    grades: np.ndarray,
    best: np.ndarray,
) -> None:
    """Merge a slab's scores into their queries' sorted ``grades`` and ``best`` rows. Most queries gain nothing."""
    gains = np.rint(scores.max(axis=1)) > grades[query_rows, -1]
    gaining = query_rows[gains]
    if not len(gaining):
        return
    left = np.rint(scores[gains])
    rows = np.arange(len(gaining))
    k = grades.shape[1]
    merged_grades = np.hstack([grades[gaining]] * 2)
    merged_best = np.hstack([best[gaining]] * 2)
    for place in range(k, 2 * k):
        top = left.argmax(axis=1)
        merged_grades[:, place], merged_best[:, place] = (
            left[rows, top],
            top + first_row,
        )
        left[rows, top] = -np.inf
    kept = rows[:, None], np.argsort(-merged_grades, axis=1, kind="stable")[:, :k]
    grades[gaining], best[gaining] = merged_grades[kept], merged_best[kept]


def _dense_products(queries: VectorBlock, corpus: VectorBlock, slab: slice) -> Products:
    left = queries.weights.reshape(queries.size, -1)
    right = corpus.weights.reshape(corpus.size, -1)[slab].T
    return lambda strip: left[strip] @ right


def _sparse_products(
    queries: VectorBlock, corpus: VectorBlock, slab: slice
) -> Products:
    """Multiply the few common positions as matrices, and add the rest from the slab's posting lists."""
    n_rows = slab.stop - slab.start
    start = corpus.offsets[slab.start]
    postings = start + np.argsort(corpus.positions[start : corpus.offsets[slab.stop]])
    positions = corpus.positions[postings]
    weights = corpus.weights[postings]
    owners = corpus.rows[postings] - slab.start
    terms, term_of, n_asking = queries.vocabulary
    firsts = np.searchsorted(positions, terms)
    lengths = np.searchsorted(positions, terms, "right") - firsts
    common = lengths * n_asking > _DENSE_SHARE * n_rows * queries.size
    column = np.cumsum(common) - 1
    asked = common[term_of]
    left = np.zeros((queries.size, common.sum()))
    right = np.zeros((common.sum(), n_rows))
    left[queries.rows[asked], column[term_of[asked]]] = queries.weights[asked]
    listed = ranges(firsts[common], lengths[common])
    right[np.repeat(column[common], lengths[common]), owners[listed]] = weights[listed]
    firsts, lengths = firsts[term_of], np.where(asked, 0, lengths[term_of])

    def products(strip: slice) -> np.ndarray:
        scores = left[strip] @ right
        entries = slice(queries.offsets[strip.start], queries.offsets[strip.stop])
        met = ranges(firsts[entries], lengths[entries])
        cells = (
            np.repeat((queries.rows[entries] - strip.start) * n_rows, lengths[entries])
            + owners[met]
        )
        np.add.at(
            scores.ravel(),
            cells,
            np.repeat(queries.weights[entries], lengths[entries]) * weights[met],
        )
        return scores

    return products


def _pair_products(
    queries: VectorBlock,
    query_rows: np.ndarray,
    corpus: VectorBlock,
    corpus_rows: np.ndarray,
) -> np.ndarray:
    """The chosen pairs' inner products, summed pair by pair so that no last bit depends on the blocks' shapes."""
    if corpus.is_dense:
        left = queries.weights.reshape(queries.size, -1)
        right = corpus.weights.reshape(corpus.size, -1)
        parts = (
            (left[query_rows[part]] * right[corpus_rows[part]]).sum(axis=1)
            for part in _slices(len(query_rows), 256)
        )
        return np.concatenate([[], *parts])
    counts = np.diff(queries.offsets)[query_rows]
    entries = ranges(queries.offsets[query_rows], counts)
    pairs = np.repeat(np.arange(len(counts)), counts)
    stored = (corpus.rows << 32) + corpus.positions
    wanted = (corpus_rows[pairs] << 32) + queries.positions[entries]
    found = np.searchsorted(stored, wanted)
    shared = np.searchsorted(stored, wanted, "right") > found
    return np.bincount(
        pairs[shared],
        queries.weights[entries[shared]] * corpus.weights[found[shared]],
        len(counts),
    )
