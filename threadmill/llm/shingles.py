"""Build TF-IDF vectors of word shingles, with exact document frequencies, in one pass over the texts.

Nearly all shingles are singletons: they occur in only one text, so they add to its weight but never match another.
Each text's singletons are merged into one entry, and only shared shingles are shuffled back after counting.

A posting is a column of an integer matrix: shingle hash, text id, term frequency and, later, document frequency.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from threadmill.llm.joins import draw
from threadmill.llm.packed_shuffle import PACKED_SCHEMA, PackedShuffle
from threadmill.llm.texts import (
    Words,
    slice_batches,
    make_list_array,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
    run_offsets,
)
from threadmill.session import BROADCAST_BYTES, CHUNK_ROWS, PlanThreshold, materialize

# Bytes of input text per shingle-counting bucket, and the maximum number of buckets a task writes to.
BUCKET_BYTES = PlanThreshold("spark.threadmill.shingleBucketBytes", 6 << 20)
FAN_OUT = PlanThreshold("spark.threadmill.shingleFanOut", 8_192)

_VECTORS_SCHEMA = (
    "id BIGINT, shingles ARRAY<BIGINT>, counts ARRAY<INT>, frequencies ARRAY<BIGINT>"
)
# Sentinel hash for the posting that stores a text's total shingle count. It sorts before all other hashes.
_LENGTH_SENTINEL = np.iinfo(np.int64).min
# Placeholder document frequency for hot shingles, whose postings are split across tasks.
_UNCOUNTED = 0
_SAMPLES_PER_HOT_SHINGLE = 25
# Postings use little memory, and larger input batches produce larger shuffle blocks.
_POSTINGS_BYTES = 4 << 20


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit integers using the SplitMix64 finalizer."""
    bits = values.view(np.uint64)
    bits = (bits ^ bits >> 30) * 0xBF58476D1CE4E5B9
    bits = (bits ^ bits >> 27) * 0x94D049BB133111EB
    return (bits ^ bits >> 31).view(np.int64)


@dataclass(frozen=True)
class TfIdf:
    """Computes shingle weights as ``count * (1 + ln((n_texts + prior) / (frequency + prior)))``."""

    n_texts: int
    prior: float
    hot_shingles: np.ndarray
    hot_frequencies: np.ndarray

    def weigh(
        self, shingles: np.ndarray, counts: np.ndarray, frequencies: np.ndarray
    ) -> np.ndarray:
        is_hot = frequencies == _UNCOUNTED
        frequencies = frequencies.copy()
        frequencies[is_hot] = self.hot_frequencies[
            np.searchsorted(self.hot_shingles, shingles[is_hot])
        ]
        return counts * (
            1 + np.log((self.n_texts + self.prior) / (frequencies + self.prior))
        )

    def of(
        self, vectors: pa.RecordBatch | pa.Table
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the flattened shingles and weights of ``vectors``, and the offsets delimiting each vector."""
        columns = [
            pc.list_flatten(vectors[name]).to_numpy()
            for name in ("shingles", "counts", "frequencies")
        ]
        return (
            columns[0],
            self.weigh(*columns),
            lengths_to_offsets(pc.list_value_length(vectors["shingles"]).to_numpy()),
        )


def shingle_vectors(
    texts: DataFrame,
    n_texts: int,
    n_bytes: int,
    width: int,
    smoothing: float,
    min_shared: float,
) -> tuple[DataFrame, TfIdf]:
    """Return shingle vectors for the distinct ``texts`` (``id``, ``text``), and the ``TfIdf`` model to weight them.

    Only texts that could share at least ``min_shared`` of their weight are included. The others cannot reach that
    weighted Jaccard similarity with any text.
    """
    spark = texts.sparkSession
    hot_shingles = _find_hot_shingles(texts, n_texts, width)
    # Use an upper bound for the weights of hot shingles until their exact frequencies are known.
    tf_idf = TfIdf(
        n_texts,
        1 + smoothing * n_texts,
        hot_shingles,
        np.ones(len(hot_shingles), np.int64),
    )
    skewed_keys = pa.array(np.append(hot_shingles, _LENGTH_SENTINEL))

    def is_skewed(postings: np.ndarray) -> np.ndarray:
        return pc.is_in(postings[0], skewed_keys).to_numpy(zero_copy_only=False)

    def get_text_keys(postings: np.ndarray) -> np.ndarray:
        return mix64(postings[1])

    def get_shingle_keys(postings: np.ndarray) -> np.ndarray:
        return np.where(is_skewed(postings), get_text_keys(postings), postings[0])

    n_buckets = max(
        spark.sparkContext.defaultParallelism, n_bytes // BUCKET_BYTES.of(spark)
    )
    shingle_shuffle = PackedShuffle(3, get_shingle_keys, n_buckets, FAN_OUT.of(spark))
    text_shuffle = PackedShuffle(4, get_text_keys, n_buckets, FAN_OUT.of(spark))

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, _POSTINGS_BYTES):
            yield from shingle_shuffle.send(_postings(batch, width)).to_batches()

    def count_frequencies(postings: np.ndarray) -> pa.Table:
        return text_shuffle.send(_shared(postings, is_skewed(postings)))

    shared_df = shingle_shuffle.receive(
        texts.mapInArrow(emit_postings, PACKED_SCHEMA), count_frequencies, PACKED_SCHEMA
    )
    vectors_df = materialize(
        text_shuffle.receive(
            shared_df,
            lambda postings: _vectors(postings, tf_idf, min_shared),
            _VECTORS_SCHEMA,
        )
    )
    if len(hot_shingles):
        partial_counts_df = vectors_df.filter("id IS NULL").selectExpr(
            "inline(arrays_zip(shingles, frequencies))"
        )
        shingles, frequencies = (
            partial_counts_df.groupBy("shingles")
            .sum("frequencies")
            .toArrow()
            .sort_by("shingles")
            .columns
        )
        tf_idf = replace(
            tf_idf,
            hot_shingles=shingles.to_numpy(),
            hot_frequencies=frequencies.to_numpy(),
        )
    return vectors_df.filter("id IS NOT NULL"), tf_idf


def _find_hot_shingles(texts: DataFrame, n_texts: int, width: int) -> np.ndarray:
    """Sample the texts to find shingles too frequent for one task. This affects load balancing, never the result."""
    rows_per_task = CHUNK_ROWS.of(texts.sparkSession)
    if n_texts <= rows_per_task:
        return np.empty(0, np.int64)

    def emit_distinct_per_text(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            shingles = _postings(batch, width)[0]
            yield pa.record_batch({"shingle": shingles[shingles != _LENGTH_SENTINEL]})

    threshold = min(_SAMPLES_PER_HOT_SHINGLE, rows_per_task)
    sample_df = texts.filter(draw("id") < threshold / rows_per_task).mapInArrow(
        emit_distinct_per_text, "shingle BIGINT"
    )
    hot_df = (
        sample_df.groupBy("shingle")
        .count()
        .filter(col("count") > threshold)
        .orderBy(desc("count"), "shingle")
    )
    return np.sort(
        hot_df.limit(1 + BROADCAST_BYTES.of(texts.sparkSession) // 64)
        .toArrow()["shingle"]
        .to_numpy()
    )


def _postings(batch: pa.RecordBatch, width: int) -> np.ndarray:
    """Build one posting per text and distinct shingle, plus a sentinel posting with the text's total shingle count."""
    words = Words.split(batch["text"])
    ids = batch["id"].to_numpy()
    lowercase_words = (
        pc.utf8_lower(words.distinct).cast(pa.binary()).to_numpy(zero_copy_only=False)
    )
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, lowercase_words), np.uint64
    ).view(np.int64)
    # Zero-pad between texts, so a text with fewer than `width` words yields a single padded shingle.
    starts = words.offsets[:-1] + width * np.arange(len(ids))
    padded_hashes = np.zeros(len(words.codes) + width * len(ids), np.int64)
    padded_hashes[concat_ranges(starts, words.counts)] = hashes[words.codes]
    shingles = padded_hashes
    for shift in range(1, width):
        shingles = mix64(shingles[:-1]) + padded_hashes[shift:]
    lengths = np.maximum(words.counts - width + 1, words.counts > 0)
    shingles = np.concatenate(
        [np.sort(shingles[start : start + n]) for start, n in zip(starts, lengths)]
    )
    text_ids = np.repeat(ids, lengths)
    offsets = run_offsets(text_ids, shingles)
    length_postings = np.stack([np.full_like(ids, _LENGTH_SENTINEL), ids, lengths])[
        :, lengths > 0
    ]
    return np.hstack(
        [
            length_postings,
            np.stack(
                [shingles[offsets[:-1]], text_ids[offsets[:-1]], np.diff(offsets)]
            ),
        ]
    )


def _shared(postings: np.ndarray, is_skewed: np.ndarray) -> np.ndarray:
    """Append the document frequency to each posting, and drop postings whose frequency is 1."""
    sorted_hashes = np.sort(postings[0])
    shared_hashes, n_duplicates = np.unique(
        sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]], return_counts=True
    )
    shared_idx = (
        pc.index_in(postings[0], pa.array(shared_hashes)).fill_null(-1).to_numpy()
    )
    frequencies = np.where(
        is_skewed, _UNCOUNTED, np.append(n_duplicates, 0)[shared_idx] + 1
    )
    return np.vstack([postings[:, frequencies != 1], frequencies[frequencies != 1]])


def _vectors(postings: np.ndarray, tf_idf: TfIdf, min_shared: float) -> pa.Table:
    """Build a vector for each text that could reach ``min_shared``.

    An extra row with a null id holds the hot shingles' document frequencies over all texts in ``postings``.
    """
    shingles, text_ids, counts, frequencies = np.take(
        postings, np.lexsort(postings[:2]), axis=1
    )
    hot_shingles, n_texts = np.unique(
        shingles[(frequencies == _UNCOUNTED) & (shingles != _LENGTH_SENTINEL)],
        return_counts=True,
    )
    offsets = run_offsets(text_ids)
    # A text's first posting holds its total shingle count. Reuse it as the merged entry for the text's singletons.
    singleton_idx = offsets[:-1]
    counts[singleton_idx] -= segment_sums(counts, offsets) - counts[singleton_idx]
    shingles[singleton_idx], frequencies[singleton_idx] = (
        mix64(~text_ids[singleton_idx]),
        1,
    )
    weights = tf_idf.weigh(shingles, counts, frequencies)
    is_candidate = weights[singleton_idx] <= (1 - min_shared + 1e-9) * segment_sums(
        weights, offsets
    )
    columns = {
        "shingles": shingles,
        "counts": counts.astype(np.int32),
        "frequencies": frequencies,
    }
    is_nonzero = counts > 0
    list_columns = {
        name: make_list_array(
            column[is_nonzero], lengths_to_offsets(is_nonzero)[offsets]
        )
        for name, column in columns.items()
    }
    vectors = pa.table({"id": text_ids[singleton_idx], **list_columns}).filter(
        is_candidate
    )
    partial_counts = pa.table({"shingles": [hot_shingles], "frequencies": [n_texts]})
    return pa.concat_tables([vectors, partial_counts], promote_options="default")
