"""SentencePiece encoding and decoding under the unigram model (Kudo, "Subword Regularization", 2018).

Text is segmented into the pieces with the highest total log score. Pieces never cross word boundaries, so each
task runs the Viterbi search once per distinct word in a batch, vectorized across those words.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from threadmill.llm.double_array import DoubleArrayTrie
from threadmill.llm.texts import (
    strings_to_buffers,
    char_offsets,
    buffers_to_strings,
    make_list_array,
    lengths_to_offsets,
    sliced_udf,
    make_struct_array,
    with_fields,
)
from threadmill.llm.vocabulary import SPACE_MARKER, Vocabulary

# Score penalty for encoding a character with byte fallback, relative to the lowest-scoring piece.
FALLBACK_PENALTY = 10.0
_FALLBACK = -1


class UnigramTokenizer:
    """A lossless tokenizer: decoding returns exactly the text that was encoded.

    Text is not normalized. One space is prepended, and spaces match the space marker in pieces. An out-of-vocabulary
    character, including a literal space marker, falls back to the ids of its UTF-8 bytes. Ties between segmentations
    are broken in favor of the longer last piece.

    Each method preserves all rows, including duplicates, and overwrites its output columns if they exist. Nulls
    propagate, an empty text has no ids, word and text lengths are unlimited, and empty input returns no rows.
    """

    def __init__(self, vocabulary: Vocabulary):
        id_to_bytes = {
            i: piece.replace(SPACE_MARKER, " ").encode()
            for i, piece in vocabulary.pieces.items()
        }
        if len(vocabulary.byte_ids) != 256 or any(
            b" " in piece.lstrip(b" ") for piece in id_to_bytes.values()
        ):
            raise ValueError(
                "The vocabulary needs a piece for every byte, and none that spans two words."
            )
        self._trie = DoubleArrayTrie({piece: i for i, piece in id_to_bytes.items()})
        self._byte_ids = np.array(vocabulary.byte_ids, np.int32)
        fallback_score = min(vocabulary.scores.values(), default=0.0) - FALLBACK_PENALTY
        self._scores = np.array(
            [
                *(
                    vocabulary.scores.get(i, fallback_score)
                    for i in range(vocabulary.size)
                ),
                fallback_score,
            ]
        )
        id_to_bytes |= {i: bytes([byte]) for byte, i in enumerate(vocabulary.byte_ids)}
        self._spellings = pa.array(
            [id_to_bytes.get(i, b"") for i in range(vocabulary.size)], pa.large_binary()
        )

    def encode(self, docs: DataFrame) -> DataFrame:
        """Encode ``text`` into a ``token_ids`` column."""
        return docs.withColumn(
            "token_ids", sliced_udf(self._encode, "ARRAY<INT>")("text")
        )

    def decode(self, encoded_df: DataFrame) -> DataFrame:
        """Decode ``token_ids`` into a ``text`` column.

        Control, null and unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
        """
        return encoded_df.withColumn(
            "text", sliced_udf(self._decode, "STRING")("token_ids")
        )

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Encode ``text`` into ``token_ids`` and decode those into ``decoded``, in a single Python UDF."""

        def encode_and_decode(texts: pa.Array) -> pa.StructArray:
            ids = self._encode(texts)
            return make_struct_array(token_ids=ids, decoded=self._decode(ids))

        return with_fields(
            docs, encode_and_decode, "token_ids ARRAY<INT>, decoded STRING"
        )

    def _encode(self, texts: pa.Array) -> pa.ListArray:
        data, text_offsets = strings_to_buffers(
            pc.if_else(
                pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
            )
        )
        is_space = data == ord(" ")
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = buffers_to_strings(data, word_offsets).dictionary_encode()
        ids = self._segment(*strings_to_buffers(words.dictionary)).take(words.indices)
        offsets = ids.offsets.take(np.searchsorted(word_offsets, text_offsets))
        return pa.ListArray.from_arrays(offsets, ids.values, mask=texts.is_null())

    def _segment(self, data: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
        """Return the token ids of each word's best segmentation, given the words' concatenated bytes and offsets."""
        word_starts = np.repeat(offsets[:-1].astype(np.int32), np.diff(offsets))
        word_ends = np.repeat(offsets[1:].astype(np.int32), np.diff(offsets))
        char_bounds = char_offsets(data).astype(np.int32)
        fallback_edges = np.stack(
            [
                char_bounds[:-1],
                char_bounds[1:],
                np.full_like(char_bounds[1:], _FALLBACK),
            ]
        )
        starts, ends, pieces = np.hstack(
            [
                fallback_edges,
                *self._trie.matches(
                    data, char_bounds[:-1], word_ends[char_bounds[:-1]]
                ),
            ]
        )
        path = _best_paths(
            starts, ends, self._scores[pieces], word_starts[starts], offsets[1:]
        )
        # A selected piece emits one token, at its first byte. A fallback character emits one token per byte.
        piece_per_byte = np.repeat(pieces[path], ends[path] - starts[path])
        emits_token = piece_per_byte == _FALLBACK
        ids = np.where(emits_token, self._byte_ids[data], piece_per_byte)
        emits_token[starts[path]] = True
        return make_list_array(
            ids[emits_token], lengths_to_offsets(emits_token)[offsets]
        )

    def _decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        data, offsets = strings_to_buffers(
            self._spellings.take(
                pa.array(ids, mask=(ids < 0) | (ids >= len(self._spellings)))
            )
        )
        text_bytes = buffers_to_strings(
            data,
            offsets[
                lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
            ],
        )
        texts = [
            raw.removeprefix(b" ").decode(errors="replace")
            for raw in text_bytes.to_pylist()
        ]
        return pa.array(
            texts, pa.string(), mask=id_lists.is_null().to_numpy(zero_copy_only=False)
        )


def _best_paths(
    starts: np.ndarray,
    ends: np.ndarray,
    scores: np.ndarray,
    word_starts: np.ndarray,
    target_nodes: np.ndarray,
) -> np.ndarray:
    """Run Viterbi over many word lattices and return the edges of the best path to each target, ordered by position.

    Input edges must be ordered shortest first. Node 0 represents the start of every word.
    """
    source_nodes = np.where(starts == word_starts, 0, starts)
    depths = ends - word_starts
    best_scores = np.full(ends.max(initial=0) + 1, -np.inf)
    best_scores[0] = 0.0
    depth_order = np.argsort(
        depths.astype(np.min_scalar_type(depths.max(initial=0))), kind="stable"
    )
    for start, stop in pairwise(np.unique(lengths_to_offsets(np.bincount(depths)))):
        edges = depth_order[start:stop]
        np.maximum.at(
            best_scores, ends[edges], best_scores[source_nodes[edges]] + scores[edges]
        )
    best_edges = np.flatnonzero(best_scores[source_nodes] + scores == best_scores[ends])
    backpointers = np.zeros(len(best_scores), np.intp)
    on_path = np.zeros(len(best_scores), bool)
    np.maximum.at(backpointers, ends[best_edges], best_edges)
    while len(target_nodes):
        on_path[target_nodes] = True
        target_nodes = source_nodes[backpointers[target_nodes]]
        target_nodes = target_nodes[target_nodes > 0]
    return backpointers[on_path]
