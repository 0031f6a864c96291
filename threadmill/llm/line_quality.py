"""Score documents by the fraction of their text in good-quality lines, as estimated by a linear-chain CRF."""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from threadmill.llm import texts
from threadmill.llm.crf import SequenceFeatures
from threadmill.llm.model_files import load_arrays, save_arrays
from threadmill.llm.texts import Words, segment_sums

# ASCII character classes whose ratios are line features. Control and non-ASCII characters form two more classes.
CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    string.whitespace,
    ".,;:'\"-()",
    "!?",
    "|/\\_=~<>[]{}",
    "#$%&*+@^`",
)
# Number of passages concatenated into each training sequence, and maximum number of lines per passage.
CHAIN_PASSAGES, PASSAGE_LINES = 3, 8

_N_CHARACTER_CLASSES = len(CHARACTER_CLASSES) + 2
_N_FEATURES = _N_CHARACTER_CLASSES + 8


@dataclass(frozen=True)
class QualityModel:
    """A conditional random field that labels lines as good or bad."""

    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs_df: DataFrame,
        labels_df: DataFrame,
        max_passages: int = 20_000,
        l2: float = 1.0,
    ) -> QualityModel:
        """Train on ``labels_df`` (``doc_id``, ``quality`` 0 or 1), sampling at most ``max_passages`` passages by hash.

        Each line inherits its document's label. Passages from different documents are concatenated into sequences so
        that the model also learns label transitions. Null labels are ignored, and a document with multiple labels
        uses the lowest. If there are no labels, every score is 0.5.
        """
        doc_labels_df = (
            labels_df.filter("quality IS NOT NULL")
            .groupBy("doc_id")
            .agg(F.min("quality").cast("int").alias("label"))
        )
        sampled_labels_df = doc_labels_df.orderBy(xxhash64("doc_id")).limit(
            max_passages
        )
        passages = (
            docs_df.select(col("doc_id").cast("long"), "text")
            .join(broadcast(sampled_labels_df), "doc_id")
            .mapInArrow(
                _split_passages,
                "doc_id BIGINT, first_line BIGINT, label INT, features ARRAY<FLOAT>",
            )
            .orderBy(xxhash64("doc_id", "first_line"), "features")
            .limit(max_passages)
            .toArrow()
        )
        features = (
            pc.list_flatten(passages["features"]).to_numpy().reshape(-1, _N_FEATURES)
        )
        n_lines = pc.list_value_length(passages["features"]).to_numpy() // _N_FEATURES
        offsets = np.append(
            texts.lengths_to_offsets(n_lines)[:-1:CHAIN_PASSAGES], len(features)
        )
        return cls(
            _build_sequence_features(features, offsets).fit(
                np.repeat(passages["label"].to_numpy(), n_lines), l2
            )
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> QualityModel:
        """Load the latest model saved under ``path``."""
        return cls(load_arrays(spark, path)["weights"])

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model under ``path`` for later inference on unlabelled documents."""
        save_arrays(spark, path, weights=self.weights)

    def score(self, docs_df: DataFrame) -> DataFrame:
        """Add ``line_scores``, each line's probability of being good, and ``score``, their length-weighted mean.

        Uses the full ``text`` and no other column. Lines end at a line feed, which counts towards their length. Null
        and empty texts are scored as one empty line. All rows are preserved, including duplicates, and existing
        columns with those two names are overwritten. Empty input produces empty output.
        """
        return texts.with_fields(
            docs_df, self._score, "score DOUBLE, line_scores ARRAY<DOUBLE>"
        )

    def _score(self, column: pa.Array) -> pa.StructArray:
        lines, offsets = _split_lines(column)
        line_scores = _build_sequence_features(
            _line_features(lines), offsets
        ).marginals(self.weights)
        lengths = pc.utf8_length(lines).to_numpy() + 1.0
        score = segment_sums(line_scores * lengths, offsets) / segment_sums(
            lengths, offsets
        )
        return texts.make_struct_array(
            score=score, line_scores=texts.make_list_array(line_scores, offsets)
        )


def _split_lines(column: pa.Array) -> tuple[pa.Array, np.ndarray]:
    line_lists = pc.split_pattern(column.fill_null(""), "\n")
    return line_lists.flatten(), texts.lengths_to_offsets(
        line_lists.value_lengths().to_numpy()
    )


def _split_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split labelled documents into passages, each with a flattened array of its line features."""
    for batch in texts.slice_batches(batches):
        lines, offsets = _split_lines(batch["text"])
        doc_indices = np.repeat(np.arange(len(batch)), np.diff(offsets))
        line_numbers = np.arange(len(lines)) - offsets[doc_indices]
        starts = np.flatnonzero(line_numbers % PASSAGE_LINES == 0)
        features = texts.make_list_array(
            _line_features(lines).ravel(), np.append(starts, len(lines)) * _N_FEATURES
        )
        doc_ids = batch["doc_id"].take(doc_indices[starts])
        labels = batch["label"].take(doc_indices[starts])
        yield pa.record_batch(
            {
                "doc_id": doc_ids,
                "first_line": line_numbers[starts],
                "label": labels,
                "features": features,
            }
        )


def _build_sequence_features(
    features: np.ndarray, offsets: np.ndarray
) -> SequenceFeatures:
    """Build node features from each line and its neighbours, and edge features from their absolute differences."""
    prev_features = np.roll(features, 1, axis=0)
    next_features = np.roll(features, -1, axis=0)
    bias = np.ones((len(features), 1))
    edges = np.hstack([bias, np.abs(features - prev_features)])
    edges[offsets[:-1]] = 0
    prev_features[offsets[:-1]], next_features[offsets[1:] - 1] = (
        features[offsets[:-1]],
        features[offsets[1:] - 1],
    )
    return SequenceFeatures(
        np.hstack([bias, features, prev_features, next_features]), edges, offsets
    )


def _line_features(lines: pa.Array) -> np.ndarray:
    """Compute a feature vector for each line.

    The features are square roots of character and word class ratios, log length, and flags for a blank line, an
    initial capital and terminal punctuation.
    """
    char_counts = _character_counts(lines)
    n_chars = char_counts.sum(axis=1)
    words = Words.split(lines)
    line_indices = words.owners
    word_lengths = pc.utf8_length(words.distinct).to_numpy()[words.codes]
    line_word_keys = line_indices << 32 | words.codes
    word_masks = (
        np.diff(line_word_keys, prepend=-1) == 0,  # repeats the previous word
        np.diff(np.sort(line_word_keys), prepend=-1)
        == 0,  # repeats any earlier word in the line
        word_lengths <= 3,
        word_lengths >= 20,
    )
    word_ratios = [
        segment_sums(mask, words.offsets, np.int64) / (words.counts + 1)
        for mask in word_masks
    ]
    boundary_flags = (
        pc.utf8_is_upper(pc.utf8_slice_codeunits(lines, 0, 1)),
        pc.match_substring_regex(
            pc.utf8_slice_codeunits(lines, -2), r"[^.!?][.!?\x{3002}]"
        ),
    )
    boundary_features = [flag.to_numpy(zero_copy_only=False) for flag in boundary_flags]
    sqrt_ratios = np.sqrt(
        np.column_stack([char_counts / (n_chars[:, None] + 1), *word_ratios])
    )
    return np.column_stack(
        [sqrt_ratios, np.log1p(n_chars) / 5, words.counts == 0, *boundary_features]
    ).astype(np.float32)


def _character_counts(lines: pa.Array) -> np.ndarray:
    """Count the characters of each class per line, classifying each by its first UTF-8 byte."""
    byte_to_class = np.repeat(
        np.array(
            [_N_CHARACTER_CLASSES - 2, _N_CHARACTER_CLASSES, _N_CHARACTER_CLASSES - 1],
            np.uint8,
        ),
        [128, 64, 64],
    )
    for class_index, chars in enumerate(CHARACTER_CLASSES):
        byte_to_class[list(chars.encode())] = class_index
    data, offsets = texts.strings_to_buffers(lines)
    bin_indices = np.repeat(
        np.arange(len(lines)) * (_N_CHARACTER_CLASSES + 1), np.diff(offsets)
    )
    bin_indices += byte_to_class[data]
    return np.bincount(
        bin_indices, minlength=len(lines) * (_N_CHARACTER_CLASSES + 1)
    ).reshape(-1, _N_CHARACTER_CLASSES + 1)[:, :-1]
