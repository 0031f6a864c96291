"""Identify languages word by word, backing off to character n-grams for out-of-vocabulary words.

The method is that of Jauhiainen, Lindén and Jauhiainen, "HeLI, a Word-Based Backoff Method for Language
Identification" (2016).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, broadcast, col, desc, lit

from threadmill.llm import texts
from threadmill.llm.joins import draw
from threadmill.llm.model_files import load_arrays, save_arrays
from threadmill.llm.texts import Words
from threadmill.session import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 512
# Smoothing: a feature unseen in a language gets the frequency of the rarest known feature times this factor.
UNSEEN_FACTOR = 0.1
_WHOLE_WORD_ORDER = 0


@dataclass(frozen=True)
class _NgramTable:
    """Known features of one n-gram order. Each ``scores`` row holds per-language log frequencies, then a count of 1."""

    order: int
    features: pa.Array
    scores: np.ndarray

    @classmethod
    def of(cls, order: int, entries: pa.Table, n_languages: int) -> _NgramTable:
        order_entries = entries.filter(pc.field("order") == order)
        features = order_entries["feature"].combine_chunks().dictionary_encode()
        freqs = order_entries["share"].to_numpy()
        scores = np.zeros((len(features.dictionary) + 1, n_languages + 1), np.float32)
        scores[:-1, :-1], scores[:-1, -1] = (
            np.log(freqs.min(initial=1.0) * UNSEEN_FACTOR),
            1,
        )
        scores[features.indices.to_numpy(), order_entries["language"].to_numpy()] = (
            np.log(freqs)
        )
        return cls(order, features.dictionary, scores)

    def total(self, words: pa.Array) -> np.ndarray:
        """Return the summed scores and the count of each word's known features."""
        word_features = Words.of(_features(words, self.order))
        return word_features.total(
            self.scores[
                pc.index_in(word_features.distinct, self.features)
                .fill_null(-1)
                .to_numpy()
            ]
        )


@dataclass(frozen=True)
class LanguageModel:
    """Per-language word and n-gram frequency tables, in backoff order."""

    languages: list[str]
    levels: list[_NgramTable]

    @classmethod
    def fit(
        cls,
        docs_df: DataFrame,
        docs_per_language: int = 5_000,
        max_entries: int = 300_000,
        max_order: int = 5,
    ) -> LanguageModel:
        """Train on the full ``text`` of rows where both ``text`` and ``lang`` are non-null.

        Languages with more than ``docs_per_language`` rows are downsampled by hash to about that many. The model
        keeps the ``max_entries`` highest frequencies among words and n-grams up to ``max_order``.
        """
        labelled_df = docs_df.filter("lang IS NOT NULL")
        doc_counts = sorted(
            labelled_df.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
        )
        if len(doc_counts) > MAX_LANGUAGES:
            raise ValueError(f"There are more than {MAX_LANGUAGES} values of lang.")
        if not doc_counts:
            return cls([], [])
        languages = [lang for lang, _ in doc_counts]
        sample_rates = lit([docs_per_language / n for _, n in doc_counts])
        lang_index = (array_position(lit(languages), col("lang")) - 1).cast("int")
        sample_df = labelled_df.filter(
            draw("doc_id", "text") < sample_rates[lang_index]
        ).select(lang_index.alias("language"), "text")
        orders = [_WHOLE_WORD_ORDER, *range(max_order, 0, -1)]
        entries_df = _frequencies(sample_df, orders).orderBy(
            desc("share"), "order", "feature", "language"
        )
        top_entries = entries_df.limit(max_entries).toArrow()
        return cls(
            languages,
            [_NgramTable.of(order, top_entries, len(languages)) for order in orders],
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LanguageModel:
        """Load the latest model saved under ``path``."""
        arrays, levels = load_arrays(spark, path), []
        for order in arrays["orders"].tolist():
            features = texts.buffers_to_strings(
                arrays[f"bytes_{order}"], arrays[f"offsets_{order}"]
            ).cast(pa.string())
            levels.append(_NgramTable(order, features, arrays[f"scores_{order}"]))
        return cls(arrays["languages"].tolist(), levels)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model under ``path`` for later inference on documents without a ``lang``."""
        arrays = {
            "languages": self.languages,
            "orders": [level.order for level in self.levels],
        }
        for level in self.levels:
            arrays[f"bytes_{level.order}"], arrays[f"offsets_{level.order}"] = (
                texts.strings_to_buffers(level.features)
            )
            arrays[f"scores_{level.order}"] = level.scores
        save_arrays(spark, path, **arrays)

    def identify(self, docs_df: DataFrame) -> DataFrame:
        """Add ``lang_pred`` and its ``score``, computed from the full ``text`` and no other column.

        Words are lowercased runs of letters. The prediction is the language with the highest mean log frequency, with
        ties broken by name. The score is its likelihood for an average word, normalized across languages to [0, 1];
        text in an unknown script scores equally for all languages. Text that is null or has no letters gets ``und``
        with score 0, as does all text if the model is empty.

        All rows are preserved, including duplicates, and existing columns with those two names are overwritten. There
        is no limit on text length, and empty input produces empty output.
        """
        return texts.with_fields(
            docs_df, self._identify, "lang_pred STRING, score DOUBLE"
        )

    def _identify(self, column: pa.Array) -> pa.StructArray:
        if not self.languages:
            return texts.make_struct_array(
                lang_pred=pa.repeat(UNDETERMINED, len(column)),
                score=np.zeros(len(column)),
            )
        words = _words(column)
        mean_scores = (
            words.total(self._word_scores(words.distinct))
            / np.maximum(words.counts, 1)[:, None]
        )
        top_probs = 1 / np.exp(
            mean_scores - mean_scores.max(axis=1, keepdims=True)
        ).sum(axis=1)
        predictions = np.where(
            words.counts > 0, mean_scores.argmax(axis=1), len(self.languages)
        )
        names = pa.array([*self.languages, UNDETERMINED])
        return texts.make_struct_array(
            lang_pred=names.take(predictions),
            score=np.where(words.counts > 0, top_probs, 0.0),
        )

    def _word_scores(self, words: pa.Array) -> np.ndarray:
        """Return each word's mean log frequency per language, from the first backoff level with a matching feature."""
        scores = np.zeros((len(words), len(self.languages)))
        unseen = np.arange(len(words))
        for level in self.levels:
            if len(unseen):
                totals = level.total(words.take(unseen))
                is_known = totals[:, -1] > 0
                scores[unseen[is_known]] = totals[is_known, :-1] / totals[is_known, -1:]
                unseen = unseen[~is_known]
        return scores


def _words(column: pa.Array) -> Words:
    """Split each text into lowercased runs of letters and their combining marks.

    The regex runs only once per distinct whitespace-delimited chunk.
    """
    chunks = Words.split(column)
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(chunks.distinct), r"^\pM\PL*|[^\pL\pM]\PL*", " "
    )
    words = Words.split(normalized)
    counts = words.counts[chunks.codes]
    codes = words.codes[texts.concat_ranges(words.offsets[chunks.codes], counts)]
    return Words(
        words.distinct, codes, texts.lengths_to_offsets(counts)[chunks.offsets]
    )


def _features(words: pa.Array, order: int) -> pa.ListArray:
    """Return the character n-grams of each space-padded word, or the word itself for ``_WHOLE_WORD_ORDER``."""
    if order == _WHOLE_WORD_ORDER:
        return texts.make_list_array(words, np.arange(len(words) + 1))
    data, offsets = texts.strings_to_buffers(
        pc.binary_join_element_wise(" ", words.cast(pa.string()), " ", "")
    )
    char_offsets = texts.char_offsets(data)
    chars = texts.buffers_to_strings(data, char_offsets).cast(pa.string())
    word_offsets = np.searchsorted(char_offsets, offsets)
    counts = np.maximum(np.diff(word_offsets) - order + 1, 0)
    starts = texts.concat_ranges(word_offsets[:-1], counts)
    ngrams = pc.binary_join_element_wise(
        *(chars.take(starts + i) for i in range(order)), ""
    )
    return texts.make_list_array(ngrams, texts.lengths_to_offsets(counts))


def _frequencies(sample_df: DataFrame, orders: list[int]) -> DataFrame:
    """Compute the relative frequency (``share``) of each ``feature`` within its ``order`` and ``language``."""
    words_df = sample_df.mapInArrow(_count_words, "language INT, word STRING, n BIGINT")
    words_df = words_df.groupBy("language", "word").agg(F.sum("n").alias("n"))
    counts_df = words_df.mapInArrow(
        partial(_count_features, orders),
        "language INT, order INT, feature STRING, n BIGINT",
    )
    counts_df = materialize(
        counts_df.groupBy("language", "order", "feature").agg(F.sum("n").alias("n"))
    )
    totals_df = counts_df.groupBy("language", "order").agg(F.sum("n").alias("total"))
    # Safe to broadcast: the totals have at most MAX_LANGUAGES rows per order.
    joined_df = counts_df.join(broadcast(totals_df), ["language", "order"])
    return joined_df.selectExpr("* EXCEPT (n, total)", "n / total AS share")


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in texts.slice_batches(batches):
        words = _words(batch["text"])
        occurrences = pa.table(
            {
                "language": batch["language"].take(words.owners),
                "word": words.distinct.take(words.codes),
            }
        )
        yield from _sum_counts(
            occurrences.append_column("n", pa.repeat(1, len(occurrences)))
        )


def _count_features(
    orders: list[int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for order in orders:
            features = _features(batch["word"], order)
            rows = batch.select(["language", "n"]).take(features.value_parent_indices())
            keys = {
                "language": rows["language"],
                "order": np.full(len(rows), order, np.int32),
            }
            yield from _sum_counts(
                pa.table({**keys, "feature": features.flatten(), "n": rows["n"]})
            )


def _sum_counts(counts: pa.Table) -> list[pa.RecordBatch]:
    """Sum the last column, ``n``, grouped by all other columns."""
    sums = counts.group_by(counts.column_names[:-1], use_threads=False).aggregate(
        [("n", "sum")]
    )
    return sums.rename_columns(counts.column_names).to_batches()
