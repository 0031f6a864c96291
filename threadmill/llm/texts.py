"""Helpers for applying Python functions to text columns in size-bounded batches, once per distinct word of a batch."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.types import StructType

from threadmill.functions.batches import slice_batches
from threadmill.llm.joins import unused_column_name


def sliced_udf(
    func: Callable[[pa.Array], pa.Array], data_type: str | StructType
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to size-bounded slices of its input column."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(func, slice_batches(batches))

    return arrow_udf(apply, data_type)


def with_fields(
    docs: DataFrame, func: Callable[[pa.Array], pa.StructArray], schema_ddl: str
) -> DataFrame:
    """Add the struct fields that ``func`` computes from ``text`` as columns, overwriting any with the same names."""
    schema = StructType.fromDDL(schema_ddl)
    result_col = unused_column_name(docs)
    # Mark the UDF nondeterministic so Spark does not evaluate it again for a filter on one of its fields.
    result_df = docs.withColumn(
        result_col, sliced_udf(func, schema).asNondeterministic()("text")
    )
    return result_df.withColumns(
        {name: col(result_col)[name] for name in schema.names}
    ).drop(result_col)


def make_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def strings_to_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and their ``len + 1`` offsets. Nulls are treated as empty."""
    values = strings.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def buffers_to_strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array without copying ``data``. The inverse of ``strings_to_buffers``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets delimiting runs of consecutive rows with equal keys."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return np.flatnonzero(is_boundary)


def char_offsets(data: np.ndarray) -> np.ndarray:
    """Return the byte offsets of the character boundaries in UTF-8 data."""
    return np.flatnonzero(np.append(data & 0xC0 != 0x80, True))


def make_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type | None = None
) -> np.ndarray:
    """Sum the rows of ``values`` between consecutive offsets. Empty segments sum to zero."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype or values.dtype)
    nonempty_idx = np.flatnonzero(np.diff(offsets))
    sums[nonempty_idx] = np.add.reduceat(
        values, offsets[nonempty_idx], dtype=sums.dtype
    )
    return sums


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a batch. The words of text ``i`` are ``distinct[codes[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> Words:
        """Split on Unicode whitespace. A null text has no words."""
        return cls.of(pc.utf8_split_whitespace(texts.fill_null("")))

    @classmethod
    def of(cls, word_lists: pa.ListArray) -> Words:
        """Build from one list of words per text, dropping empty words."""
        words = word_lists.flatten()
        offsets = lengths_to_offsets(word_lists.value_lengths().to_numpy())
        is_nonempty = pc.binary_length(words).to_numpy() > 0
        if not is_nonempty.all():
            words = words.filter(is_nonempty)
            offsets = lengths_to_offsets(is_nonempty)[offsets]
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def total(self, word_values: np.ndarray) -> np.ndarray:
        """Sum ``word_values``, which has one row per distinct word, over the words of each text."""
        return np.column_stack(
            [
                segment_sums(column[self.codes], self.offsets)
                for column in word_values.T.copy()
            ]
        )
