"""Embedders that convert a text column to a vector column."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import ArrayLike
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, lower

from threadmill.functions.batches import slice_batches
from threadmill.functions.text import WORD_CHARACTERS
from threadmill.functions.vectors import VECTOR, matrix_to_list_array

Encoder = Callable[[list[str]], ArrayLike]


class Embedder(Protocol):
    """Maps texts to vectors of dimension ``width``. Null text yields a null vector."""

    width: int

    @property
    def label(self) -> str:
        """Model and dimension identifier stored with every vector. Vectors with different labels are never compared."""

    def embed(self, text: Column | str) -> Column:
        """Return a column with the embedding of each text."""


class EmbedderMismatch(RuntimeError):
    """Raised when stored vectors were produced by a different embedder than the current one."""


def require_same_embedder(stored_df: DataFrame, embedder: Embedder) -> None:
    """Raise unless ``embedder`` produced the stored rows. One row is enough to check, as writers never mix embedders."""
    row = stored_df.selectExpr("embedder").first()
    if row is not None and row.embedder != embedder.label:
        raise EmbedderMismatch(
            f"The saved vectors come from {row.embedder}, not from {embedder.label}."
        )


@dataclass(frozen=True)
class HashingEmbedder:
    """Signed feature hashing of a text's distinct words (Weinberger et al., ICML 2009).

    The first four bytes of a word's digest select the feature index, and the next bit selects the sign (+1 or
    -1). It needs no model and its arithmetic is exact, but it captures lexical rather than semantic similarity.
    """

    width: int = 1024
    digest: str = "md5"

    def __post_init__(self) -> None:
        if self.width < 1:
            raise ValueError("The width must be at least 1.")
        hashlib.new(self.digest)

    @property
    def label(self) -> str:
        return f"hashing-{self.digest}/{self.width}"

    def embed(self, text: Column | str) -> Column:
        @arrow_udf(VECTOR)
        def hash_words(texts: pa.Array) -> pa.Array:
            return self._vectors(texts)

        return hash_words(lower(text))

    def _vectors(self, texts: pa.Array) -> pa.Array:
        """Embed a batch in slices, since tokenized text uses many times more memory than raw text."""
        slices = list(slice_batches([texts])) or [texts]
        return pa.concat_arrays(
            [self._slice_vectors(batch_slice) for batch_slice in slices]
        )

    def _slice_vectors(self, texts: pa.Array) -> pa.Array:
        """Embed one slice, hashing each distinct word once rather than once per text."""
        tokens = pc.split_pattern_regex(texts, f"[^{WORD_CHARACTERS}]+")
        encoded = tokens.flatten().dictionary_encode()
        positions, signs = self._hash(encoded.dictionary)
        n_words = max(len(signs), 1)
        row_word_keys = (
            pc.list_parent_indices(tokens).to_numpy() * n_words
            + encoded.indices.to_numpy()
        )
        rows, word_ids = np.divmod(_distinct(row_word_keys), n_words)
        flat_indices, inverse = np.unique(
            rows * self.width + positions[word_ids], return_inverse=True
        )
        weights = np.bincount(inverse, signs[word_ids], len(flat_indices))
        rows, positions = np.divmod(flat_indices[weights != 0], self.width)
        offsets = np.searchsorted(rows, np.arange(len(texts) + 1)).astype(np.int32)
        field_arrays = [
            pa.ListArray.from_arrays(offsets, values)
            for values in (
                positions.astype(np.int32),
                weights[weights != 0].astype(np.float32),
            )
        ]
        return pa.StructArray.from_arrays(
            field_arrays, ["positions", "weights"], mask=texts.is_null()
        )

    def _hash(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's feature index and sign. Empty leading or trailing tokens from the split get sign 0."""
        hash_fn = getattr(hashlib, self.digest)
        digest_prefixes = b"".join(
            hash_fn(word).digest()[:5] for word in words.cast(pa.binary()).to_pylist()
        )
        fields = np.frombuffer(
            digest_prefixes, dtype=[("position", ">u4"), ("sign", "u1")]
        )
        signs = np.where(fields["sign"] < 128, 1, -1) * (
            pc.binary_length(words).to_numpy() > 0
        )
        return fields["position"].astype(np.int64) % self.width, signs


def _distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. On millions of integers, sorting is many times faster than ``np.unique``."""
    values = np.sort(values)
    return values[np.diff(values, prepend=-1) != 0]


@dataclass(frozen=True)
class ModelEmbedder:
    """Embedder backed by a user-supplied model.

    ``load`` runs once per task and returns a function that maps a list of texts to one vector per text. Vectors
    with the wrong dimension or non-finite components fail the job before anything is saved.
    """

    name: str
    width: int
    load: Callable[[], Encoder]
    batch_size: int = 256

    @property
    def label(self) -> str:
        return f"{self.name}/{self.width}"

    def embed(self, text: Column | str) -> Column:
        @arrow_udf(VECTOR)
        def run_model(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encode = self.load()
            for texts in batches:
                yield self._vectors(encode, texts)

        return run_model(text)

    def _vectors(self, encode: Encoder, texts: pa.Array) -> pa.Array:
        encoded = texts.dictionary_encode()
        distinct_texts = encoded.dictionary.to_pylist()
        embeddings = np.empty((len(distinct_texts), self.width), np.float32)
        for start in range(0, len(distinct_texts), self.batch_size):
            batch = distinct_texts[start : start + self.batch_size]
            vectors = np.asarray(encode(batch), np.float32)
            if (
                vectors.shape != (len(batch), self.width)
                or not np.isfinite(vectors).all()
            ):
                raise ValueError(
                    f"{self.name} must return {self.width} finite numbers per text, not {vectors.shape}."
                )
            embeddings[start : start + len(batch)] = vectors
        fields = [
            pa.nulls(len(texts), pa.list_(pa.int32())),
            matrix_to_list_array(embeddings).take(encoded.indices),
        ]
        return pa.StructArray.from_arrays(
            fields, ["positions", "weights"], mask=texts.is_null()
        )


DEFAULT_EMBEDDER = HashingEmbedder()
