"""The vector column type and its helpers.

A vector is ``STRUCT<positions, weights>``. A sparse vector stores its non-zero components by ascending
position; a dense vector has null ``positions`` and stores all components in ``weights``.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

VECTOR = "STRUCT<positions: ARRAY<INT>, weights: ARRAY<FLOAT>>"


def dense_vector(components: str) -> str:
    """Return SQL that builds a dense vector from an array of components."""
    return f"CAST(struct(NULL, {components}) AS {VECTOR})"


def is_valid_vector(components: str, n_dims: int) -> str:
    """Return SQL that checks whether an array has exactly ``n_dims`` components, all finite."""
    # Searching for NaN returns null if the array contains a null, so this rejects both without a per-element loop.
    is_complete = f"array_size({components}) = {n_dims} AND NOT array_contains({components}, float('NaN'))"
    return f"{is_complete} AND greatest(array_max({components}), -array_min({components})) < float('Infinity')"


def norm_sq(vector: str) -> str:
    """Return SQL for a vector's squared L2 norm."""
    return f"aggregate({vector}.weights, 0D, (total, x) -> total + double(x) * x)"


def format_sparse_vector(vector: str) -> str:
    """Return SQL that formats an integer-valued sparse vector as a string, such as ``7:-1,512:2``."""
    return f"array_join(zip_with({vector}.positions, {vector}.weights, (p, x) -> concat(p, ':', bigint(x))), ',')"


def to_dense_array(vector: Column | str, n_dims: int) -> Column:
    """Convert a vector to a dense array of ``n_dims`` components."""

    @arrow_udf("array<float>")
    def densify(vectors: pa.Array) -> pa.Array:
        return matrix_to_list_array(
            VectorBlock.of(vectors).matrix(n_dims, np.float32), vectors.is_null()
        )

    return densify(vector)


def matrix_to_list_array(
    matrix: np.ndarray, null_mask: pa.Array | None = None
) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel(), mask=null_mask)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    return np.arange(lengths.sum()) + np.repeat(
        starts + lengths - np.cumsum(lengths), lengths
    )


@dataclass(frozen=True)
class VectorBlock:
    """A batch of vectors stored in flat, CSR-style NumPy arrays. Vector ``i`` starts at ``offsets[i]``."""

    offsets: np.ndarray
    positions: np.ndarray | None
    weights: np.ndarray

    @classmethod
    def of(cls, vectors: pa.Array) -> VectorBlock:
        """Build a block from an Arrow column. Null vectors have no components."""
        positions, weights = vectors.flatten()
        offsets = np.concatenate(
            [[0], np.cumsum(pc.list_value_length(weights).fill_null(0).to_numpy())]
        )
        is_dense = positions.null_count > vectors.null_count
        return cls(
            offsets,
            None if is_dense else positions.flatten().to_numpy(),
            weights.flatten().to_numpy().astype(float),
        )

    @property
    def size(self) -> int:
        return len(self.offsets) - 1

    @property
    def is_dense(self) -> bool:
        return self.positions is None

    @cached_property
    def rows(self) -> np.ndarray:
        """The row index of each stored component."""
        return np.repeat(np.arange(self.size), np.diff(self.offsets))

    @cached_property
    def vocabulary(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The unique positions of a sparse block, with their inverse indices and counts."""
        return np.unique(self.positions, return_inverse=True, return_counts=True)

    def columns(self) -> np.ndarray:
        """Return the column index of each stored component."""
        return (
            np.arange(len(self.rows)) - self.offsets[self.rows]
            if self.is_dense
            else self.positions
        )

    def norms_sq(self) -> np.ndarray:
        """Return squared L2 norms, replacing 0 with 1 so that a zero vector always scores 0."""
        norms = np.zeros(self.size)
        non_empty = self.offsets[1:] > self.offsets[:-1]
        norms[non_empty] = np.add.reduceat(
            self.weights**2, self.offsets[:-1][non_empty]
        )
        return np.where(norms > 0, norms, 1.0)

    def scaled(self, factors: np.ndarray) -> VectorBlock:
        """Return a new block with each vector multiplied by its factor."""
        return VectorBlock(
            self.offsets,
            self.positions,
            self.weights * np.repeat(factors, np.diff(self.offsets)),
        )

    def scaled_to_unit(self) -> VectorBlock:
        return self.scaled(1 / np.sqrt(self.norms_sq()))

    def matrix(self, n_dims: int, dtype: type = np.float64) -> np.ndarray:
        """Return a dense matrix with one row per vector. Null vectors become rows of zeros."""
        matrix = np.zeros((self.size, n_dims), dtype)
        if self.is_dense:
            matrix[np.diff(self.offsets) > 0] = self.weights.reshape(-1, n_dims)
        else:
            matrix[self.rows, self.positions] = self.weights
        return matrix
