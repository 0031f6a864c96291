"""Split and regroup Arrow batches to limit per-task memory usage."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc

# A task's working memory can reach 100x this size, or 100x its largest row if that is bigger.
SLICE_BYTES = 3 << 19


def slice_batches[Rows: (pa.Array, pa.RecordBatch)](
    batches: Iterable[Rows], max_bytes: int = SLICE_BYTES
) -> Iterator[Rows]:
    """Split batches on row boundaries into slices of at most ``max_bytes``. An oversized row gets its own slice."""
    for batch in batches:
        if len(batch) > 1 and batch.nbytes > max_bytes:
            yield from slice_batches(
                [batch.slice(0, len(batch) // 2), batch.slice(len(batch) // 2)],
                max_bytes,
            )
        elif len(batch):
            yield batch


def group_consecutive_rows(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[tuple[Any, Iterator[pa.RecordBatch]]]:
    """Group consecutive rows with the same value in ``column`` into ``(value, batches)`` pairs."""
    runs = (
        batch[start:end]
        for batch in batches
        for start, end in pairwise(
            [0, *pc.run_end_encode(batch[column]).run_ends.to_pylist()]
        )
    )
    return groupby(runs, lambda run: run[column][0].as_py())


def in_blocks(
    batches: Iterable[pa.RecordBatch], n_rows: int
) -> Iterator[pa.RecordBatch]:
    """Regroup batches into blocks of ``n_rows``. The last one may be shorter."""
    buffer, remaining = [], n_rows
    for batch in batches:
        while len(batch) >= remaining:
            block = pa.concat_batches([*buffer, batch[:remaining]])
            batch = batch[remaining:]
            buffer = []
            remaining = n_rows
            yield block
        buffer.append(batch)
        remaining -= len(batch)
    if remaining < n_rows:
        yield pa.concat_batches(buffer)
