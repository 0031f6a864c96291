"""Group large volumes of small integer records by key, packing thousands into each shuffled Spark row."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame

from threadmill.llm.texts import run_offsets
from threadmill.session import get_shuffle_partitions

PACKED_SCHEMA = "bucket INT, records BINARY"


@dataclass(frozen=True)
class PackedShuffle:
    """Hash-partitions integer records into buckets and shuffles them as compressed blocks.

    Records are the columns of a matrix with ``n_fields`` rows. ``keys`` maps each to a uniformly distributed integer.

    Each task writes to at most ``fan_out`` buckets, so blocks stay large regardless of corpus size. With more
    buckets than that, the shuffle takes several rounds, each resolving more leading digits of the bucket id.
    """

    n_fields: int
    keys: Callable[[np.ndarray], np.ndarray]
    n_buckets: int
    fan_out: int

    def send(self, records: np.ndarray) -> pa.Table:
        """Pack ``records`` into ``PACKED_SCHEMA`` rows. Must be called inside a Spark task."""
        return self._pack(self._strides()[0], TaskContext.get().partitionId(), records)

    def receive(
        self, packed_df: DataFrame, func: Callable[[np.ndarray], pa.Table], schema: str
    ) -> DataFrame:
        """Shuffle records to their final buckets and apply ``func`` to all the records of each bucket."""
        for stride in self._strides()[1:]:
            packed_df = self._per_bucket(
                packed_df, partial(self._pack, stride), PACKED_SCHEMA
            )
        return self._per_bucket(packed_df, lambda _, records: func(records), schema)

    def _strides(self) -> list[int]:
        """Return the size of a record's candidate bucket range after each shuffle round."""
        n_rounds = next(n for n in count(1) if self.fan_out**n >= self.n_buckets)
        radix = next(radix for radix in count(1) if radix**n_rounds >= self.n_buckets)
        return [radix**exponent for exponent in reversed(range(n_rounds))]

    def _pack(
        self, stride: int, source_partition: int, records: np.ndarray
    ) -> pa.Table:
        """Compress ``records`` into one block per destination bucket.

        The bucket chosen within a range depends only on ``source_partition``, so task retries are deterministic.
        """
        range_ids = (self.keys(records) % self.n_buckets // stride).astype(
            np.min_scalar_type(self.n_buckets)
        )
        order = np.argsort(range_ids, kind="stable")
        offsets = run_offsets(range_ids[order])
        compress = zstandard.ZstdCompressor(level=1).compress
        blocks = [
            compress(np.take(records, indices, axis=1).tobytes())
            for indices in np.split(order, offsets)[1:-1]
        ]
        buckets = (
            range_ids[order[offsets[:-1]]].astype(np.int64) * stride
            + source_partition % stride
        )
        return pa.table(
            {
                "bucket": buckets.astype(np.int32),
                "records": pa.array(blocks, pa.binary()),
            }
        )

    def _per_bucket(
        self,
        packed_df: DataFrame,
        func: Callable[[int, np.ndarray], pa.Table],
        schema: str,
    ) -> DataFrame:
        def process_bucket(bucket: pa.Table) -> pa.Table:
            decompressed = map(
                zstandard.ZstdDecompressor().decompress, bucket["records"].to_pylist()
            )
            records = np.hstack(
                [
                    np.frombuffer(data, np.int64).reshape(self.n_fields, -1)
                    for data in decompressed
                ]
            )
            return func(bucket["bucket"][0].as_py(), records)

        # Assign buckets to tasks round-robin. There are only a few large buckets, so hashing would cause skew.
        n_tasks = min(
            self.n_buckets, 4 * get_shuffle_partitions(packed_df.sparkSession)
        )
        return (
            packed_df.repartitionById(n_tasks, "bucket")
            .groupBy("bucket")
            .applyInArrow(process_bucket, schema)
        )
