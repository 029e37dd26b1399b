"""Shuffle large numbers of small records as packed blocks instead of one Spark row per record.

Records are the columns of a matrix of non-negative integers. The first row holds each record's destination bucket,
and the second holds its sort key, which is delta-encoded.

If every task sent a block to every bucket, blocks would shrink to single records as the data grew. Each task's
fan-out is therefore bounded, and each shuffle stage routes on one more digit of the destination. Three stages can
address sixteen million buckets.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from changewell.llm.arrays import is_run_start

BLOCK_SCHEMA = "bucket int, size int, records binary"
_BLOCK_ARROW_SCHEMA = pa.schema(
    {"bucket": pa.int32(), "size": pa.int32(), "records": pa.binary()}
)

MOST_BLOCKS_PER_SENDER = 256

# Takes all records in a bucket and the bucket id, and returns the output rows.
BucketReducer = Callable[[np.ndarray, int], pa.Table]


@dataclass(frozen=True)
class PackedShuffle:
    """A multi-stage shuffle whose bucket ids have ``digits`` digits in base ``radix``."""

    radix: int
    digits: int

    @classmethod
    def over(cls, min_buckets: int) -> "PackedShuffle":
        digits = max(1, math.ceil(math.log(min_buckets, MOST_BLOCKS_PER_SENDER)))
        return cls(math.ceil(min_buckets ** (1 / digits)), digits)

    @property
    def buckets(self) -> int:
        return self.radix**self.digits

    def blocks(
        self, records: np.ndarray, source_bucket: int, digit: int = 0
    ) -> pa.Table:
        """Pack the records into rows of :data:`BLOCK_SCHEMA`.

        ``source_bucket`` can be any bucket, but callers should spread their tasks across all buckets.
        """
        stride = self.radix**digit
        target_digits = (records[0] // stride % self.radix).astype(np.uint16)
        order = np.argsort(records[1], kind="stable")
        order = order[np.argsort(target_digits[order], kind="stable")]
        bounds = [*np.flatnonzero(is_run_start(target_digits[order])), len(order)]
        source_digit = source_bucket // stride % self.radix
        blocks = [
            {
                "bucket": source_bucket
                + (int(target_digits[order[start]]) - source_digit) * stride,
                "size": end - start,
                "records": _pack(records.take(order[start:end], axis=1)),
            }
            for start, end in zip(bounds, bounds[1:])
        ]
        return pa.Table.from_pylist(blocks, _BLOCK_ARROW_SCHEMA)

    def deliver(
        self, blocks: DataFrame, reducer: BucketReducer, schema: str
    ) -> DataFrame:
        """Shuffle records to their destination buckets and apply ``reducer`` to each, returning rows of ``schema``."""
        for digit in range(1, self.digits):
            blocks = self._by_bucket(
                blocks, partial(self.blocks, digit=digit), BLOCK_SCHEMA
            )
        return self._by_bucket(blocks, reducer, schema)

    def _by_bucket(
        self, blocks: DataFrame, reducer: BucketReducer, schema: str
    ) -> DataFrame:
        def reduce_bucket(bucket_blocks: pa.Table) -> pa.Table:
            records = np.hstack(
                [
                    _unpack(block["records"], block["size"])
                    for block in bucket_blocks.to_pylist()
                ]
            )
            return reducer(records, bucket_blocks["bucket"][0].as_py())

        return (
            blocks.repartitionById(self.buckets, "bucket")
            .groupBy("bucket")
            .applyInArrow(reduce_bucket, schema)
        )


def _pack(records: np.ndarray) -> bytes:
    """Serialise the records as byte planes, which compress well, omitting planes that are all zeros."""
    records[1] = np.diff(records[1], prepend=0)
    plane_mask = np.bitwise_or.reduce(records, axis=1).view(np.uint8) > 0
    field_idx, byte_idx = np.divmod(np.flatnonzero(plane_mask), 8)
    planes = records.view(np.uint8).reshape(len(records), -1, 8)[field_idx, :, byte_idx]
    return bytes([len(records), *np.packbits(plane_mask)]) + pa.compress(
        planes.tobytes(), "zstd", asbytes=True
    )


def _unpack(packed: bytes, size: int) -> np.ndarray:
    n_fields = packed[0]
    field_idx, byte_idx = np.divmod(
        np.flatnonzero(np.unpackbits(np.frombuffer(packed, np.uint8, n_fields, 1))), 8
    )
    planes = np.frombuffer(
        pa.decompress(packed[1 + n_fields :], len(field_idx) * size, "zstd"), np.uint8
    )
    records = np.zeros((n_fields, size), np.int64)
    records.view(np.uint8).reshape(n_fields, size, 8)[field_idx, :, byte_idx] = (
        planes.reshape(len(field_idx), size)
    )
    records[1] = np.cumsum(records[1])
    return records
