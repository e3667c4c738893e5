"""Shuffle large numeric arrays as binary blocks: one row per sender and bucket, not per value.

A Spark row's overhead is several times the size of a hash. Packing also lets the receiving task
work on plain arrays. The number of buckets scales with the input, so bucket size stays bounded.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from firmweave.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    text_bytes,
)


def partition_count(
    spark: SparkSession, total_size: int, max_partition_size: int
) -> int:
    """Return a partition count large enough to respect ``max_partition_size`` and use all cores."""
    return max(
        math.ceil(total_size / max_partition_size),
        spark.sparkContext.defaultParallelism,
    )


def pack_buckets(buckets: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Pack the columns into one row of binary blocks per ``bucket``. ``buckets`` must be sorted."""
    offsets = run_offsets(buckets)
    packed_columns = {
        name: to_binary_array(values.tobytes(), offsets * values.itemsize)
        for name, values in columns.items()
    }
    return pa.record_batch(
        {"bucket": buckets[offsets[:-1]].astype(np.int64), **packed_columns}
    )


def unpack_buckets(
    packed_column: pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a column of binary blocks into a ragged array."""
    data, offsets = text_bytes(packed_column.combine_chunks())
    return np.frombuffer(data, dtype), offsets // np.dtype(dtype).itemsize


def pack_flags(flags: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Pack flags into one bitmap per block delimited by ``offsets``, using one bit per value."""
    bit_positions, byte_offsets = _bit_positions(offsets)
    bits = np.zeros(8 * byte_offsets[-1], bool)
    bits[bit_positions] = flags
    return to_binary_array(np.packbits(bits), byte_offsets)


def unpack_flags(bitmaps: pa.ChunkedArray, buckets: np.ndarray) -> np.ndarray:
    """Return one flag per value packed for ``buckets``. ``bitmaps`` must be in bucket order."""
    bits = np.unpackbits(unpack_buckets(bitmaps, np.uint8)[0]).view(bool)
    return bits[_bit_positions(run_offsets(buckets))[0]]


def _bit_positions(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    byte_offsets = lengths_to_offsets((np.diff(offsets) + 7) // 8)
    return concat_ranges(8 * byte_offsets[:-1], np.diff(offsets)), byte_offsets
