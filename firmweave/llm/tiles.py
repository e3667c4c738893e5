"""Pairwise comparison within groups, with bounded task sizes and no materialized pair rows.

Members are (``group``, ``id``, ``weight``) rows. A group too large for one task is hash-partitioned
into slices. A tile compares either one slice with itself or two slices with each other. Pairs exist
only as array indices inside the task that processes their tile.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmweave.llm.arrays import parent_indices, row_sums, run_offsets
from firmweave.operators.skew import task_count

# The side of the comparison a row is on. WITHIN marks a slice compared with itself.
WITHIN, LEFT, RIGHT = 0, 1, 2

_TILE_KEY = ["group", "left_slice", "right_slice"]
_BATCH_BYTES = 2 << 20


def slice_count(capacity: int) -> Column:
    """Return an aggregate for the slice count that caps slice weight at roughly ``capacity``."""
    return F.least(F.ceil(F.sum("weight") / capacity), F.count("*")).cast("int")


def assign_slice(num_slices_col: str) -> Column:
    """Assign each member to a slice by id hash, which is deterministic across task retries."""
    return F.pmod(F.xxhash64("id"), F.col(num_slices_col)).cast("int")


def all_slice_ids(num_slices_col: str) -> Column:
    """Return an array column of all slice ids."""
    return F.sequence(F.lit(0), F.col(num_slices_col) - 1)


def triangle_tiles(members: DataFrame) -> DataFrame:
    """Build tiles covering each pair in a group exactly once. ``slices`` holds the slice count."""
    own_slice = assign_slice("slices")
    other_slice = F.col("other_slice")
    return members.withColumn("other_slice", F.explode(all_slice_ids("slices"))).select(
        *members.columns,
        F.least(own_slice, other_slice).alias("left_slice"),
        F.greatest(own_slice, other_slice).alias("right_slice"),
        F.when(own_slice < other_slice, LEFT)
        .when(own_slice > other_slice, RIGHT)
        .otherwise(WITHIN)
        .alias("side"),
    )


def probe_tiles(members: DataFrame, is_probe: Column) -> DataFrame:
    """Build tiles that pair each probe exactly once with every group member, including itself.

    ``probe_slices`` and ``slices`` hold the slice counts for a group's probes and members.
    """
    sides = F.when(is_probe, F.lit([LEFT, RIGHT])).otherwise(F.lit([RIGHT]))

    def explode_slices(side: int, num_slices_col: str) -> Column:
        own_slice = F.when(F.col("side") == side, F.array(assign_slice(num_slices_col)))
        return F.explode(own_slice.otherwise(all_slice_ids(num_slices_col)))

    return (
        members.withColumn("side", F.explode(sides))
        .withColumn("left_slice", explode_slices(LEFT, "probe_slices"))
        .withColumn("right_slice", explode_slices(RIGHT, "slices"))
    )


def map_tiles(
    tiled_df: DataFrame,
    compare: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``compare`` to batches of complete tiles, with each tile sorted by side and id."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for tiles in _rebatch_by_tile(batches):
            yield from compare(tiles)

    partitioned_df = tiled_df.repartition(task_count(tiled_df.sparkSession), *_TILE_KEY)
    return partitioned_df.sortWithinPartitions(*_TILE_KEY, "side", "id").mapInArrow(
        process_partition, schema
    )


def tile_pairs(tiles: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (left, right) row indices to compare, with at most one pair per left row per step."""
    offsets = _tile_offsets(tiles)
    side = tiles["side"].to_numpy()
    left = np.flatnonzero(side != RIGHT)
    tile = parent_indices(offsets)[left]
    first_right = offsets[:-1] + row_sums(side == LEFT, offsets)
    right = np.where(side[left] == LEFT, first_right[tile], left + 1)
    ends = offsets[tile + 1]
    while (in_bounds := right < ends).any():
        left = left[in_bounds]
        right = right[in_bounds]
        ends = ends[in_bounds]
        yield left, right
        right = right + 1


def _tile_offsets(batch: pa.RecordBatch) -> np.ndarray:
    return run_offsets(
        *(batch[name].to_numpy(zero_copy_only=False) for name in _TILE_KEY)
    )


def _rebatch_by_tile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted input into small batches aligned to tile boundaries."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        chunk_size = max(1, batch.num_rows * _BATCH_BYTES // max(batch.nbytes, 1))
        for start in range(0, batch.num_rows, chunk_size):
            rows = pa.concat_batches([*pending, batch.slice(start, chunk_size)])
            last_tile_start = _tile_offsets(rows)[-2]
            pending = [rows.slice(last_tile_start)]
            if last_tile_start:
                yield rows.slice(0, last_tile_start)
    yield from pending
