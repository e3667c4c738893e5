"""Skew-aware joins that salt hot keys to keep partitions balanced.

Adaptive query execution splits a skewed join only by input size, and only when neither side is
an aggregate on the join key. Shared accounts and placeholder keys break both conditions, so hot
keys are detected here and split into tiles: each side is salted into slices, and each pair of a
left and a right slice (a tile) gets its own join key. No result rows are dropped or duplicated.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmweave.config import Limit
from firmweave.sources.scratch import materialize
from firmweave.sources.sizes import input_size_bytes, row_count_upper_bound

_TILE_COLUMNS = ["left_tile", "right_tile"]


def task_count(spark: SparkSession) -> int:
    """Return the task count for stages that cost far more than their input size suggests."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def repartition_if_small(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work.

    Large inputs already have enough partitions and are returned unchanged.
    """
    spark = rows.sparkSession
    if input_size_bytes(rows) > Limit.SMALL_INPUT_BYTES.of(spark):
        return rows
    return rows.repartition(spark.sparkContext.defaultParallelism, *keys)


def is_small(rows: DataFrame) -> bool:
    """Return whether ``rows`` is guaranteed to fit within the per-task row limit."""
    return row_count_upper_bound(rows) <= Limit.ROWS_PER_TASK.of(rows.sparkSession)


def broadcast_if_small(rows: DataFrame, row_count: int) -> DataFrame:
    """Mark a narrow table for broadcast unless ``row_count`` exceeds the broadcast limit."""
    return (
        F.broadcast(rows)
        if row_count <= Limit.BROADCAST_ROWS.of(rows.sparkSession)
        else rows
    )


@dataclass(frozen=True)
class Tiling:
    """Salting plan for a join: the hot values of ``keys`` and the slice count for each side.

    ``heavy`` is a materialized table of all ``heavy_count`` hot keys, broadcast if small enough.
    """

    keys: Sequence[str]
    heavy: DataFrame | None = None
    heavy_count: int = 0

    @classmethod
    def from_slices(cls, keys: Sequence[str], slice_counts: DataFrame) -> Tiling:
        """Build a tiling from fractional ``left_slices`` and ``right_slices`` per ``key_hash``."""
        return cls._of_stored(keys, _materialize_skewed_keys(slice_counts))

    @classmethod
    def _of_stored(cls, keys: Sequence[str], hot_keys: DataFrame) -> Tiling:
        count = row_count_upper_bound(hot_keys) and hot_keys.count()
        return cls(keys, hot_keys, count) if count else cls(keys)

    @classmethod
    def for_lookup(cls, rows: DataFrame, keys: Sequence[str]) -> Tiling:
        """Build a tiling for joining ``rows``, or any subset, to a table with few rows per key."""
        return cls.for_lookups(rows, keys)[0]

    @classmethod
    def for_lookups(cls, rows: DataFrame, *key_lists: Sequence[str]) -> list[Tiling]:
        """Build a :meth:`for_lookup` tiling for each key list, counting keys in a single pass."""
        if is_small(rows):
            return [cls(keys) for keys in key_lists]
        limit = Limit.ROWS_PER_TASK.of(rows.sparkSession)
        hashes = F.array([F.xxhash64(*keys) for keys in key_lists])
        hot_keys = _materialize_skewed_keys(
            rows.select(F.posexplode(hashes).alias("key_list", "key_hash"))
            .groupBy("key_list", "key_hash")
            .agg(
                F.expr(f"count(*) / {limit} AS left_slices"),
                F.expr("1 AS right_slices"),
            )
        )
        return [
            cls._of_stored(
                keys, hot_keys.filter(f"key_list = {index}").drop("key_list")
            )
            for index, keys in enumerate(key_lists)
        ]

    @classmethod
    def for_pairs(
        cls, left: DataFrame, right: DataFrame, keys: Sequence[str], limit: int
    ) -> Tiling:
        """Build a tiling for a many-to-many inner join, with at most ``limit`` pairs per tile."""

        def slice_count(side: str, other_side: str) -> Column:
            """Size slices for square tiles, or larger when the other side has few rows."""
            other_rows_per_tile = f"least(greatest(count_if(side = '{other_side}'), 1), {math.isqrt(limit)})"
            return F.expr(
                f"count_if(side = '{side}') / {limit} * {other_rows_per_tile} AS {side}_slices"
            )

        key_hash = f"xxhash64({', '.join(keys)}) AS key_hash"
        combined = left.selectExpr(key_hash, "'left' AS side").union(
            right.selectExpr(key_hash, "'right' AS side")
        )
        slice_counts = combined.groupBy("key_hash").agg(
            slice_count("left", "right"), slice_count("right", "left")
        )
        return cls.from_slices(keys, slice_counts)

    @property
    def is_needed(self) -> bool:
        return self.heavy is not None

    def join(self, left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
        """Join on the keys. Lookup tilings also support left, semi and anti joins."""
        if not self.is_needed:
            return left.join(right, list(self.keys), how)
        left, right, tile_keys = self.cut(left, right)
        return left.join(right.hint("merge"), tile_keys, how).drop(*_TILE_COLUMNS)

    def cut(
        self, left: DataFrame, right: DataFrame
    ) -> tuple[DataFrame, DataFrame, list[str]]:
        """Repartition both sides by tile and return them with the tile key columns."""
        if not self.is_needed:
            return (
                left.repartition(*self.keys),
                right.repartition(*self.keys),
                list(self.keys),
            )
        tile_keys = [*self.keys, *_TILE_COLUMNS]
        num_partitions = task_count(left.sparkSession)
        return (
            self._tiled(left, "left", "right").repartition(num_partitions, *tile_keys),
            self._tiled(right, "right", "left").repartition(num_partitions, *tile_keys),
            tile_keys,
        )

    def cut_stacked(self, rows: DataFrame, is_left: str) -> tuple[DataFrame, list[str]]:
        """Replicate a union of both sides across tiles and return it with the tile key columns."""
        if not self.is_needed:
            return rows, list(self.keys)
        left = self._tiled(rows.filter(is_left), "left", "right")
        right = self._tiled(rows.filter(f"NOT {is_left}"), "right", "left")
        return left.unionByName(right), [*self.keys, *_TILE_COLUMNS]

    def filter(self, rows: DataFrame, others: DataFrame, how: str) -> DataFrame:
        """Semi or anti join ``rows`` to ``others``.

        Assumes no key is more frequent in ``others`` than in the table the tiling was built from.
        """
        keys = others.select(*self.keys)
        return self.join(rows, keys.distinct() if self.is_needed else keys, how)

    def cluster(self, rows: DataFrame) -> DataFrame:
        """Repartition by the keys so later steps share one shuffle, unless there are hot keys."""
        return rows if self.is_needed else rows.repartition(*self.keys)

    def heavy_rows(self, rows: DataFrame) -> DataFrame:
        """Return the rows that have a hot key."""
        return self._join_heavy(rows, "semi")

    def _join_heavy(self, rows: DataFrame, how: str) -> DataFrame:
        hot_keys = broadcast_if_small(self.heavy, self.heavy_count)
        return rows.join(hot_keys, F.xxhash64(*self.keys) == F.col("key_hash"), how)

    def _tiled(self, rows: DataFrame, side: str, other_side: str) -> DataFrame:
        # Salting with the partition id also spreads exact duplicates. Unlike a random salt, it
        # does not depend on row order, so a retried task assigns each row to the same slice.
        salt = F.xxhash64(F.spark_partition_id(), *rows.columns)
        return self._join_heavy(rows, "left").select(
            *rows.columns,
            F.pmod(salt, F.expr(f"coalesce({side}_slices, 1)"))
            .cast("int")
            .alias(f"{side}_tile"),
            F.expr(
                f"explode(sequence(0, coalesce({other_side}_slices, 1) - 1)) AS {other_side}_tile"
            ),
        )


def _materialize_skewed_keys(slice_counts: DataFrame) -> DataFrame:
    """Round the slice counts up and materialize the keys that need more than one slice."""
    rounded = {
        n: F.expr(f"int(greatest(ceil({n}), 1))")
        for n in ("left_slices", "right_slices")
    }
    hot_keys = slice_counts.withColumns(rounded).filter(
        "left_slices > 1 OR right_slices > 1"
    )
    return materialize(hot_keys, "heavy-keys")


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows``, which may be skewed on a key or on null, to a table with few rows per key."""
    if is_small(rows):
        return rows.join(lookup, list(keys), how)
    spark = rows.sparkSession
    within_row_limit = row_count_upper_bound(lookup) <= Limit.LOOKUP_ROWS.of(spark)
    if within_row_limit and input_size_bytes(lookup) <= Limit.BROADCAST_BYTES.of(spark):
        return rows.join(F.broadcast(lookup), list(keys), how)
    return Tiling.for_lookup(rows, keys).join(rows, lookup, how)


def rows_in(rows: DataFrame, others: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key occurs in ``others`` (semi join)."""
    return lookup_join(rows, _select_keys(others, keys), keys, "semi").selectExpr(
        *rows.columns
    )


def rows_not_in(rows: DataFrame, others: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key is null or does not occur in ``others`` (anti join)."""
    return lookup_join(rows, _select_keys(others, keys), keys, "anti").selectExpr(
        *rows.columns
    )


def _select_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return rows.select(*keys) if is_small(rows) else rows.select(*keys).distinct()


def many_to_many_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    tile_limit: Limit = Limit.ROWS_PER_TASK,
) -> DataFrame:
    """Run a many-to-many inner join. Always checks for skew, as even small inputs can fan out."""
    return Tiling.for_pairs(left, right, keys, tile_limit.of(left.sparkSession)).join(
        left, right
    )


def detail_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join on a key that is usually near-unique but may be skewed on either side."""
    if is_small(left) and is_small(right):
        return left.join(right, list(keys))
    return many_to_many_join(left, right, keys)
