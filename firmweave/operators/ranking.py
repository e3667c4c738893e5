"""Skew-safe window operations per key: top-N rows, latest rows and ordered sequences."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmweave.operators.skew import Tiling, broadcast_if_small, task_count
from firmweave.sources.scratch import materialize

Order = Sequence[Column | str]


def top_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Order,
    count: int = 1,
    rank: str | None = None,
) -> DataFrame:
    """Return the first ``count`` rows per key, with the row number in column ``rank`` if given.

    Spark also applies the limit before the shuffle, so a hot key shuffles at most ``count`` rows
    from each input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    top_rows = rows.withColumn(rank or "_rank", row_number).filter(
        f"{rank or '_rank'} <= {count}"
    )
    return top_rows if rank else top_rows.drop("_rank")


def get_latest_rows(
    rows: DataFrame, key: str, time: str, lookup: DataFrame | None = None
) -> DataFrame:
    """Return all rows at each key's latest time, keeping duplicates but no null keys or times.

    Each input partition shuffles only its own latest rows. For a hot key these could still overload
    a task, so they are first filtered to the key's latest time and then salted by partition id.
    If given, ``lookup`` must have at most one row per key and is left-joined to the result.
    """
    valid_rows = rows.filter(f"{key} IS NOT NULL AND {time} IS NOT NULL")
    tiling = Tiling.for_lookup(valid_rows, [key])
    partition_cols = [key]
    if tiling.is_needed:
        max_times = (
            tiling.heavy_rows(valid_rows)
            .groupBy(key)
            .agg(F.max(time).alias("greatest_time"))
        )
        valid_rows = (
            valid_rows.join(
                broadcast_if_small(max_times, tiling.heavy_count), key, "left"
            )
            .filter(f"greatest_time IS NULL OR {time} = greatest_time")
            .selectExpr(
                "*", "if(greatest_time IS NULL, 0, spark_partition_id()) AS slice"
            )
        )
        partition_cols = [key, "slice"]
    rank = F.rank().over(Window.partitionBy(partition_cols).orderBy(F.desc(time)))
    latest = (
        valid_rows.withColumn("_rank", rank)
        .filter("_rank = 1")
        .selectExpr(*rows.columns)
    )
    return latest if lookup is None else tiling.join(latest, lookup, "left")


def latest_rows(rows: DataFrame, key: str, time: str) -> DataFrame:
    """Return the rows at each key's latest time, dropping exact duplicates but keeping ties."""
    return get_latest_rows(rows, key, time).distinct()


def with_sequence_columns(
    rows: DataFrame,
    keys: Sequence[str],
    order: Order,
    step: str = "1",
    carry: str = "true",
) -> DataFrame:
    """Add running sum, lag and lead columns per key. ``order`` must be a total ordering.

    ``position`` is the running sum of the expression ``step``. ``previous`` and ``following`` are
    the lag and lead of the expression ``carry``, which must never be null. If a key has too many
    rows for one task, the rows are range-partitioned, windowed per range, and then corrected
    across range boundaries using one summary row per key and range.
    """
    if not Tiling.for_lookup(rows, keys).is_needed:
        return _apply_sequence_window(rows, keys, order, step, carry)

    partitioned = rows.repartitionByRange(task_count(rows.sparkSession), *keys, *order)
    range_keys = [*keys, "range_no"]
    ranges = materialize(
        partitioned.withColumn("range_no", F.spark_partition_id()), "ranges"
    )
    windowed = _apply_sequence_window(ranges, range_keys, order, step, carry)

    cross_range_window = Window.partitionBy(*keys).orderBy("range_no")
    boundaries = (
        windowed.groupBy(*range_keys)
        .agg(
            F.expr(f"sum({step}) AS steps"),
            F.expr(f"max(if(previous IS NULL, {carry}, NULL)) AS head"),
            F.expr(f"max(if(following IS NULL, {carry}, NULL)) AS tail"),
        )
        .select(
            *range_keys,
            (F.sum("steps").over(cross_range_window) - F.col("steps")).alias(
                "steps_before"
            ),
            F.lag("tail").over(cross_range_window).alias("tail_before"),
            F.lead("head").over(cross_range_window).alias("head_after"),
        )
    )
    return windowed.join(boundaries, range_keys).selectExpr(
        *rows.columns,
        "steps_before + position AS position",
        "coalesce(previous, tail_before) AS previous",
        "coalesce(following, head_after) AS following",
    )


def _apply_sequence_window(
    rows: DataFrame, keys: Sequence[str], order: Order, step: str, carry: str
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order)
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.select(
        "*",
        F.sum(F.expr(step)).over(cumulative_window).alias("position"),
        F.lag(F.expr(carry)).over(window).alias("previous"),
        F.lead(F.expr(carry)).over(window).alias("following"),
    )
