"""Aggregation helpers shared by several reports."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmweave.operators.ranking import top_per_key
from firmweave.operators.skew import detail_join, lookup_join
from firmweave.sources.scratch import materialize


def fill_missing_counts(
    counts: DataFrame, column: str, values: Iterable[int | str]
) -> DataFrame:
    """Return one row of ``counts`` for each of ``values``, filling missing counts with zero."""
    expected_values = counts.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(values))).alias(column)
    )
    return expected_values.join(counts, column, "left").fillna(0)


def summarize_set_unions(
    group_sets: DataFrame,
    members: DataFrame,
    group_by: Sequence[str],
    key: Sequence[str],
    member_column: str,
) -> DataFrame:
    """Summarize the union of each group's sets without building the full union.

    ``group_sets`` has distinct (group, key) rows and ``members`` has distinct (key, member) rows.
    The result has the union's ``size``, its minimum member (``least``) and an order-independent
    ``digest``. Each set is aggregated once; only a group's smaller sets are expanded, to find
    members missing from its largest set. The cost of a very large set shared by many groups is
    therefore linear in its size rather than quadratic.
    """
    aggregations = [
        F.count("*").alias("size"),
        F.min(member_column).alias("least"),
        F.bit_xor(F.xxhash64(member_column)).alias("digest"),
    ]
    set_stats = members.groupBy(*key).agg(*aggregations)
    group_set_stats = materialize(
        lookup_join(group_sets, set_stats, key, "inner"), "held-sets"
    )
    largest_sets = top_per_key(group_set_stats, group_by, [F.desc("size"), *key])
    smaller_sets = lookup_join(
        group_set_stats.select(*group_by, *key),
        largest_sets.select(*group_by, F.struct(*key).alias("largest")),
        group_by,
    ).filter(F.struct(*key) != F.col("largest"))
    extra_member_stats = (
        detail_join(materialize(smaller_sets, "smaller-sets"), members, key)
        .select(*group_by, "largest.*", member_column)
        .distinct()
        .join(members, [*key, member_column], "anti")
        .groupBy(*group_by)
        .agg(*aggregations)
    )
    return (
        extra_member_stats.unionByName(largest_sets.drop(*key))
        .groupBy(*group_by)
        .agg(
            F.sum("size").alias("size"),
            F.min("least").alias("least"),
            F.bit_xor("digest").alias("digest"),
        )
    )
