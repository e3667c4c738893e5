"""Single-pass profiling with mergeable sketches, for pre-run sizing and post-run monitoring."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmweave.functions.dates import utc_month
from firmweave.functions.text import is_usable_key, normalized_key
from firmweave.operators.summaries import fill_missing_counts
from firmweave.schemas import SIDE_IDS

# Pre-merge sketches in this many groups, so that no task reads a sketch from every input split.
_MERGE_GROUPS = 256

# Retaining 2^14 hashes keeps the standard error of a distinct count below 1%.
_THETA_LOG_ENTRIES = 14

# 10,000 counters keep the frequency error below 0.03% of the row count.
_FREQUENCY_COUNTERS = 10_000


def _merge_group() -> Column:
    return F.pmod(F.spark_partition_id(), F.lit(_MERGE_GROUPS)).alias("merge_group")


def estimate_key_overlap(
    sources: Mapping[str, tuple[DataFrame, DataFrame]],
) -> DataFrame:
    """Estimate each side's distinct key count and their intersection size with theta sketches.

    ``sources`` maps a key type to single-column DataFrames of its raw client and registry values.
    """
    keys = reduce(
        DataFrame.union,
        (
            df.toDF("value").selectExpr(
                f"'{key_type}' AS key_type", f"'{side}' AS side", "*"
            )
            for key_type, side_dfs in sources.items()
            for side, df in zip(SIDE_IDS, side_dfs)
        ),
    )
    hashed_keys = keys.filter(is_usable_key("value")).select(
        "key_type",
        "side",
        _merge_group(),
        F.xxhash64(normalized_key("value")).alias("key"),
    )
    sketches = hashed_keys.groupBy("key_type", "side", "merge_group").agg(
        F.count("*").alias("n"),
        F.theta_sketch_agg("key", _THETA_LOG_ENTRIES).alias("sketch"),
    )
    merge_expr = f"theta_union_agg(sketch, {_THETA_LOG_ENTRIES})"
    estimates = (
        sketches.groupBy("key_type")
        .agg(
            *(
                F.expr(f"sum(n) FILTER (WHERE side = '{s}') AS {s}_rows")
                for s in SIDE_IDS
            ),
            *(
                F.expr(f"{merge_expr} FILTER (WHERE side = '{s}') AS {s}")
                for s in SIDE_IDS
            ),
        )
        .selectExpr("*", *(f"theta_sketch_estimate({s}) AS {s}_keys" for s in SIDE_IDS))
        .selectExpr(
            "* EXCEPT (client, registry)",
            "least(theta_sketch_estimate(theta_intersection(client, registry)), "
            "client_keys, registry_keys) AS shared_keys",
        )
    )
    return fill_missing_counts(estimates, "key_type", sources)


def estimate_hot_keys(
    columns: Mapping[str, DataFrame], min_share: float = 0.005
) -> DataFrame:
    """Find values making up at least ``min_share`` of a column, using a frequent-items sketch.

    ``columns`` maps a label to a single-column DataFrame. The result may include values slightly
    below the threshold.
    """
    values = reduce(
        DataFrame.union,
        (
            df.toDF("value").selectExpr(
                f"'{label}' AS source_column", "string(value) AS value"
            )
            for label, df in columns.items()
        ),
    )
    cutoff = min_share * 0.9
    merge_expr = f"approx_top_k_combine(sketch, {_FREQUENCY_COUNTERS})"
    return (
        values.filter("value IS NOT NULL")
        .select("*", _merge_group())
        .groupBy("source_column", "merge_group")
        .agg(
            F.count("*").alias("n"),
            F.expr(f"approx_top_k_accumulate(value, {_FREQUENCY_COUNTERS}) AS sketch"),
        )
        .groupBy("source_column")
        .agg(F.sum("n").alias("column_rows"), F.expr(f"{merge_expr} AS sketch"))
        .selectExpr(
            "source_column",
            f"inline(approx_top_k_estimate(sketch, {int(2 / cutoff)})) "
            "AS (key_value, estimated_rows)",
            "column_rows",
        )
        .filter(f"estimated_rows >= column_rows * {cutoff!r}D")
    )


def compute_score_quantiles(history: DataFrame) -> DataFrame:
    """Compute the approximate 10th, 50th and 90th percentiles of name match scores per month."""
    return (
        history.filter("score >= 0 AND score < 1")
        .groupBy(utc_month("match_time").alias("month_start"))
        .agg(
            F.count("*").alias("match_rows"),
            F.percentile_approx("score", [0.1, 0.5, 0.9]).alias("p"),
        )
        .selectExpr(
            "month_start", "match_rows", "p[0] AS p10", "p[1] AS p50", "p[2] AS p90"
        )
    )
