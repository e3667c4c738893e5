"""Queries that measure the coverage and accuracy of current and historical matches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from firmweave.config import MatchConfig
from firmweave.operators import coverage, incremental, profiling, reviews
from firmweave.plans.inputs import Inputs


def match_rate_by_court(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the clients matched at each stage and those left unmatched, per court."""
    inputs = Inputs(spark, data_dir)
    return coverage.match_rate_by_court(inputs.waterfall(), inputs["raw_clients"])


def unmatched_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why the name stage found no match for each unmatched client."""
    return coverage.unmatched_reasons(Inputs(spark, data_dir).waterfall())


def accent_fix_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare match results between the misaligned legacy accent mapping and the corrected one."""
    inputs = Inputs(spark, data_dir)
    legacy_waterfall = inputs.waterfall(MatchConfig(legacy_accents=True))
    return coverage.match_lift(legacy_waterfall, inputs.waterfall())


def match_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall for each matching stage against manual review labels."""
    inputs = Inputs(spark, data_dir)
    return reviews.evaluate_match_quality(inputs.waterfall(), inputs["pair_reviews"])


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the name stage's match count, precision and true matches per score threshold."""
    inputs = Inputs(spark, data_dir)
    return reviews.sweep_thresholds(
        inputs.waterfall().name_matches, inputs["pair_reviews"]
    )


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a stratified sample of unreviewed matches for manual review, reproducible for audits."""
    inputs = Inputs(spark, data_dir)
    return reviews.sample_for_review(inputs.waterfall(), inputs["pair_reviews"])


def match_history_recheck(
    spark: SparkSession, data_dir: str, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Revalidate historical matches against current records, which incremental runs never do."""
    inputs = Inputs(spark, data_dir)
    return coverage.recheck_history(
        inputs["match_history"], inputs.named_records(config), config
    )


def match_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly quantiles of name match scores to monitor drift."""
    return profiling.compute_score_quantiles(Inputs(spark, data_dir)["match_history"])


def trace_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the trace update, classifying each pair as new, retried, unchanged or now matched."""
    inputs = Inputs(spark, data_dir)
    waterfall = inputs.waterfall()
    return incremental.trace_changes(
        inputs["match_trace"],
        waterfall.candidates,
        waterfall.matched_clients,
        waterfall.run_time,
    )


def trace_retry_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failed pairs that are eligible for retry because either side has newer data."""
    inputs = Inputs(spark, data_dir)
    tables = ("match_trace", "match_history", "raw_clients", "raw_registry")
    return incremental.retry_queue(*(inputs[table] for table in tables))
