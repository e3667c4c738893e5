"""Queries for the match waterfall, its individual steps and alternative selection strategies."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from firmweave.config import MatchConfig
from firmweave.operators import assignment, exact, selection
from firmweave.operators.run_report import build_run_report
from firmweave.operators.unique_matches import select_unique_matches
from firmweave.operators.waterfall import Waterfall
from firmweave.plans.inputs import DEFAULT_RUN_TIME, Inputs, resolve_output_dir
from firmweave.schemas import PREPARED_VALUES, RECORD
from firmweave.sources.scratch import materialize
from firmweave.sources.tables import write_table


def match_waterfall(
    spark: SparkSession,
    data_dir: str,
    config: MatchConfig = MatchConfig(),
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Match clients to registry entries by exact ICE, exact register number, then fuzzy name."""
    return Inputs(spark, data_dir).waterfall(config, run_time).matches


def exact_match_ice(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return all row pairs with the same ICE, the common company id (stage 1)."""
    records = materialize(Inputs(spark, data_dir).records(), "records")
    return exact.exact_match(records, "ice", run_time)


def exact_match_rc(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return all row pairs with the same register number among still-unmatched ids (stage 2)."""
    rc_records = exact.assign_stages(Inputs(spark, data_dir).records()).filter(
        "stage = 'rc'"
    )
    return exact.key_matches(materialize(rc_records, "staged"), run_time).drop("stage")


def match_remainder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prepared rows of both sides left for name matching after the exact stages."""
    records_with_stage = exact.assign_stages(Inputs(spark, data_dir).records())
    return records_with_stage.filter("stage IS NULL").select(*RECORD, *PREPARED_VALUES)


def top_candidates(
    spark: SparkSession, data_dir: str, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the most similar registry names for each client without an exact match."""
    return Inputs(spark, data_dir).waterfall(config).candidates


def score_candidates(
    spark: SparkSession, data_dir: str, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Compute each candidate's weighted score from name, register number, acronym and ICE."""
    return Inputs(spark, data_dir).waterfall(config).scored


def best_per_client(
    spark: SparkSession, data_dir: str, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return each client's highest-scoring entry, before conflicts between clients are resolved."""
    return selection.select_best_per_client(score_candidates(spark, data_dir, config))


def fuzzy_match(
    spark: SparkSession,
    data_dir: str,
    config: MatchConfig = MatchConfig(),
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Return one-to-one matches based on name similarity and weighted score (stage 3)."""
    return (
        Inputs(spark, data_dir).waterfall(config, run_time).name_matches.drop("stage")
    )


def second_choice_matching(
    spark: SparkSession, data_dir: str, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Match by name, falling back to a client's next unassigned entry if its best is taken."""
    return selection.select_matches_iteratively(
        score_candidates(spark, data_dir, config)
    )


def optimal_assignment(
    spark: SparkSession,
    data_dir: str,
    config: MatchConfig = MatchConfig(),
    method: assignment.Method = "auction",
) -> DataFrame:
    """Select one-to-one name matches that maximize the total score (within 1% for ``auction``)."""
    scored = score_candidates(spark, data_dir, config)
    return assignment.optimal_assignment(scored, config.max_candidates, method)


def one_to_one_matches(
    spark: SparkSession, data_dir: str, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Reduce the matches from all stages to one-to-one pairs, resolving conflicts by name."""
    return select_unique_matches(Inputs(spark, data_dir).waterfall(config))


def matching_run_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: MatchConfig = MatchConfig(exclude_test_accounts=True),
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Write a run's matches and return per-step metrics, excluding test accounts by default."""
    inputs = Inputs(spark, data_dir)
    clients = materialize(inputs.clients(), "clients")
    waterfall = Waterfall(
        clients, inputs.registry(), inputs["stop_words"], run_time, config
    )
    matches = write_table(
        waterfall.matches, f"{resolve_output_dir(spark, output_dir)}/matches"
    )
    return build_run_report(clients, waterfall, matches)
