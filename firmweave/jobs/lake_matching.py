"""Table job: match the prepared tables, append the matches and update the trace of failed attempts.

The two tables cannot be updated atomically, so a run first stages its results in a journal
directory named after its run time, and then writes them to each table idempotently. A restarted
run resumes from the journal, wherever it stopped and even if preparation has been rerun since.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmweave.functions.dates import timestamp_literal
from firmweave.jobs.launcher import Run, launch
from firmweave.jobs.settings import LakeSettings
from firmweave.operators.incremental import exclude_matched, merge_trace
from firmweave.operators.names import english_stop_words
from firmweave.operators.validation import require_columns, warn_on_null_ids
from firmweave.operators.waterfall import Waterfall
from firmweave.schemas import PAIR_IDS, STAGED_MATCHES
from firmweave.sources.catalog import (
    append_idempotent,
    applied_changes,
    read_consistent_tables,
    replace_table,
)
from firmweave.sources.files import Location
from firmweave.sources.tables import write_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MatchResults:
    """A run's matches and all candidate pairs evaluated by its name-matching stage."""

    matches: DataFrame
    attempts: DataFrame


def load_or_compute_results(run: Run, settings: LakeSettings) -> MatchResults:
    """Load this run's results from the journal, computing them first if it is not complete."""
    spark = run.spark
    journal_dir = f"{settings.work_dir}/journal/{run.name}"
    commit_marker = Location(spark, f"{journal_dir}/complete")
    if commit_marker.exists():
        log.info("resuming from %s", journal_dir)
    else:
        waterfall = _build_validated_waterfall(run, settings)
        write_table(waterfall.matches, f"{journal_dir}/matches")
        write_table(waterfall.candidates, f"{journal_dir}/attempts")
        commit_marker.write_text("")
    return MatchResults(
        spark.read.schema(STAGED_MATCHES).parquet(f"{journal_dir}/matches"),
        spark.read.schema(f"{PAIR_IDS}, jaccard_dist double").parquet(
            f"{journal_dir}/attempts"
        ),
    )


def _build_validated_waterfall(run: Run, settings: LakeSettings) -> Waterfall:
    table_names = settings.prepared_clients_table, settings.prepared_registry_table
    clients, registry = read_consistent_tables(
        run.spark, [settings.output(t) for t in table_names]
    )
    require_columns(clients, registry)
    warn_on_null_ids(clients, registry)
    # Exclude matched records so that stale prepared tables cannot produce duplicate matches.
    match_history = run.spark.table(settings.output(settings.match_table))
    clients, registry = exclude_matched(clients, registry, match_history)
    if settings.stop_words_table:
        stop_words = run.spark.table(settings.source(settings.stop_words_table))
    else:
        stop_words = english_stop_words(run.spark)
    return Waterfall(clients, registry, stop_words, run.time, run.config)


def append_matches(run: Run, match_table: str, matches: DataFrame) -> None:
    """Idempotently append a run's matches to the match table."""
    append_idempotent(
        match_table, matches, F.col("match_time") == timestamp_literal(run.time)
    )


def update_trace(
    run: Run, trace_table: str, attempts: DataFrame, matches: DataFrame
) -> None:
    """Idempotently merge a run's attempts into the trace table. An empty result is not written."""
    if run.name in applied_changes(run.spark, trace_table):
        return
    merged = merge_trace(run.spark.table(trace_table), attempts, matches, run.time)
    if not replace_table(trace_table, merged, run.name):
        log.info("nothing is left to trace, so %s stays as it is", trace_table)


def run_job(run: Run, settings: LakeSettings) -> None:
    """Validate and match the prepared tables, append the matches and update the trace."""
    results = load_or_compute_results(run, settings)
    append_matches(run, settings.output(settings.match_table), results.matches)
    update_trace(
        run, settings.output(settings.trace_table), results.attempts, results.matches
    )


def main(argv: Sequence[str] | None = None) -> None:
    launch("lake-matching", LakeSettings, run_job, argv)


if __name__ == "__main__":
    main()
