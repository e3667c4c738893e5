"""End-to-end batch job runs over a data directory, with isolated output paths and databases."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from firmweave.config import MatchConfig
from firmweave.functions.dates import as_utc
from firmweave.jobs import (
    file_matching,
    file_preparation,
    lake_matching,
    lake_preparation,
)
from firmweave.jobs.launcher import Run
from firmweave.jobs.settings import FileSettings, LakeSettings
from firmweave.operators.records import union_sides
from firmweave.plans.inputs import (
    DEFAULT_RUN_TIME,
    Inputs,
    create_database,
    resolve_output_dir,
)
from firmweave.schemas import PAIR, STAGED_MATCHES
from firmweave.session import run_concurrently
from firmweave.sources.tables import read_csv, table_path, write_csv

SUCCESSIVE_RUN_TIMES = (datetime(2024, 12, 2, tzinfo=timezone.utc), DEFAULT_RUN_TIME)

_RAW_TABLES = ("raw_clients", "client_identifiers", "raw_registry", "cities")


def _set_up_file_job(inputs: Inputs, folder: str) -> FileSettings:
    """Export the raw tables as CSV, the file jobs' input format, and return the job settings."""
    exports = (
        partial(write_csv, inputs[table], f"{folder}/{table}") for table in _RAW_TABLES
    )
    run_concurrently(inputs.spark, *exports)
    return FileSettings(
        clients_csv=f"{folder}/raw_clients",
        identifiers_csv=f"{folder}/client_identifiers",
        registry_csv=f"{folder}/raw_registry",
        cities_csv=f"{folder}/cities",
        directory_pages=table_path(inputs.data_dir, "directory_pages"),
        prepared_clients_csv=f"{folder}/prepared_clients",
        prepared_registry_csv=f"{folder}/prepared_registry",
        matches_csv=f"{folder}/matches",
        stop_words=table_path(inputs.data_dir, "stop_words"),
    )


def _copy_as_orc(inputs: Inputs, database: str, table: str) -> None:
    inputs[table].write.saveAsTable(f"{database}.{table}", format="orc")


def _set_up_lake_job(inputs: Inputs, folder: str) -> LakeSettings:
    """Create a database with external input tables and copies of the tables the jobs modify."""
    database = create_database(inputs.spark, folder)
    run_concurrently(
        inputs.spark,
        partial(inputs.register, database, *_RAW_TABLES, "stop_words"),
        partial(_copy_as_orc, inputs, database, "match_history"),
        partial(_copy_as_orc, inputs, database, "match_trace"),
    )
    work_dir = f"{folder}/{database}_work"
    return LakeSettings(database, database, work_dir, stop_words_table="stop_words")


def preparation_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the file preparation job and return the union of its two CSV outputs."""
    settings = _set_up_file_job(
        Inputs(spark, data_dir), resolve_output_dir(spark, output_dir)
    )
    file_preparation.run_job(Run(spark, DEFAULT_RUN_TIME), settings)
    return union_sides(*file_preparation.read_prepared(spark, settings))


def matching_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: MatchConfig = MatchConfig(approximate=True),
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Run both file jobs and return the matches read from the CSV output."""
    settings = _set_up_file_job(
        Inputs(spark, data_dir), resolve_output_dir(spark, output_dir)
    )
    run = Run(spark, run_time, config)
    file_preparation.run_job(run, settings)
    file_matching.run_job(run, settings)
    return read_csv(spark, settings.matches_csv, STAGED_MATCHES)


def lake_preparation_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Run the incremental preparation job and return the union of its two output tables."""
    settings = _set_up_lake_job(
        Inputs(spark, data_dir), resolve_output_dir(spark, output_dir)
    )
    return union_sides(*lake_preparation.run_job(Run(spark, run_time), settings))


def lake_matching_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: MatchConfig = MatchConfig(),
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Run both incremental jobs and return the updated match table."""
    settings = _set_up_lake_job(
        Inputs(spark, data_dir), resolve_output_dir(spark, output_dir)
    )
    run = Run(spark, run_time, config)
    lake_preparation.run_job(run, settings)
    lake_matching.run_job(run, settings)
    return spark.table(settings.output(settings.match_table))


def trace_update_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: MatchConfig = MatchConfig(),
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Record a full run's name match attempts in a copy of the trace table and return the copy."""
    inputs = Inputs(spark, data_dir)
    database = create_database(spark, resolve_output_dir(spark, output_dir))
    _copy_as_orc(inputs, database, "match_trace")
    trace_table = f"{database}.match_trace"
    waterfall = inputs.waterfall(config, run_time)
    run = Run(spark, run_time, config)
    lake_matching.update_trace(
        run, trace_table, waterfall.candidates, waterfall.matched_clients
    )
    return spark.table(trace_table)


def _settings_as_of(run: Run, settings: LakeSettings) -> LakeSettings:
    """Create views of the raw rows dated before the run time and return settings that use them."""

    def create_as_of_view(table: str, ts_col: str) -> str:
        view_name = f"{table}_before_{as_utc(run.time):%Y%m%d%H%M%S}"
        run.spark.sql(
            f"CREATE OR REPLACE VIEW {settings.source(view_name)} AS SELECT * FROM "
            f"{settings.source(table)} WHERE {ts_col} < TIMESTAMP '{as_utc(run.time).isoformat()}'"
        )
        return view_name

    return replace(
        settings,
        clients_table=create_as_of_view(settings.clients_table, "record_time"),
        registry_table=create_as_of_view(settings.registry_table, "date_technique"),
    )


def successive_runs_with_restart(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_times: Sequence[datetime] = SUCCESSIVE_RUN_TIMES,
) -> DataFrame:
    """Run the incremental jobs over growing data, simulating a crash and restart in the last run.

    The crash occurs between the two writes, after the match append and before the trace update.
    Returns the union of the final match and trace tables.
    """
    settings = _set_up_lake_job(
        Inputs(spark, data_dir), resolve_output_dir(spark, output_dir)
    )
    match_table = settings.output(settings.match_table)
    trace_table = settings.output(settings.trace_table)
    for run_time in run_times:
        run = Run(spark, run_time)
        run_settings = _settings_as_of(run, settings)
        lake_preparation.run_job(run, run_settings)
        if run_time == run_times[-1]:
            pre_crash_results = lake_matching.load_or_compute_results(run, run_settings)
            lake_matching.append_matches(run, match_table, pre_crash_results.matches)
        lake_matching.run_job(run, run_settings)

    matches = spark.table(match_table).selectExpr(
        "'match' AS kind",
        *PAIR,
        "score",
        "int(NULL) AS attempts_count",
        "match_time AS event_time",
    )
    trace = spark.table(trace_table).selectExpr(
        "'trace'", *PAIR, "similarity_score", "attempts_count", "last_attempt_date"
    )
    return matches.union(trace)
