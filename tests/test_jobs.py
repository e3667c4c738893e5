"""Test the batch jobs through their CLI entry points, including reruns and failure recovery."""

from __future__ import annotations

import logging
import os
from dataclasses import fields, replace
from pathlib import Path

import pyarrow as pa
import pytest

from firmweave import __main__ as query_command
from firmweave.config import MatchConfig
from firmweave.jobs import (
    file_matching,
    file_preparation,
    lake_matching,
    lake_preparation,
    registry_feed,
    stream,
)
from firmweave.jobs.directory_fetch import DirectoryFetchSettings
from firmweave.jobs.launcher import (
    Run,
    environment,
    settings_from_section,
    read_section,
)
from firmweave.jobs.settings import FileSettings, LakeSettings
from firmweave.operators.validation import require_columns, warn_on_null_ids
from firmweave.plans import jobs, matching
from firmweave.plans.inputs import DEFAULT_RUN_TIME, Inputs, create_database
from firmweave.schemas import (
    INPUT_TABLES,
    MATCH_HISTORY,
    MATCH_TRACE,
    PAIR,
    PREPARED_CLIENTS,
    PREPARED_REGISTRY,
    STAGED_MATCHES,
)
from firmweave.sources.tables import read_csv, write_csv
from tests import brute_force
from tests.support import (
    Database,
    make_arrow_table,
    assert_same_rows,
    make_df,
    to_sorted_tuples,
    utc,
)

RAW_TABLES = ["raw_clients", "client_identifiers", "raw_registry", "cities"]


@pytest.fixture(autouse=True)
def no_environment_variable(monkeypatch):
    monkeypatch.delenv("ENV", raising=False)


def build_job_args(folder: Path, **settings) -> list[str]:
    config_path = folder / "jobs.ini"
    config_path.write_text(
        "[dev]\n" + "".join(f"{key} = {value}\n" for key, value in settings.items())
    )
    return ["dev", "--config", str(config_path), "--run-time", "2024-12-31"]


def simulate_csv_round_trip(rows):
    return [
        tuple(None if value == "" else value for value in row)
        for row in to_sorted_tuples(rows)
    ]


def prepare_database_via_csv(data_dir):
    """Return a database with the file job's expected prepared tables, and the enriched clients."""
    database = Database(data_dir)
    for name in RAW_TABLES:
        rows = simulate_csv_round_trip(database.select(f"FROM {name}"))
        database.put(name, make_arrow_table(INPUT_TABLES[name], rows))
    pages = database.select("FROM directory_pages").to_pylist()
    clients = simulate_csv_round_trip(
        brute_force.enrich_clients(
            to_sorted_tuples(database.query("prepare_clients")), pages
        )
    )
    registry = simulate_csv_round_trip(database.query("prepare_registry"))
    database.put("prepare_clients", make_arrow_table(PREPARED_CLIENTS, clients))
    database.put("prepare_registry", make_arrow_table(PREPARED_REGISTRY, registry))
    return database, [row[:-1] for row in clients]


def run_incremental_lake_job(data_dir, run_time, history=None, trace=None):
    """Compute the expected match and trace tables after one incremental run, using SQL."""
    database = Database(data_dir)
    if history is not None:
        database.put("match_history", history)
        database.put("match_trace", trace)
        for name, time_column in (
            ("raw_clients", "record_time"),
            ("raw_registry", "date_technique"),
        ):
            database.put(
                name, database.select(f"FROM {name} WHERE {time_column} < '{run_time}'")
            )
    database.put("prepared_records", database.query("lake_preparation_job"))

    def query_with_run_time(name, schema):
        rows = to_sorted_tuples(database.query(name))
        updated_rows = [
            [run_time if v == DEFAULT_RUN_TIME else v for v in row] for row in rows
        ]
        return make_arrow_table(schema, updated_rows)

    existing_matches = make_arrow_table(
        MATCH_HISTORY, to_sorted_tuples(database.select("FROM match_history"))
    )
    matches = pa.concat_tables(
        [existing_matches, query_with_run_time("match_waterfall", MATCH_HISTORY)]
    )
    return matches, query_with_run_time("trace_update_job", MATCH_TRACE)


def test_environment_precedence_is_env_var_then_argument_then_production(monkeypatch):
    assert [environment(None), environment(""), environment("dev")] == [
        "prd",
        "prd",
        "dev",
    ]
    monkeypatch.setenv("ENV", "uat")
    assert environment("dev") == "uat"


@pytest.mark.parametrize("name", ["dev", "prd"])
def test_example_config_loads_for_every_job(name):
    section = read_section(
        str(Path(__file__).parents[1] / "conf" / "firmweave.example.ini"), name
    )
    settings_classes = (
        FileSettings,
        LakeSettings,
        DirectoryFetchSettings,
        registry_feed.FeedSettings,
        MatchConfig,
    )
    for settings_cls in (*settings_classes, stream.StreamSettings):
        assert "$" not in repr(settings_from_section(settings_cls, section))


def test_error_lists_missing_settings(tmp_path):
    with pytest.raises(ValueError, match="output_database, work_dir"):
        lake_matching.main(build_job_args(tmp_path, source_database="a"))


def test_validation_reports_missing_columns_and_warns_on_null_ids(spark, caplog):
    clients_df = make_df(spark, PREPARED_CLIENTS, [(None, "a", "", "", "")] * 2)
    registry_df = make_df(spark, PREPARED_REGISTRY, [(1, "a", "", "", "")])
    with pytest.raises(ValueError, match="client.sigle, client.ice, registry.bilid"):
        require_columns(clients_df.drop("sigle", "ice"), registry_df.drop("bilid"))
    with caplog.at_level(logging.WARNING):
        warn_on_null_ids(clients_df, registry_df)
    assert "2 client, 0 registry" in caplog.text


@pytest.mark.parametrize("folder", ["data_dir", "awkward_dir", "empty_dir"])
def test_file_preparation(request, spark, folder):
    data_dir = request.getfixturevalue(folder)
    database, clients = prepare_database_via_csv(data_dir)
    expected = [("client", *row) for row in clients] + [
        ("registry", *row, *[None] * 6)
        for row in to_sorted_tuples(database.select("FROM prepare_registry"))
    ]
    assert_same_rows(jobs.preparation_job(spark, data_dir), expected)


def test_only_file_matching_uses_approximate_search(spark, tmp_path, monkeypatch):
    required_keys = [
        f.name
        for settings_cls in (FileSettings, LakeSettings)
        for f in fields(settings_cls)
    ]
    argv = build_job_args(
        tmp_path, **dict.fromkeys(required_keys, "no"), approximate="yes", hash_tables=7
    )
    captured_configs = []
    for job in (file_matching, lake_matching):
        monkeypatch.setattr(
            job, "run_job", lambda run, _: captured_configs.append(run.config)
        )
        job.main(argv)
    assert captured_configs == [
        MatchConfig(approximate=True, hash_tables=7),
        MatchConfig(hash_tables=7),
    ]


def test_file_jobs_via_cli(spark, awkward_dir, tmp_path):
    for name in RAW_TABLES:
        write_csv(Inputs(spark, awkward_dir)[name], str(tmp_path / name))
    argv = build_job_args(
        tmp_path,
        root=tmp_path,
        clients_csv="${root}/raw_clients",
        identifiers_csv="${root}/client_identifiers",
        registry_csv="${root}/raw_registry",
        cities_csv="${root}/cities",
        directory_pages=f"{awkward_dir}/directory_pages.parquet",
        stop_words=f"{awkward_dir}/stop_words.parquet",
        prepared_clients_csv="${root}/clients",
        prepared_registry_csv="${root}/registry",
        matches_csv="${root}/matches",
        single_file="yes",
    )
    file_preparation.main(argv)
    file_matching.main(argv)
    expected = prepare_database_via_csv(awkward_dir)[0].query("match_waterfall")
    assert_same_rows(
        read_csv(spark, str(tmp_path / "matches"), STAGED_MATCHES), expected
    )
    output_files = [
        list(tmp_path.glob(f"{name}/*.csv"))
        for name in ("clients", "registry", "matches")
    ]
    assert [len(files) for files in output_files] == [1, 1, 1]

    (tmp_path / "raw_registry" / "bad.csv").write_text(
        "a made-up file without the header\n1\n"
    )
    with pytest.raises(
        ValueError, match="raw_registry/bad.csv lacks the columns bilid"
    ):
        file_preparation.main(argv)
    (tmp_path / "clients" / "_SUCCESS").unlink()
    with pytest.raises(
        FileNotFoundError, match="clients is missing or was not written to the end"
    ):
        file_matching.main(argv)
    assert all(files[0].exists() for files in output_files)


def test_lake_jobs_recover_from_failure_between_writes(
    spark, awkward_dir, tmp_path, monkeypatch
):
    inputs = Inputs(spark, awkward_dir)
    source_db = create_database(spark, str(tmp_path))
    output_db = create_database(spark, str(tmp_path))
    inputs.register(source_db, *RAW_TABLES, "stop_words")
    for name in ("match_history", "match_trace"):
        inputs[name].write.saveAsTable(f"{output_db}.{name}", format="orc")
    argv = build_job_args(
        tmp_path,
        source_database=source_db,
        output_database=output_db,
        work_dir=tmp_path / "work",
        stop_words_table="stop_words",
    )

    def simulate_failure(*_):
        raise RuntimeError("stopped")

    lake_preparation.main(argv)
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(lake_matching, "replace_table", simulate_failure)
        lake_matching.main(argv)
    matches, trace = run_incremental_lake_job(awkward_dir, DEFAULT_RUN_TIME)
    assert_same_rows(spark.table(f"{output_db}.match_history"), matches)
    assert_same_rows(spark.table(f"{output_db}.match_trace"), inputs["match_trace"])

    for _ in range(2):
        lake_preparation.main(argv)
        lake_matching.main(argv)
        assert_same_rows(spark.table(f"{output_db}.match_history"), matches)
        assert_same_rows(spark.table(f"{output_db}.match_trace"), trace)


def test_stale_prepared_tables_do_not_duplicate_matches(spark, tmp_path):
    database = create_database(spark, str(tmp_path))
    rows = [(1, "okapi", "", "", "5"), (2, "kivu", "", "", "6")]
    for name, schema, table_rows in (
        ("prepared_clients", PREPARED_CLIENTS, rows),
        ("prepared_registry", PREPARED_REGISTRY, rows),
        ("match_history", MATCH_HISTORY, [(1, 1)]),
        ("match_trace", MATCH_TRACE, []),
    ):
        make_df(spark, schema, table_rows).write.saveAsTable(
            f"{database}.{name}", "orc"
        )
    settings = LakeSettings(database, database, str(tmp_path / "work"))
    lake_matching.run_job(Run(spark, DEFAULT_RUN_TIME), settings)
    assert to_sorted_tuples(spark.table(f"{database}.match_history").select(PAIR)) == [
        (1, 1),
        (2, 2),
    ]


@pytest.mark.parametrize("folder", ["data_dir", "empty_dir"])
def test_run_report_excludes_test_accounts_and_logs_steps(
    request, spark, folder, tmp_path, caplog
):
    data_dir = request.getfixturevalue(folder)
    database = Database(data_dir)
    database.put("prepared_records", database.query("prepared_records"))
    non_test_filter = "side = 'registry' OR NOT regexp_matches(raison_sociale, '(?s)specimen raison.socia2')"
    database.put(
        "prepared_records",
        database.select(f"FROM prepared_records WHERE {non_test_filter}"),
    )
    with caplog.at_level(logging.INFO, "firmweave"):
        report_df = matching.matching_run_report(spark, data_dir, str(tmp_path))
    assert_same_rows(report_df, database.query("run_steps"))
    matches_df = spark.read.parquet(str(tmp_path / "matches"))
    assert_same_rows(matches_df, database.query("match_waterfall"))
    assert "the rc stage matched" in caplog.text and "step 4 (name)" in caplog.text


@pytest.mark.parametrize("folder", ["data_dir", "empty_dir"])
def test_lake_matching(request, spark, folder):
    data_dir = request.getfixturevalue(folder)
    matches, _ = run_incremental_lake_job(data_dir, DEFAULT_RUN_TIME)
    assert_same_rows(jobs.lake_matching_job(spark, data_dir), matches)


def test_create_database_resolves_relative_output_path(spark, tmp_path):
    database = create_database(spark, os.path.relpath(tmp_path))
    assert (tmp_path / database).is_dir()


def test_successive_runs_with_restart_match_uninterrupted_runs(spark, data_dir):
    database = Database(data_dir)
    tables = database.select("FROM match_history"), database.select("FROM match_trace")
    for run_time in jobs.SUCCESSIVE_RUN_TIMES:
        tables = run_incremental_lake_job(data_dir, run_time, *tables)
    expected = [
        ("match", *row[:3], None, row[-1]) for row in to_sorted_tuples(tables[0])
    ]
    expected += [
        ("trace", *pair, score, n, time)
        for *pair, n, score, time in to_sorted_tuples(tables[1])
    ]
    assert_same_rows(jobs.successive_runs_with_restart(spark, data_dir), expected)


def test_trace_counts_each_run_once_and_is_never_truncated(spark, tmp_path):
    table = f"{create_database(spark, str(tmp_path))}.trace"
    trace_df = make_df(spark, MATCH_TRACE, [(2**40, 1, 1, None, utc(2024, 1, 1))])
    trace_df.write.saveAsTable(table, "orc")
    attempts_df = trace_df.selectExpr(*PAIR, "0.25D AS jaccard_dist")
    first_run = Run(spark, utc(2024, 2, 1))
    for run in (first_run, replace(first_run, time=utc(2024, 3, 1)), first_run):
        lake_matching.update_trace(run, table, attempts_df, attempts_df.limit(0))
    lake_matching.update_trace(
        replace(first_run, time=utc(2024, 4, 1)), table, attempts_df, attempts_df
    )
    assert to_sorted_tuples(spark.table(table)) == [
        (2**40, 1, 3, 0.75, utc(2024, 3, 1))
    ]


def test_feed_upsert_is_idempotent(spark, awkward_dir, tmp_path):
    registry_feed.main(
        build_job_args(tmp_path, data_dir=awkward_dir, feed_dir=tmp_path)
    )
    settings = registry_feed.FeedSettings(awkward_dir, str(tmp_path))
    rerun_df = registry_feed.run_job(Run(spark, DEFAULT_RUN_TIME), settings)
    database = Database(awkward_dir)
    assert_same_rows(rerun_df, database.query("registry_feed_upsert"))
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine"))
    assert_same_rows(quarantine_df, database.query("rejected_feed_lines"))


def test_query_via_cli(spark, awkward_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(query_command, "build_session", lambda name: spark)
    query_command.main(["guarded_exact_match", awkward_dir, str(tmp_path)])
    database = Database(awkward_dir)
    result_df = spark.read.parquet(str(tmp_path / "result"))
    assert_same_rows(result_df, database.query("guarded_exact_match"))
    high_frequency_keys = [
        row
        for row in to_sorted_tuples(database.query("ambiguous_keys"))
        if max(row[2:4]) > 10
    ]
    assert high_frequency_keys
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "crowded_keys")), high_frequency_keys
    )
