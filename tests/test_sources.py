"""Tests for read/write round trips and sink state after failed or retried writes."""

from __future__ import annotations

import gzip
import logging
from functools import partial
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest
from pyspark.sql import functions as F

from firmweave.operators.ranking import latest_rows
from firmweave.plans.inputs import create_database
from firmweave.sources import catalog
from firmweave.sources.catalog import (
    append_idempotent,
    applied_changes,
    read_consistent_tables,
    replace_table,
    save_tables,
)
from firmweave.sources.files import Location
from firmweave.sources.scratch import (
    IterationTables,
    materialize,
    scratch_scope,
    shared_folder,
)
from firmweave.sources.tables import (
    read_committed_csv,
    read_csv,
    read_export,
    write_csv,
    write_csv_folders,
)
from firmweave.stores.upserts import UpsertTable
from tests.support import assert_same_rows, make_df, to_sorted_tuples, utc

SCHEMA = "id bigint, text string, time timestamp"
EDGE_CASE_STRINGS = [
    *(" a ", " ", "\t", "a\nb", "a\r\nb", "a\rb", "\n"),
    *('q"q', '"', '""', "\\", '\\"'),
    *("007", "null", "#,;", "\0", "é\u00a0ش", None),
]
ROWS = [
    (2**62 + n, text, utc(2024, 11, 3, 8, 30, 0, n))
    for n, text in enumerate(EDGE_CASE_STRINGS)
]


def inject_failure(df):
    return df.withColumn("text", F.expr("if(text = '007', raise_error('broken'), 'x')"))


@pytest.mark.parametrize("single_file", [False, True])
def test_csv_round_trips_edge_case_strings_and_overwrites_output(
    spark, tmp_path, single_file
):
    path = str(tmp_path / "out")
    write_csv(make_df(spark, SCHEMA, ROWS[:2]), path)
    write_csv(
        make_df(spark, SCHEMA, [*ROWS, (1, "", None), (None, None, None)]),
        path,
        single_file,
    )
    assert_same_rows(
        read_csv(spark, path, SCHEMA), [*ROWS, (1, None, None), (None, None, None)]
    )
    assert (len(list(Path(path).glob("*.csv"))) == 1) == single_file


def test_write_csv_writes_header_for_empty_dataframe(spark, tmp_path):
    write_csv(make_df(spark, SCHEMA, []), str(tmp_path / "out"))
    assert [file.read_text() for file in tmp_path.glob("out/*.csv")] == [
        '"id","text","time"\n'
    ]


def test_failed_csv_write_leaves_no_output(spark, tmp_path):
    df = materialize(make_df(spark, SCHEMA, ROWS), "rows")
    with pytest.raises(Exception, match="broken"):
        write_csv(inject_failure(df).coalesce(1), str(tmp_path / "out"))
    assert list(tmp_path.iterdir()) == []


@pytest.fixture
def old_pair(spark, tmp_path):
    paths = [str(tmp_path / name) for name in ("a", "b")]
    write_csv_folders(dict.fromkeys(paths, make_df(spark, SCHEMA, ROWS[:2])))
    return paths


def assert_previous_outputs_unchanged(spark, paths):
    assert sorted(map(str, Path(paths[0]).parent.iterdir())) == paths
    for path in paths:
        assert_same_rows(read_committed_csv(spark, path, SCHEMA), ROWS[:2])


@pytest.mark.parametrize("side", [0, 1])
def test_failure_in_either_write_preserves_both_previous_outputs(spark, old_pair, side):
    df = materialize(make_df(spark, SCHEMA, ROWS), "rows").coalesce(1)
    with pytest.raises(Exception, match="broken"):
        write_csv_folders(
            dict.fromkeys(old_pair, df) | {old_pair[side]: inject_failure(df)}
        )
    assert_previous_outputs_unchanged(spark, old_pair)


def test_failed_swap_rolls_back_both_outputs(spark, old_pair, monkeypatch):
    original_move_to = Location.move_to

    def fail_last_move(self, path):
        if path == old_pair[1] and "unfinished" in self.path:
            raise OSError("refused")
        original_move_to(self, path)

    monkeypatch.setattr(Location, "move_to", fail_last_move)
    with pytest.raises(OSError, match="refused"):
        write_csv_folders(dict.fromkeys(old_pair, make_df(spark, SCHEMA, ROWS)))
    assert_previous_outputs_unchanged(spark, old_pair)


@pytest.mark.parametrize("content", ["text,id,time\n1,2,\n", "id,text,time\none,a,\n"])
def test_read_csv_rejects_mismatched_header_or_malformed_value(
    spark, tmp_path, content
):
    (tmp_path / "in.csv").write_text(content)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path), SCHEMA).collect()


def test_save_tables_falls_back_to_directories_when_database_is_missing(
    spark, tmp_path, caplog
):
    df = make_df(spark, SCHEMA, [*ROWS, (1, "", None)])
    with caplog.at_level(logging.WARNING):
        saved_dfs = save_tables({"a": df, "b": df}, "no_such_database", str(tmp_path))
    assert "no_such_database" in caplog.text
    assert sorted(folder.name for folder in tmp_path.iterdir()) == ["a", "b"]
    assert_same_rows(saved_dfs[1], df)


@pytest.fixture
def table(spark, tmp_path):
    database = create_database(spark, str(tmp_path / "with space"))
    save_tables(
        {"kept": make_df(spark, SCHEMA, ROWS)}, database, str(tmp_path / "unused")
    )
    return f"{database}.kept"


def test_replace_table_can_read_from_target_table(spark, table):
    for change in ("first", "second"):
        replace_table(
            table, spark.table(table).withColumn("id", F.col("id") + 1), change
        )
    assert_same_rows(spark.table(table), [(id_ + 2, *rest) for id_, *rest in ROWS])
    assert applied_changes(spark, table) == ["first", "second"]
    assert (
        spark.sql(f"SHOW TABLES IN {table.split('.')[0]}")
        .filter("NOT isTemporary")
        .count()
        == 1
    )


def test_failed_replacement_preserves_existing_table(spark, table, tmp_path):
    with pytest.raises(Exception, match="broken"):
        replace_table(table, inject_failure(spark.table(table)).coalesce(1), "first")
    assert_same_rows(spark.table(table), ROWS)
    assert applied_changes(spark, table) == []
    assert [folder.name for folder in tmp_path.glob("*/*/*")] == ["kept"]


def test_failed_catalog_update_leaves_no_orphaned_directory(
    spark, table, tmp_path, monkeypatch
):
    def fail_catalog_update(*_):
        raise RuntimeError("refused")

    monkeypatch.setattr(catalog, "_point_at", fail_catalog_update)
    with pytest.raises(RuntimeError, match="refused"):
        replace_table(table, spark.table(table).limit(1), "first")
    assert not replace_table(table, spark.table(table).limit(0), "empty")
    assert_same_rows(spark.table(table), ROWS)
    assert [folder.name for folder in tmp_path.glob("*/*/*")] == ["kept"]


def test_replaced_table_can_be_overwritten(spark, table):
    replace_table(table, spark.table(table), "first")
    make_df(spark, SCHEMA, ROWS[:1]).write.saveAsTable(table, "orc", mode="overwrite")
    assert_same_rows(spark.table(table), ROWS[:1])


def test_replace_table_rejects_partitioned_table_before_writing(spark, table, tmp_path):
    make_df(spark, SCHEMA, ROWS[:2]).write.saveAsTable(
        table, "orc", "overwrite", partitionBy="id"
    )
    with pytest.raises(ValueError, match="partitioned"):
        replace_table(table, spark.table(table).limit(1), "first")
    assert spark.table(table).count() == 2 and applied_changes(spark, table) == []
    assert [folder.name for folder in tmp_path.glob("*/*/*")] == ["kept"]


def test_consistent_read_rejects_tables_from_different_runs(spark, tmp_path):
    database = create_database(spark, str(tmp_path))
    df = make_df(spark, SCHEMA, ROWS[:1])
    table_names = [f"{database}.a", f"{database}.b"]
    save_tables({"a": df, "b": df}, database, str(tmp_path))
    assert len(read_consistent_tables(spark, table_names)) == 2
    save_tables({"a": df}, database, str(tmp_path))
    with pytest.raises(ValueError, match="different runs"):
        read_consistent_tables(spark, table_names)


def test_idempotent_append_completes_partial_write_exactly_once(spark, table):
    new_rows = [(1, "twice", None), (1, "twice", None), (2, None, None)]
    for rows in (new_rows[:1], new_rows, new_rows):
        append_idempotent(table, make_df(spark, SCHEMA, rows), F.col("id") < 3)
    assert_same_rows(spark.table(table), ROWS + new_rows)


def test_upsert_table_handles_failures_retries_and_compaction(spark, tmp_path):
    table = UpsertTable(
        spark, str(tmp_path), SCHEMA, partial(latest_rows, key="id", time="time")
    )
    assert table.read().isEmpty()
    table.initialize(lambda: make_df(spark, SCHEMA, [(1, "first", utc(2024, 1, 1))]))
    table.initialize(lambda: make_df(spark, SCHEMA, ROWS))
    with pytest.raises(Exception, match="broken"):
        table.upsert(
            inject_failure(materialize(make_df(spark, SCHEMA, ROWS), "rows")).coalesce(
                1
            )
        )
    assert to_sorted_tuples(table.read()) == [(1, "first", utc(2024, 1, 1))]

    for day in range(1, 18):
        table.upsert(make_df(spark, SCHEMA, [(day % 2, str(day), utc(2024, 2, day))]))
    table.upsert(make_df(spark, SCHEMA, ROWS), version=3)
    assert (tmp_path / "snapshot-00000016").exists()
    assert [row[1] for row in to_sorted_tuples(table.read())] == ["16", "17"]
    assert [row[1] for row in to_sorted_tuples(table.read(before=4))] == ["2", "3"]


def test_read_by_period_prunes_other_partitions(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), "id bigint", period=F.expr("id DIV 10"))
    table.upsert(spark.range(0, 50, 5))
    df = table.read(periods={0, 4})
    assert to_sorted_tuples(df) == to_sorted_tuples([(0,), (5,), (40,), (45,)])
    assert {Path(file).parent.name for file in df.inputFiles()} == {
        "period=0",
        "period=4",
    }


def test_iteration_tables_retain_only_latest_version(spark):
    tables = IterationTables()
    first_df = tables.store(spark.range(3), "numbers")
    files = [Path(urlsplit(file).path) for file in first_df.inputFiles()]
    assert to_sorted_tuples(tables.store(first_df.filter("id > 1"), "numbers")) == [
        (2,)
    ]
    assert not any(file.exists() for file in files)


def test_scratch_scope_writes_to_shared_folder_and_cleans_up_on_exit(spark):
    with scratch_scope(spark):
        file = Path(
            urlsplit(materialize(spark.range(3), "numbers").inputFiles()[0]).path
        )
        assert file.exists() and file.is_relative_to(
            urlsplit(shared_folder(spark)).path
        )
    assert not file.exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_read_export_resolves_columns_by_name(spark, tmp_path):
    (tmp_path / "export.csv").write_text(
        "branch name,time,id\nNorth,2024-03-10 02:30:00,7\n"
    )
    df = read_export(spark, str(tmp_path), "id bigint, record_time timestamp")
    assert to_sorted_tuples(df) == [(7, utc(2024, 3, 10, 2, 30))]
    with pytest.raises(ValueError, match="sigle, ice"):
        read_export(spark, str(tmp_path), "id bigint, sigle string, ice string")


@pytest.mark.parametrize("line_breaks", [True, False])
def test_read_export_allows_different_column_order_per_file(
    spark, tmp_path, line_breaks
):
    (tmp_path / "a [1].csv").write_text("id,text\n1,x\n")
    (tmp_path / "b.csv.gz").write_bytes(gzip.compress(b'"text",more,id\r\ny,z,2\r\n'))
    (tmp_path / "empty.csv").touch()
    df = read_export(spark, str(tmp_path), "id bigint, text string", line_breaks)
    assert to_sorted_tuples(df) == [(1, "x"), (2, "y")]


@pytest.mark.parametrize("name", ["a.csv", "z.csv"])
def test_read_export_reports_invalid_file_regardless_of_listing_order(
    spark, tmp_path, name
):
    (tmp_path / "m.csv").write_text("id,text\n1,x\n")
    (tmp_path / name).write_text("a made-up file without the header\n1\n")
    with pytest.raises(ValueError, match=f"/{name} lacks the columns id, text"):
        read_export(spark, str(tmp_path), "id bigint, text string")
