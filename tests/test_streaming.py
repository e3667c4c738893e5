"""Tests for exactly-once results when a stream crashes between a write and its checkpoint."""

from __future__ import annotations

from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from firmweave.sources.tables import read_stream, read_table, table_path
from firmweave.stores.upserts import UpsertTable
from firmweave.streaming.clients import EnrichmentStream
from firmweave.streaming.matching import (
    ExactMatchStream,
    NameScreeningStream,
    TwoSidedMatchStream,
)
from firmweave.streaming.registry import FreshnessStream, RegistryFeedStream
from firmweave.streaming.replay import replay
from tests.brute_force import enrich_clients
from tests.support import Database, assert_same_rows, to_sorted_tuples


@pytest.fixture
def run_with_a_crash(spark, awkward_dir, tmp_path, monkeypatch):
    """Stream two overlapping slices of each table, failing the first batch after one write."""
    original_upsert = UpsertTable.upsert

    def upsert_then_crash(*args):
        original_upsert(*args)
        raise RuntimeError("crashed")

    def run(job_type):
        def write_source_files(part_index):
            for name in job_type.sources:
                table = pq.read_table(table_path(awkward_dir, name))
                third = table.num_rows // 3
                (tmp_path / name).mkdir(exist_ok=True)
                parts = table[third:], table[: 2 * third]
                pq.write_table(
                    parts[part_index], tmp_path / name / f"{part_index}.parquet"
                )

        def run_to_completion():
            job = job_type(
                spark, str(tmp_path / "state"), partial(read_table, spark, awkward_dir)
            )
            streams = [
                read_stream(spark, str(tmp_path / name), name) for name in job.sources
            ]
            job.start(*streams).awaitTermination()
            return job

        write_source_files(0)
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="crash"
        ):
            patch.setattr(UpsertTable, "upsert", upsert_then_crash)
            run_to_completion()
        write_source_files(1)
        return run_to_completion()

    return run


def test_freshness_stream_recovers_from_crash(run_with_a_crash, awkward_dir):
    job = run_with_a_crash(FreshnessStream)
    assert_same_rows(
        job.result(), Database(awkward_dir).query("stream_registry_freshness")
    )


def test_two_sided_match_stream_recovers_from_crash(run_with_a_crash, awkward_dir):
    job = run_with_a_crash(TwoSidedMatchStream)
    assert_same_rows(
        job.result(), Database(awkward_dir).query("stream_two_sided_match")
    )


def test_registry_feed_and_quarantine_recover_from_crash(run_with_a_crash, awkward_dir):
    job = run_with_a_crash(RegistryFeedStream)
    database = Database(awkward_dir)
    assert_same_rows(job.result(), database.query("stream_registry_feed"))
    assert_same_rows(job.quarantine.read(), database.query("rejected_feed_lines"))


def test_name_screening_stream_recovers_from_crash(run_with_a_crash, awkward_dir):
    job = run_with_a_crash(NameScreeningStream)
    assert_same_rows(job.result(), Database(awkward_dir).query("stream_name_screening"))


def test_exact_match_stream_recovers_from_crash(run_with_a_crash, awkward_dir):
    job = run_with_a_crash(ExactMatchStream)
    assert_same_rows(job.result(), Database(awkward_dir).query("stream_exact_match"))


def test_enrichment_stream_recovers_from_crash(run_with_a_crash, awkward_dir):
    job = run_with_a_crash(EnrichmentStream)
    database = Database(awkward_dir)
    pages = database.select("FROM directory_pages").to_pylist()
    assert_same_rows(
        job.result(),
        enrich_clients(to_sorted_tuples(database.query("prepare_clients")), pages),
    )


def test_replay_restarts_stream_for_multi_file_table(spark, awkward_dir, tmp_path):
    start_versions = []

    class StartTrackingStream(FreshnessStream):
        def start(self, *streams):
            start_versions.append(self.table.next_version())
            return super().start(*streams)

    registry_df = read_table(spark, awkward_dir, "raw_registry")
    registry_df.repartition(7).write.parquet(table_path(str(tmp_path), "raw_registry"))
    expected = Database(awkward_dir).query("stream_registry_freshness")
    assert_same_rows(replay(StartTrackingStream, spark, str(tmp_path)), expected)
    assert start_versions == [1, 2, 3]
