"""Tests that the matching waterfall avoids recomputation without changing edge-case results."""

from __future__ import annotations

from unittest import mock

import pytest
from pyspark.sql import functions as F

from firmweave.config import MatchConfig
from firmweave.operators.exact import assign_stages
from firmweave.operators.name_search import NameSearch
from firmweave.operators.nearest import precompute_name_pairs
from firmweave.operators.records import union_sides
from firmweave.operators.waterfall import Waterfall
from firmweave.plans import directory
from firmweave.schemas import PAIR, PREPARED_CLIENTS, PREPARED_REGISTRY, STOP_WORDS
from tests.support import assert_same_rows, make_df, to_sorted_tuples, utc

# Company names and identifiers are synthetic test data.
CLIENTS = [
    (1, "okapi", None, "r1", "5"),
    (1, "okapi", None, "r1", "5"),
    (1, None, None, "r2", None),
    (2, None, None, " R1", "null"),
    (3, "kivu trading", None, "r2", ""),
    (3, "kivu trading", None, "r2", ""),
    (4, "x", None, None, None),
    (None, "kivu trading", None, "r1", "5"),
]
REGISTRY_ENTRIES = [
    (11, None, None, "r2", " 5"),
    (12, "okapi", None, "r1", "null"),
    (13, "kivu trading", None, None, "7"),
    (14, "kivu tradings", None, None, ""),
    (14, None, None, None, None),
    (None, "kivu trading", None, "r2", None),
]


def create_prepared_dataframes(spark, clients=CLIENTS, entries=REGISTRY_ENTRIES):
    return make_df(spark, PREPARED_CLIENTS, clients), make_df(
        spark, PREPARED_REGISTRY, entries
    )


def waterfall(spark, clients=CLIENTS, entries=REGISTRY_ENTRIES, config=MatchConfig()):
    stop_words_df = make_df(spark, STOP_WORDS, [("the",)])
    return Waterfall(
        *create_prepared_dataframes(spark, clients, entries),
        stop_words_df,
        utc(2024, 12, 31),
        config,
    )


@pytest.mark.parametrize("session", ["spark", "strained_spark"])
def test_preserves_duplicates_and_never_matches_null_ids_or_keys(request, session):
    run = waterfall(request.getfixturevalue(session))
    expected = [(1, 11, "ice"), (1, 11, "ice"), (2, 12, "rc"), (3, 13, "name")]
    assert_same_rows(run.matches.select(*PAIR, "stage"), expected)
    assert run.records.count() == sum(
        row[0] is not None for row in CLIENTS + REGISTRY_ENTRIES
    )


@pytest.mark.parametrize("entries", [REGISTRY_ENTRIES, []])
def test_empty_inputs_produce_no_matches(spark, entries):
    assert waterfall(spark, [], entries).matches.isEmpty()


def test_client_and_registry_records_are_stored_in_separate_files(strained_spark):
    files_df = (
        waterfall(strained_spark).records.select(F.input_file_name(), "side").distinct()
    )
    paths = [path for path, _ in to_sorted_tuples(files_df)]
    assert len(paths) == len(set(paths)) > 1


def test_rows_unmatched_by_ice_stage_are_scanned_once(strained_spark, capsys):
    staged_df = assign_stages(union_sides(*create_prepared_dataframes(strained_spark)))
    staged_df.collect()
    staged_df.explain()
    executed_plan = capsys.readouterr().out.partition("== Initial Plan ==")[0]
    scans = [line for line in executed_plan.splitlines() if "FileScan" in line]
    assert len(scans) == 4


def test_enrichment_match_lift_runs_name_search_once(spark, awkward_dir):
    with mock.patch.object(
        NameSearch, "pairs", autospec=True, side_effect=NameSearch.pairs
    ) as spy:
        assert directory.enrichment_match_lift(spark, awkward_dir).collect()
    assert spy.call_count == 1


def test_runs_sharing_name_search_rank_only_their_own_unmatched_records(spark):
    config = MatchConfig(max_candidates=1)
    baseline_run = waterfall(
        spark, [*CLIENTS, (5, "kivu trading", None, None, None)], config=config
    )
    enriched_run = waterfall(
        spark, [*CLIENTS, (5, "kivu trading", None, None, "7")], config=config
    )
    baseline_run.share_name_search(enriched_run)
    assert to_sorted_tuples(baseline_run.candidates.select(PAIR)) == [(3, 13), (5, 13)]
    assert to_sorted_tuples(enriched_run.candidates.select(PAIR)) == [(3, 14)]


def test_skips_pair_precomputation_for_large_cluster_of_similar_names(strained_spark):
    similar_names_df = make_df(
        strained_spark, "cleaned string", [(f"comptoirmaritime{n}",) for n in range(12)]
    )
    assert (
        precompute_name_pairs([(similar_names_df, similar_names_df)] * 2, MatchConfig())
        is None
    )


@pytest.mark.parametrize("config", [MatchConfig(), MatchConfig(approximate=True)])
def test_share_name_search_requires_exact_search_and_same_config(spark, config):
    other_run = waterfall(spark, config=MatchConfig(approximate=True))
    with pytest.raises(ValueError, match="same rules"):
        waterfall(spark, config=config).share_name_search(other_run)
