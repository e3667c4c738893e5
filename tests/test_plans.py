"""Test physical plans for required and forbidden operators."""

from __future__ import annotations

import re
from functools import partial

import pytest

from firmweave.config import MatchConfig
from firmweave.plans import directory, matching, preparation
from firmweave.sources import scratch


@pytest.fixture
def plan_of(spark, data_dir, capsys):
    def explain_query(query) -> str:
        query(spark, data_dir).explain("formatted")
        return capsys.readouterr().out

    return explain_query


def test_filters_are_pushed_down_to_scans(plan_of):
    plan = plan_of(preparation.scan_company_clients)
    assert "EqualTo(categ,3)" in plan and "EqualTo(code_type_identifiant,09)" in plan


def test_latest_records_are_selected_before_shuffle_with_column_pruning(plan_of):
    plan = plan_of(preparation.prepare_clients)
    assert re.search(r"rank\(.*, 1, Partial", plan)
    assert "categ" not in plan


@pytest.mark.parametrize(
    "query", [directory.closest_name_card, directory.enrichment_overwrites]
)
def test_pages_are_parsed_once_with_vectorized_udf(plan_of, query):
    assert re.findall(r"\(\d+\) (\w+EvalPython)", plan_of(query)) == ["ArrowEvalPython"]


def test_match_selection_avoids_python_udfs_cross_joins_and_single_partition(plan_of):
    plan = plan_of(matching.match_waterfall)
    assert not re.search("Python|CartesianProduct|NestedLoop|SinglePartition", plan)


@pytest.mark.parametrize("approximate", [False, True])
def test_materialized_waterfall_steps_avoid_unscalable_operators(
    plan_of, monkeypatch, approximate
):
    materialize = scratch._stored

    def explain_and_materialize(df, path):
        df.explain("formatted")
        return materialize(df, path)

    monkeypatch.setattr(scratch, "_stored", explain_and_materialize)
    plans = plan_of(
        partial(matching.match_waterfall, config=MatchConfig(approximate=approximate))
    )
    assert "bit_count" in plans
    assert not re.search(
        "BatchEvalPython|CartesianProduct|NestedLoop|SinglePartition", plans
    )
    assert ("ArrowEvalPython" in plans) == approximate
