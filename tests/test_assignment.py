"""Tests for assignment solvers against a brute-force search for the maximum total score."""

from __future__ import annotations

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from firmweave.config import Limit
from firmweave.functions.augmenting import best_assignment
from firmweave.functions.bidding import auction_group
from firmweave.operators.assignment import optimal_assignment
from firmweave.plans import matching
from firmweave.schemas import PAIR_IDS
from tests.brute_force import max_assignment_score
from tests.support import Database, make_df, to_sorted_tuples

SCORED_SCHEMA = f"{PAIR_IDS}, score double, jaccard_dist double"

ids = st.integers(0, 6)
scores = st.one_of(st.sampled_from([0.25, 0.45, 0.9]), st.floats(0.2, 1))


def validate_and_score_assignment(matches: list[tuple], pairs: list[tuple]) -> float:
    """Assert ``matches`` is a maximal one-to-one matching of ``pairs`` and return its total score."""
    client_ids, entry_ids = ({pair[side] for pair in matches} for side in (0, 1))
    assert len(client_ids) == len(entry_ids) == len(matches)
    assert {pair[:2] for pair in matches} <= {pair[:2] for pair in pairs}
    assert all(pair[0] in client_ids or pair[1] in entry_ids for pair in pairs)
    return sum(pair[2] for pair in matches)


@settings(max_examples=400, deadline=None, database=None)
@given(st.dictionaries(st.tuples(ids, ids), scores, max_size=30))
def test_exact_solver_matches_brute_force_score(weights):
    pairs = sorted((*pair, score, 0.0) for pair, score in weights.items())
    assert validate_and_score_assignment(
        best_assignment(pairs), pairs
    ) == pytest.approx(max_assignment_score(pairs))


@settings(max_examples=400, deadline=None, database=None)
@given(st.dictionaries(st.tuples(ids, ids), scores, max_size=30))
def test_auction_score_is_within_tolerance_of_optimum(weights):
    candidates = sorted(
        (*pair, score, 0.0, hash(pair)) for pair, score in weights.items()
    )
    optimal_score = max_assignment_score([candidate[:4] for candidate in candidates])
    assert (
        validate_and_score_assignment(auction_group(candidates, 0.01), candidates)
        >= 0.99 * optimal_score
    )


def test_pruning_skewed_group_preserves_optimal_score(spark):
    rng = random.Random(5)
    pairs = [
        (c, entry, rng.uniform(0.2, 1), 0.0) for c in range(200) for entry in range(4)
    ]
    matches = to_sorted_tuples(
        optimal_assignment(make_df(spark, SCORED_SCHEMA, pairs), 10, "exact")
    )
    assert validate_and_score_assignment(matches, pairs) == pytest.approx(
        max_assignment_score(pairs)
    )


def test_auction_on_oversized_group_matches_single_task_result(spark):
    session = spark.newSession()
    session.conf.set(Limit.ROWS_PER_TASK.setting, 3)
    rng = random.Random(8)
    large_group = [
        (c, e, rng.uniform(0.2, 1), 0.0)
        for c in range(11)
        for e in rng.sample(range(10), 3)
    ]
    pairs = [*large_group, (50, 50, 0.3, 0.0)]
    matches = to_sorted_tuples(
        optimal_assignment(make_df(session, SCORED_SCHEMA, pairs), 10)
    )
    assert validate_and_score_assignment(matches, pairs) >= 0.99 * max_assignment_score(
        pairs
    )
    assert matches == to_sorted_tuples(
        optimal_assignment(make_df(spark, SCORED_SCHEMA, pairs), 10)
    )
    with pytest.raises(ValueError, match="does not fit a task"):
        optimal_assignment(make_df(session, SCORED_SCHEMA, pairs[:9]), 10, "exact")


def test_query_scores_higher_than_greedy_matching(spark, data_dir):
    database = Database(data_dir)
    columns = ["numero_personne_host", "bilid", "score", "jaccard_dist"]
    pairs = sorted(to_sorted_tuples(database.query("score_candidates").select(columns)))
    exact_df = matching.optimal_assignment(spark, data_dir, method="exact")
    exact_score = validate_and_score_assignment(to_sorted_tuples(exact_df), pairs)
    assert exact_score == pytest.approx(sum(pair[2] for pair in best_assignment(pairs)))
    assert exact_score > validate_and_score_assignment(
        to_sorted_tuples(database.query("second_choice_matching")), pairs
    )
    auction_score = validate_and_score_assignment(
        to_sorted_tuples(matching.optimal_assignment(spark, data_dir)), pairs
    )
    assert auction_score >= 0.99 * exact_score
