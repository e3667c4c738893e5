"""Test sketches against exact counts, and trained models against direct fits and holdout labels."""

from __future__ import annotations

import json
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from firmweave.operators.profiling import estimate_hot_keys, estimate_key_overlap
from firmweave.operators.scoring import SIMILARITIES
from firmweave.plans import preparation, quality
from firmweave.schemas import PAIR
from tests.brute_force import fit_ridge_logistic
from tests.support import Database, assert_same_rows, to_sorted_tuples


@pytest.fixture(scope="module")
def database(data_dir):
    return Database(data_dir)


def get_pair_similarities(database, query_name):
    similarities = database.query("pair_similarities").to_pandas()
    return database.query(query_name).to_pandas().merge(similarities, on=PAIR)


def fit_logistic_weights(pairs):
    return fit_ridge_logistic(
        pairs[SIMILARITIES].to_numpy(), pairs.is_match.to_numpy(float)
    )


def predict_match_probability(weights, pairs):
    return 1 / (1 + np.exp(-weights[0] - pairs[SIMILARITIES].to_numpy() @ weights[1:]))


def test_key_overlap_is_exact_below_sketch_capacity(spark, data_dir, database):
    def get_normalized_keys(query):
        non_null_values = database.select(query)[0].drop_null().to_pylist()
        values = [
            value for value in non_null_values if value.strip(" ") not in ("", "null")
        ]
        return [re.sub(r"\s", "", value, flags=re.ASCII).lower() for value in values]

    ice_query = "SELECT valeur_identifiant FROM client_identifiers WHERE code_type_identifiant = '09'"
    keys_by_type = {
        "ice": (
            get_normalized_keys(ice_query),
            get_normalized_keys("SELECT ice FROM raw_registry"),
        ),
        "rc": (
            get_normalized_keys("SELECT no_rgcom FROM raw_clients"),
            get_normalized_keys("SELECT rc FROM raw_registry"),
        ),
    }
    expected = [
        (key_type, len(a), len(b), len(set(a)), len(set(b)), len(set(a) & set(b)))
        for key_type, (a, b) in keys_by_type.items()
    ]
    assert_same_rows(preparation.approx_key_overlap(spark, data_dir), expected)


def test_saturated_sketches_stay_within_tolerance(spark):
    clients_df = spark.range(400_000).selectExpr("string(id)")
    registry_df = spark.range(300_000, 900_000).selectExpr("string(id)")
    overlap = estimate_key_overlap({"rc": (clients_df, registry_df)}).first()
    assert overlap[3:] == pytest.approx((400_000, 600_000, 100_000), rel=0.05)

    skewed_key_expr = (
        "CASE WHEN id % 200 = 0 THEN -1 WHEN id % 401 = 0 THEN -2 ELSE id END"
    )
    hot_keys_df = estimate_hot_keys(
        {"ids": spark.range(1_000_000).selectExpr(skewed_key_expr)}
    )
    assert hot_keys_df.collect() == [
        ("ids", "-1", pytest.approx(5000, abs=300), 1_000_000)
    ]


def test_hot_keys(spark, data_dir, database):
    estimates_by_column = defaultdict(dict)
    for label, value, estimate, total in to_sorted_tuples(
        preparation.approx_hot_keys(spark, data_dir)
    ):
        estimates_by_column[label, total][value] = estimate
    for table, column in preparation.JOIN_COLUMNS:
        values = database.select(f"SELECT {column}::TEXT FROM {table}")[0]
        counts = Counter(values.drop_null().to_pylist())
        total = counts.total()
        estimates = estimates_by_column[f"{table}.{column}", total]
        assert {value for value in counts if counts[value] >= total * 0.005} <= set(
            estimates
        )
        for value, estimate in estimates.items():
            assert abs(estimate - counts[value]) <= total * 0.0025 <= counts[value]


def test_score_quantiles(spark, data_dir, database):
    scores_by_month = defaultdict(list)
    name_matches = database.select(
        "SELECT score, match_time FROM match_history WHERE score < 1"
    )
    for score, match_time in to_sorted_tuples(name_matches):
        scores_by_month[match_time.date().replace(day=1)].append(score)
    rows = to_sorted_tuples(quality.match_score_quantiles(spark, data_dir))
    assert {row[:2] for row in rows} == {
        (month, len(scores)) for month, scores in scores_by_month.items()
    }
    for month, count, *quantiles in rows:
        for probability, value in zip((0.1, 0.5, 0.9), quantiles):
            ranks = [
                n
                for n, score in enumerate(sorted(scores_by_month[month]), 1)
                if score == value
            ]
            assert min(abs(rank - probability * count) for rank in ranks) <= 1
