"""Test the name search against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
import string
from collections import defaultdict
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from firmweave.config import Limit, MatchConfig
from firmweave.functions import narrowing
from firmweave.functions.text import ALL_BIGRAMS
from firmweave.operators.candidates import recompute_distances
from firmweave.operators.name_encoding import EncodedNames
from firmweave.operators.name_search import NameSearch
from firmweave.operators.nearest import find_nearest_neighbors
from firmweave.schemas import PAIR_IDS, PREPARED_VALUES, SIDE_IDS
from firmweave.stores.candidates import CandidateStore
from firmweave.stores.signatures import SignatureIndex
from tests.brute_force import jaccard_distance
from tests.support import assert_same_rows, make_df, to_sorted_tuples


def generate_name_variants(seed: int) -> list[str]:
    """Generate short names from a small alphabet, near-duplicates and substrings of a long name."""
    rng = random.Random(seed)
    long_name = "".join(
        random.Random(0).choices(string.ascii_lowercase + string.digits, k=900)
    )
    return [
        *("".join(rng.choices("abcdef", k=rng.randrange(2, 14))) for _ in range(500)),
        *(f"comptoirmaritime{rng.randrange(10_000)}" for _ in range(60)),
        *(long_name[rng.randrange(9) : rng.randrange(25, 130)] for _ in range(40)),
        long_name,
        "aa",
        "aaaa",
    ]


LEFT = generate_name_variants(1)
RIGHT = generate_name_variants(2)


def search(spark, config, left=LEFT, right=RIGHT):
    input_dfs = (
        make_df(spark, "cleaned string", zip(names)) for names in (left, right)
    )
    return NameSearch(EncodedNames.of(*input_dfs, config), config)


def get_similar_pairs(max_distance):
    pairs = ((a, b, jaccard_distance(a, b)) for a in set(LEFT) for b in set(RIGHT))
    return [pair for pair in pairs if pair[2] < max_distance]


@pytest.mark.parametrize("max_distance", [0.1, 0.3, 0.5, 0.75, 1.0])
def test_refined_and_tiled_blocks_emit_each_pair_once(strained_spark, max_distance):
    result_df = search(strained_spark, MatchConfig(max_distance=max_distance)).pairs()
    assert_same_rows(result_df, get_similar_pairs(max_distance))


@pytest.mark.parametrize(
    ("postings", "join"), [(250_000, "BroadcastHashJoin"), (10, "SortMergeJoin")]
)
def test_left_side_is_broadcast_only_when_small(spark, capsys, postings, join):
    session = spark.newSession()
    session.conf.set(Limit.BROADCAST_POSTINGS.setting, postings)
    result_df = search(session, MatchConfig()).pairs()
    result_df.explain()
    assert join in capsys.readouterr().out
    assert_same_rows(result_df, get_similar_pairs(0.5))


@pytest.fixture
def crowded_spark(spark):
    """Return a session in which small blocks are treated as skewed but still fit in one task."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set(Limit.COMPARISONS_UNCHECKED.setting, 100)
    session.conf.set(Limit.COMPARISONS_PER_ROW.setting, 1)
    return session


def count_shuffled_rows(plan) -> int:
    shuffle_metric = plan.metrics().get("shuffleRecordsWritten")
    children = plan.children()
    child_total = sum(
        count_shuffled_rows(children.apply(n)) for n in range(children.size())
    )
    return child_total + (
        shuffle_metric.get().value() if shuffle_metric.isDefined() else 0
    )


def test_skewed_blocks_shuffle_each_name_once_per_rare_bigram(crowded_spark):
    rng = random.Random(3)
    left, right = (
        {"".join(rng.choices("abcdefghij", k=10)) for _ in range(900)} for _ in "lr"
    )
    result_df = search(crowded_spark, MatchConfig(), left, right).pairs()
    pairs = ((a, b, jaccard_distance(a, b)) for a in left for b in right)
    assert_same_rows(result_df.collect(), [pair for pair in pairs if pair[2] < 0.5])
    # Prefix filter: with at most nine bigrams, a similar name must share one of the five rarest.
    assert (
        0
        < count_shuffled_rows(result_df._jdf.queryExecution().executedPlan())
        <= 5 * 1800
    )


def test_skewed_blocks_pair_names_only_within_same_non_null_scope(crowded_spark):
    input_dfs = (
        make_df(
            crowded_spark,
            "cleaned string, town int",
            [(n, t) for n in names for t in towns],
        )
        for names, towns in ((LEFT, (1, 2, None)), (RIGHT, (1, 3, None)))
    )
    result_df = NameSearch(
        EncodedNames.of(*input_dfs, MatchConfig(), ["town"]), MatchConfig()
    ).pairs()
    assert_same_rows(result_df, [(1, *pair) for pair in get_similar_pairs(0.5)])


@pytest.mark.parametrize("posting_cost", [0, 1, 10**6])
@pytest.mark.parametrize("max_distance", [0.1, 0.5, 0.75, 1.0])
def test_in_task_block_refinement_emits_each_pair_once(
    monkeypatch, max_distance, posting_cost
):
    monkeypatch.setattr(narrowing, "_COMPARISONS_PER_POSTING", posting_cost)
    monkeypatch.setattr(narrowing, "_PORTION", 2048)

    def make_posting(name, is_left):
        slack = int(len(set(zip(name, name[1:]))) * max_distance)
        return dict(
            name=name, is_left=is_left, is_guest=False, position=0, slack=slack, skips=0
        )

    postings = [make_posting(n, False) for n in set(RIGHT)] + [
        make_posting(n, True) for n in set(LEFT)
    ]
    ranks = narrowing.build_rank_table(
        {bigram: rank for rank, bigram in enumerate(ALL_BIGRAMS)}
    )
    slack_ratio = max_distance / (2 - max_distance) + 1e-9
    block = narrowing.SkewedBlock(pa.Table.from_pylist(postings), ranks, slack_ratio)
    actual = pa.concat_tables(map(pa.table, block.pairs(max_distance)))
    assert_same_rows(actual, get_similar_pairs(max_distance))


def test_approximate_search_returns_deterministic_high_recall_subset(
    spark, strained_spark
):
    config = MatchConfig(approximate=True)
    approx_pairs = to_sorted_tuples(search(spark, config).pairs())
    exact_pairs = set(get_similar_pairs(0.5))
    assert (
        {pair for pair in exact_pairs if pair[2] == 0}
        <= set(approx_pairs)
        <= exact_pairs
    )
    assert len(approx_pairs) >= 0.9 * len(exact_pairs)
    assert (
        to_sorted_tuples(
            search(strained_spark, config, LEFT[::-1], RIGHT[::-1]).pairs()
        )
        == approx_pairs
    )


def test_false_negatives_are_independent_of_other_names(spark):
    config = MatchConfig(approximate=True, hash_tables=2)
    full_input_pairs = to_sorted_tuples(search(spark, config).pairs())
    left, right = LEFT[:200], RIGHT[100:400]
    expected = [
        pair for pair in full_input_pairs if pair[0] in left and pair[1] in right
    ]
    assert len(full_input_pairs) < len(get_similar_pairs(0.5))
    assert to_sorted_tuples(search(spark, config, left, right).pairs()) == expected


def test_nearest_neighbors_are_exact_with_duplicates_and_near_duplicates(
    strained_spark,
):
    queries = [
        (n % 550, name) for n, name in enumerate(LEFT + ["comptoirmaritime"] * 40)
    ]
    targets = [
        (n % 570, name) for n, name in enumerate(RIGHT + ["comptoirmaritime"] * 40)
    ]
    min_distances = defaultdict(dict)
    for query_id, a in queries:
        for target_id, b in targets:
            if (distance := jaccard_distance(a, b)) < min_distances[query_id].get(
                target_id, 0.5
            ):
                min_distances[query_id][target_id] = distance
    expected = [
        (query_id, target_id, distance, rank)
        for query_id, neighbors in min_distances.items()
        for rank, (distance, target_id) in enumerate(
            sorted(zip(neighbors.values(), neighbors))[:3], 1
        )
    ]
    assert search(strained_spark, MatchConfig()).is_dense
    result_df = find_nearest_neighbors(
        make_df(strained_spark, "seeker bigint, cleaned string", queries),
        make_df(strained_spark, "target bigint, cleaned string", targets),
        MatchConfig(max_candidates=3),
    )
    assert_same_rows(result_df, expected)


def test_recompute_distances_uses_closest_names_of_both_ids(spark):
    names_by_id = {1: ["abcde"], 2: ["abcdx", "abcde"]}
    rows = [
        (side, id_, name)
        for side in SIDE_IDS
        for id_ in names_by_id
        for name in names_by_id[id_]
    ]
    value_schema = ", ".join(f"{column} string" for column in PREPARED_VALUES)
    records_df = make_df(
        spark, f"side string, record_id bigint, cleaned string, {value_schema}", rows
    )
    candidates = [(1, 1, 0.0), (1, 2, 0.4), (2, 1, 0.4), (2, 2, 0.4)]
    pairs_df = make_df(spark, f"{PAIR_IDS}, jaccard_dist double", candidates)
    assert_same_rows(
        recompute_distances(pairs_df, records_df),
        [(*pair[:2], 0.0) for pair in candidates],
    )


def test_persisted_index_is_searchable_after_reload(spark, tmp_path):
    records = [
        ("client", 1, name) for name in ("the okapi trading", "okapi tradings", None)
    ]
    records = make_df(
        spark, "side string, record_id bigint, raison_sociale string", records
    )
    stop_words_df = make_df(spark, "word string", [("the",)])
    index_dir = str(tmp_path / "index")
    SignatureIndex.write(
        records, stop_words_df, index_dir, MatchConfig(hash_tables=2, seed=7)
    )

    index = SignatureIndex(spark, index_dir)
    queries_df = make_df(
        spark, "line int, raison_sociale string", [(5, "Okapi The Trading"), (6, "x")]
    )
    assert to_sorted_tuples(index.search(queries_df, 1)) == [(5, "client", 1, 0.0)]
    with pytest.raises(ValueError, match="only 2 hash tables"):
        index.search(queries_df, 3)


def test_encoded_names_are_deduplicated_and_partitioned_by_side(spark):
    input_dfs = (
        make_df(spark, "cleaned string", zip(names * 2)) for names in (LEFT, RIGHT)
    )
    encoded_df = EncodedNames.of(*input_dfs, MatchConfig()).rows
    rows = to_sorted_tuples(
        encoded_df.selectExpr("input_file_name()", "is_left", "name")
    )
    expected = [
        *((True, name) for name in set(LEFT)),
        *((False, name) for name in set(RIGHT)),
    ]
    assert_same_rows([row[1:] for row in rows], expected)
    assert len({row[:2] for row in rows}) == len({row[0] for row in rows})


@pytest.mark.parametrize("config", [MatchConfig(), MatchConfig(approximate=True)])
def test_updates_reuse_encoded_clients_and_handle_duplicates_and_nulls(
    spark, tmp_path, config
):
    clients = [
        (1, "okapi"),
        (1, "okapi"),
        (1, None),
        (2, "kivu"),
        (2, "ruche"),
        (3, None),
    ]
    registry = [(11, "okapi"), (12, "kivu"), (12, "kivu"), (13, None)]
    rows = [
        *(("client", *row) for row in clients),
        *(("registry", *row) for row in registry),
    ]
    value_schema = ", ".join(f"{column} string" for column in PREPARED_VALUES)
    records_df = make_df(
        spark, f"side string, record_id bigint, cleaned string, {value_schema}", rows
    )
    updated_rows = [(11, "okapi"), (12, "okapi"), (13, "ruche"), (13, "ruche")]
    updates_df = make_df(spark, "bilid bigint, cleaned string", updated_rows)

    with mock.patch.object(EncodedNames, "of", wraps=EncodedNames.of) as encode_spy:
        store = CandidateStore(str(tmp_path), records_df, config)
        changes_df = store.update(updates_df)
    added = [(1, 12, "added", None, 0.0), (2, 13, "added", None, 0.0)]
    assert_same_rows(changes_df, [*added, (2, 12, "removed", 0.0, None)])
    assert store.update(updates_df).isEmpty()
    assert to_sorted_tuples(store.read()) == [(1, 11, 0.0), (1, 12, 0.0), (2, 13, 0.0)]
    assert encode_spy.call_count == 1
