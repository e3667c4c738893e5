"""Tests that skew handling distributes hot keys across tasks without changing results."""

from __future__ import annotations

import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from firmweave.config import Limit
from firmweave.operators.entities import EntityGraph
from firmweave.operators.graph import connected_components, nearest_seeds
from firmweave.operators.ranking import with_sequence_columns
from firmweave.operators.skew import Tiling, is_small, lookup_join, many_to_many_join
from firmweave.operators.summaries import summarize_set_unions
from firmweave.schemas import PAIR_IDS
from firmweave.sources import scratch
from firmweave.sources.sizes import input_size_bytes, row_count_upper_bound
from tests.support import assert_same_rows, make_df, to_sorted_tuples


def get_largest_partition_share(df) -> float:
    sizes = [row[1] for row in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_join_matches_plain_join(strained_spark, how):
    keys = [1] * 300 + [None] * 200 + [2] * 100 + list(range(50))
    df = make_df(
        strained_spark, "key bigint, n bigint", [(k, n % 7) for n, k in enumerate(keys)]
    )
    labels = [(1, "a"), (1, "b"), (None, "c"), (9, "d")]
    lookup_df = make_df(strained_spark, "key bigint, label string", labels)
    assert_same_rows(
        lookup_join(df, lookup_df, ["key"], how), df.join(lookup_df, "key", how)
    )


def test_lookup_join_distributes_duplicate_rows_across_partitions(strained_spark):
    duplicates_df = strained_spark.range(4000, numPartitions=40).selectExpr(
        "id DIV 4000 AS key"
    )
    lookup_df = make_df(strained_spark, "key bigint, label string", [(0, "a")])
    assert (
        get_largest_partition_share(lookup_join(duplicates_df, lookup_df, ["key"]))
        < 0.4
    )


def test_is_small_uses_row_count_not_file_size(spark):
    large_df = scratch.materialize(
        spark.range(3_000_000).selectExpr("1 AS key"), "many"
    )
    assert input_size_bytes(large_df) < 100_000 and not is_small(large_df)
    assert Tiling.for_lookup(large_df, ["key"]).is_needed
    small_df = scratch.materialize(large_df.limit(5_000), "few")
    assert is_small(
        small_df.filter("key > 0")
        .union(small_df)
        .distinct()
        .join(small_df, "key", "semi")
    )
    assert not is_small(small_df.join(small_df, "key"))
    assert not is_small(small_df.selectExpr("explode(sequence(1, 1000))"))


def test_tiles_all_hot_keys_when_count_exceeds_broadcast_limit(strained_spark):
    df = strained_spark.range(3000).selectExpr("id % 100 AS key", "id")
    tiling = Tiling.for_lookup(df, ["key"])
    lookup_df = strained_spark.range(90).toDF("key")
    assert tiling.heavy_count == 100 > Limit.BROADCAST_ROWS.of(strained_spark)
    assert_same_rows(tiling.join(df, lookup_df), df.filter("key < 90"))


def test_many_to_many_join_tiles_key_skewed_on_both_sides(strained_spark):
    left_df, right_df = (
        make_df(
            strained_spark,
            f"key bigint, {side} bigint",
            [(max(n, 90), n) for n in range(size)],
        )
        for side, size in (("a", 100), ("b", 120))
    )
    joined_df = many_to_many_join(left_df, right_df, ["key"])
    assert_same_rows(joined_df, left_df.join(right_df, "key"))
    assert get_largest_partition_share(joined_df) < 0.25


@pytest.mark.parametrize("session", ["spark", "strained_spark"])
def test_sequence_columns_are_correct_across_range_boundaries(request, session):
    rows = [(1, time) for time in range(200)] + [(key, 5) for key in range(2, 30)]
    expected = []
    for key in range(1, 30):
        times = [time for k, time in rows if k == key]
        totals = accumulate(time % 3 for time in times)
        expected += zip(
            [key] * len(times), times, totals, [None, *times], [*times[1:], None]
        )
    reversed_df = make_df(
        request.getfixturevalue(session), "key bigint, time bigint", rows[::-1]
    )
    assert_same_rows(
        with_sequence_columns(reversed_df, ["key"], ["time"], "time % 3", "time"),
        expected,
    )


def test_set_union_summaries_match_explicit_unions(strained_spark):
    rng = random.Random(3)
    sets = {key: set(rng.sample(range(60), 50 if key == 0 else 3)) for key in range(12)}
    keys_by_owner = {
        owner: {0, *rng.sample(range(12), owner % 4)} - {owner % 3}
        for owner in range(80)
    }
    owner_key_pairs = [
        (owner, key) for owner, keys in keys_by_owner.items() for key in keys
    ]
    summary = summarize_set_unions(
        make_df(strained_spark, "owner bigint, key bigint", owner_key_pairs),
        make_df(
            strained_spark,
            "key bigint, member bigint",
            [(k, m) for k in sets for m in sets[k]],
        ),
        ["owner"],
        ["key"],
        "member",
    ).collect()
    unions = {
        o: frozenset().union(*map(sets.get, keys))
        for o, keys in keys_by_owner.items()
        if keys
    }
    expected = [(owner, len(union), min(union)) for owner, union in unions.items()]
    assert_same_rows([(row.owner, row.size, row.least) for row in summary], expected)
    digests = {(row.digest, unions[row.owner]) for row in summary}
    assert (
        len(digests)
        == len(set(unions.values()))
        == len({row.digest for row in summary})
    )


def test_connected_components_on_long_chain_and_hub(spark):
    edges = (
        [(n, n + 1) for n in range(2000)]
        + [(5000, n) for n in range(3000, 4000)]
        + [(-1, -1)]
    )
    nodes_by_component = {}
    for node, component in to_sorted_tuples(
        connected_components(make_df(spark, "a bigint, b bigint", edges))
    ):
        nodes_by_component.setdefault(component, set()).add(node)
    assert sorted(nodes_by_component.values(), key=min) == [
        {-1},
        set(range(2001)),
        {5000, *range(3000, 4000)},
    ]


@pytest.mark.parametrize(
    ("session", "length"), [("spark", 1000), ("strained_spark", 14)]
)
def test_nearest_seeds_on_chain_with_hub(request, session, length):
    spark = request.getfixturevalue(session)
    middle = length // 2
    leaves = range(5000, 5030)
    edges = (
        [(n, n + 1) for n in range(length)]
        + [(middle, leaf) for leaf in leaves]
        + [(-1, -2)]
    )
    edges = [(str(a), str(b)) for edge in edges for a, b in (edge, edge[::-1])]
    result = nearest_seeds(
        make_df(spark, "node string", [("0",), (str(length),)]),
        make_df(spark, "node string, neighbour string", edges),
    )
    expected = [
        (abs(seed - n), seed, n) for seed in (0, length) for n in range(middle + 1)
    ]
    expected += [(leaf, seed, middle + 1) for leaf in leaves for seed in (0, length)]
    node_seeds_df = result.nodes.join(result.parts(), "label").join(
        result.seeds_of(result.parts()), "part"
    )
    assert_same_rows(
        node_seeds_df.selectExpr("bigint(node)", "bigint(seed)", "hops"), expected
    )


def test_ice_propagation_through_hub_materializes_linear_row_count(spark, monkeypatch):
    """Each source client links to a registry entry; hub client 0 links to these and to leaves."""
    size = 10_000
    row_counts = []
    original_store = scratch._stored

    def store_and_count(df, path):
        stored_df = original_store(df, path)
        row_counts.append(row_count_upper_bound(stored_df))
        return stored_df

    monkeypatch.setattr(scratch, "_stored", store_and_count)
    source_ids = range(1, size + 1)
    registry_ids = range(1, 2 * size + 1)
    records = [("client", n, None, f"{n // 2:06d}") for n in source_ids] + [
        ("client", 0, None, None)
    ]
    records += [("registry", n, None, None) for n in registry_ids]
    graph = EntityGraph(
        make_df(
            spark,
            "side string, record_id bigint, rc_and_ct string, ice string",
            records,
        ),
        make_df(
            spark,
            PAIR_IDS,
            [(n, n) for n in source_ids] + [(0, n) for n in registry_ids],
        ),
    )
    expected = [("registry", n, f"{n // 2:06d}", 1, 1) for n in source_ids]
    expected += [
        ("registry", n, "000000", 3, size // 2 + 1) for n in registry_ids[size:]
    ]
    assert_same_rows(
        graph.propagate_ice(), [*expected, ("client", 0, "000000", 2, size // 2 + 1)]
    )
    assert max(row_counts) <= 6 * size
