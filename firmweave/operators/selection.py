"""Greedy selection of one-to-one matches from scored candidates."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firmweave.functions.similarity import round_score
from firmweave.operators.ranking import Order, top_per_key
from firmweave.operators.skew import Tiling
from firmweave.schemas import CLIENT_ID, ENTRY_ID, PAIR
from firmweave.sources.scratch import IterationTables, materialize

SCORED_PAIR = [*PAIR, "score", "jaccard_dist"]


def _client_sort_order() -> Order:
    return [round_score("score").desc(), "jaccard_dist"]


def select_one_to_one(
    pairs: DataFrame, client_order: Order, entry_order: Order
) -> DataFrame:
    """Select the top pair per client, then keep the top one of those per entry.

    Ties are broken by the smaller id for deterministic results. A client whose top entry is
    assigned to another client stays unmatched.
    """
    best_per_client = top_per_key(pairs, [CLIENT_ID], [*client_order, ENTRY_ID])
    return top_per_key(best_per_client, [ENTRY_ID], [*entry_order, CLIENT_ID])


def select_best_per_client(scored: DataFrame) -> DataFrame:
    """Return each client's best candidate and candidate count, before conflict resolution."""
    candidate_count = F.count("*").over(Window.partitionBy(CLIENT_ID)).cast("int")
    with_counts = scored.select(*SCORED_PAIR, candidate_count.alias("candidates"))
    return top_per_key(with_counts, [CLIENT_ID], [*_client_sort_order(), ENTRY_ID])


def select_best_matches(scored: DataFrame) -> DataFrame:
    """Select the name stage's one-to-one matches by score."""
    return select_one_to_one(
        scored, _client_sort_order(), [round_score("score").desc()]
    )


def select_matches_iteratively(scored: DataFrame) -> DataFrame:
    """Repeat :func:`select_best_matches` on the unmatched ids until no candidate pairs remain.

    Each round permanently removes an unmatched client's top candidate, so the number of rounds
    is bounded by the maximum number of candidates per client.
    """
    tables = IterationTables()
    remaining = tables.store(scored.select(SCORED_PAIR), "free-pairs")
    entry_tiling = Tiling.for_lookup(remaining, [ENTRY_ID])
    rounds = []
    while not rounds or not remaining.isEmpty():
        matches = materialize(select_best_matches(remaining), "won-pairs")
        rounds.append(matches.withColumn("match_round", F.lit(len(rounds) + 1)))
        unmatched = remaining.join(matches, CLIENT_ID, "anti")
        remaining = tables.store(
            entry_tiling.join(unmatched, matches.select(ENTRY_ID), "anti"), "free-pairs"
        )
    return reduce(DataFrame.unionByName, rounds)
