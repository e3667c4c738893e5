"""Maximum-weight bipartite matching, as an alternative to greedy conflict resolution."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import Literal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firmweave.functions import augmenting, bidding
from firmweave.operators.graph import connected_components, oversized_components
from firmweave.operators.ranking import top_per_key
from firmweave.operators.selection import SCORED_PAIR
from firmweave.operators.skew import (
    Tiling,
    broadcast_if_small,
    lookup_join,
    rows_in,
    rows_not_in,
)
from firmweave.schemas import CLIENT_ID, ENTRY_ID, PAIR
from firmweave.session import register_module_by_value
from firmweave.sources.scratch import IterationTables, materialize

Method = Literal["auction", "exact"]

AUCTION_TOLERANCE = 0.01


def optimal_assignment(
    scored_pairs: DataFrame, max_candidates: int, method: Method = "auction"
) -> DataFrame:
    """Return a one-to-one matching with a near-optimal total score in each connected component.

    The ``auction`` method is within 1% of the optimum. Components that fit in one task are solved
    locally, and larger ones with distributed joins, with the same result. The ``exact`` method is
    optimal but raises ValueError if a component does not fit in one task. Scores must be positive,
    and each client must have at most ``max_candidates`` pairs.
    """
    solver = {
        "auction": partial(bidding.auction_group, tolerance=AUCTION_TOLERANCE),
        "exact": augmenting.best_assignment,
    }[method]
    pairs = materialize(
        _prune_dominated_candidates(scored_pairs, max_candidates), "pairs"
    )
    # Entries are connected only through shared clients, so the graph needs only entry nodes.
    pairs_with_node = pairs.withColumn(
        "node", F.min(ENTRY_ID).over(Window.partitionBy(CLIENT_ID))
    )
    edges = (
        pairs_with_node.selectExpr("node AS a", f"{ENTRY_ID} AS b")
        .filter("a != b")
        .distinct()
    )
    component_pairs = materialize(
        lookup_join(pairs_with_node, connected_components(edges), ["node"]).selectExpr(
            "coalesce(component, node) AS component", *SCORED_PAIR
        ),
        "grouped",
    )
    oversized = oversized_components(component_pairs)
    if oversized.isEmpty():
        return _solve_in_tasks(component_pairs, solver)
    if method == "exact":
        raise ValueError("a group of candidates does not fit a task; use the auction")
    small_df, large_df = (
        filter_fn(component_pairs, oversized, ["component"])
        for filter_fn in (rows_not_in, rows_in)
    )
    return _solve_in_tasks(small_df, solver).unionByName(
        auction(large_df.select(SCORED_PAIR))
    )


def _prune_dominated_candidates(
    scored_pairs: DataFrame, max_candidates: int
) -> DataFrame:
    """Keep each entry's top k clients among those that share the same set of k candidates.

    The other k - 1 entries can match at most k - 1 of them, so one is always available to replace
    a lower-scoring client. This shrinks large groups of duplicates without changing the optimum.
    """
    candidate_set = F.sort_array(
        F.collect_list(ENTRY_ID).over(Window.partitionBy(CLIENT_ID))
    )
    pairs = scored_pairs.select(*SCORED_PAIR, candidate_set.alias("wanted"))
    score_order = [F.desc("score"), CLIENT_ID]
    ranked = top_per_key(
        pairs, ["wanted", ENTRY_ID], score_order, max_candidates, "rank"
    )
    return ranked.filter("rank <= size(wanted)").select(SCORED_PAIR)


def _solve_in_tasks(component_pairs: DataFrame, solver: Callable) -> DataFrame:
    register_module_by_value(augmenting)
    register_module_by_value(bidding)
    pairs = component_pairs.withColumn("tie_break", F.xxhash64(*PAIR))
    return (
        pairs.repartition("component")
        .sortWithinPartitions("component", CLIENT_ID, ENTRY_ID)
        .mapInArrow(
            partial(augmenting.assign_components, solver),
            pairs.drop("component").schema,
        )
        .drop("tie_break")
    )


def auction(pairs: DataFrame, tolerance: float = AUCTION_TOLERANCE) -> DataFrame:
    """Find a matching within ``tolerance`` of optimal using a join-based auction (Bertsekas 1988).

    In each iteration, every unassigned client bids for the entry with the highest gain (score minus
    price), and each entry is assigned to its highest bidder. Bids are incremented by ``tolerance``
    times the score, which bounds both the iteration count and the optimality gap. Prices only
    rise, so clients with no positive gain drop out permanently and only outbid clients bid again.
    The auction ends when no client can gain, so no pair is left with both sides unmatched.
    """
    active_pairs = pairs = materialize(pairs, "lots")
    entry_tiling = Tiling.for_lookup(pairs, [ENTRY_ID])
    gain_window = Window.partitionBy(CLIENT_ID).orderBy(
        F.desc("gain"), F.xxhash64(*PAIR), ENTRY_ID
    )
    price_order = [F.desc("price"), CLIENT_ID]
    assignments = pairs.limit(0).withColumn("price", F.lit(0.0))
    tables = IterationTables()
    while True:
        new_bids = (
            entry_tiling.join(
                active_pairs, assignments.select(ENTRY_ID, "price"), "left"
            )
            .selectExpr(*SCORED_PAIR, "score - coalesce(price, 0) AS gain")
            .filter("gain > 0")
            .withColumn("choice", F.row_number().over(gain_window))
            .withColumn("next_gain", F.lead("gain", default=0.0).over(gain_window))
            .filter("choice = 1")
            .selectExpr(
                *SCORED_PAIR, f"score * {1 + tolerance!r}D - next_gain AS price"
            )
        )
        bids = tables.store(assignments.unionByName(new_bids), "contest")
        assignments = top_per_key(bids, [ENTRY_ID], price_order)
        outbid = tables.store(
            bids.select(CLIENT_ID).join(assignments, CLIENT_ID, "anti"), "outbid"
        )
        if not (num_outbid := outbid.count()):
            return assignments.drop("price")
        active_pairs = pairs.join(
            broadcast_if_small(outbid, num_outbid), CLIENT_ID, "semi"
        )
