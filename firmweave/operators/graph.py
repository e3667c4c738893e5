"""Connected components and nearest-seed search for graphs with high-degree nodes and long paths."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmweave.config import Limit
from firmweave.functions import spreading
from firmweave.operators.skew import (
    Tiling,
    detail_join,
    lookup_join,
    rows_in,
    rows_not_in,
)
from firmweave.session import register_module_by_value
from firmweave.sources.scratch import IterationTables, materialize

# Nearly all searches finish within this many hops, and joins are cheaper up to this depth.
_HOPS_BY_JOINS = 4


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of the edges (``a``, ``b``) with a representative node as its ``component``.

    Uses randomised contraction (Bögeholz, Brand and Todor 2020). Each iteration maps a node to
    the node with the lowest hash among itself and its neighbours. Hashing gives a pseudo-random
    order, so even a long path shrinks by a constant factor per iteration. The neighbours of a
    high-degree node are only aggregated, never collected into a list.
    """
    tables = IterationTables()
    edges = tables.store(edges.select("a", "b"), "edges")
    mappings: list[DataFrame] = []
    while not mappings or not edges.isEmpty():
        min_hash_node = "if((xxhash64(a), a) < (xxhash64(b), b), a, b)"
        mapping = materialize(
            edges.selectExpr(
                "explode(array(a, b)) AS node", f"{min_hash_node} AS first"
            )
            .groupBy("node")
            .agg(F.expr("min((xxhash64(first), first)).first AS component")),
            "merges",
        )
        mappings.append(mapping)
        contracted = edges
        for endpoint, tiling in zip("ab", Tiling.for_lookups(edges, ["a"], ["b"])):
            renamed = mapping.selectExpr(
                f"node AS {endpoint}", f"component AS new_{endpoint}"
            )
            contracted = tiling.join(contracted, renamed)
        remaining = contracted.filter("new_a != new_b").selectExpr(
            "least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b"
        )
        edges = tables.store(remaining.distinct(), "edges")

    components = mappings.pop()
    for mapping in reversed(mappings):
        final_mapping = components.selectExpr("node AS component", "component AS final")
        components = lookup_join(mapping, final_mapping, ["component"]).selectExpr(
            "node", "coalesce(final, component) AS component"
        )
    return materialize(components, "components")


def oversized_components(df: DataFrame) -> DataFrame:
    """Return the ``component`` values whose row count exceeds the per-task limit."""
    limit = Limit.ROWS_PER_TASK.of(df.sparkSession)
    return materialize(
        df.groupBy("component").count().filter(f"count > {limit}"), "oversized"
    )


@dataclass(frozen=True)
class NearestSeeds:
    """The nearest seeds of each reachable node, stored as one set label instead of a row per seed.

    Attributes:
        nodes: One row per ``node`` with its distance in ``hops`` and the ``label`` of its seed set.
        unions: Maps each union label to its member labels, one ``part`` per row. Any other label
            is a seed. Nodes with the same parts share a label.
    """

    nodes: DataFrame
    unions: DataFrame

    def parts(self) -> DataFrame:
        """Return the parts of every node label. A seed label maps only to itself."""
        seeds = self.nodes.filter(~_is_union("label")).selectExpr(
            "label", "label AS part"
        )
        return self.unions.union(seeds.distinct())

    def seeds_of(self, parts: DataFrame) -> DataFrame:
        """Expand each ``part`` into one row per ``seed`` in its set, resolving nested unions."""
        expanded = parts.selectExpr("part", "part AS seed").distinct()
        resolved = []
        members = self.unions.selectExpr("label AS seed", "part AS inner")
        while True:
            expanded = materialize(expanded, "opened")
            resolved.append(expanded.filter(~_is_union("seed")))
            if (unions := expanded.filter(_is_union("seed"))).isEmpty():
                return reduce(DataFrame.union, resolved).distinct()
            expanded = detail_join(unions, members, ["seed"]).selectExpr(
                "part", "inner AS seed"
            )
            expanded = expanded.distinct()


def nearest_seeds(seeds: DataFrame, edges: DataFrame) -> NearestSeeds:
    """Find the nearest ``seeds`` of each reachable ``node`` by multi-source breadth-first search.

    Nodes are strings, and ``edges`` must contain both directions of every edge as ``node`` and
    ``neighbour``. Each iteration advances one hop, and a node propagates a single label regardless
    of how many nearest seeds it has. After ``_HOPS_BY_JOINS`` hops, each component that is small
    enough is searched to completion within a single task.
    """
    previous = frontier = materialize(
        seeds.selectExpr("node", "node label", "0 hops"), "frontier"
    )
    levels = [frontier]
    unions = [frontier.selectExpr("label", "label AS part").limit(0)]
    for hops in count(1):
        messages = detail_join(frontier, edges, ["node"]).selectExpr(
            "neighbour node", "label part"
        )
        messages = materialize(messages.distinct(), "stepped")
        # A visited neighbour of the frontier can only be in the current or previous level.
        unvisited = rows_not_in(messages, previous.union(frontier), ["node"])
        labelled = unvisited.groupBy("node").agg(
            _set_label(), F.lit(hops).alias("hops")
        )
        previous = frontier
        frontier = materialize(labelled, "frontier")
        if frontier.isEmpty():
            break
        levels.append(frontier)
        # One representative node per union label is enough to look up its parts.
        exemplars = (
            frontier.filter(_is_union("label"))
            .groupBy("label")
            .agg(F.expr("min(node) node"))
        )
        label_parts = lookup_join(unvisited, exemplars, ["node"], "inner").select(
            "label", "part"
        )
        # Drop self-references from labels propagated unchanged, or expansion would never terminate.
        unions.append(label_parts.filter("label != part"))
        if hops == _HOPS_BY_JOINS:
            finished, frontier = _finish_search_in_tasks(frontier, previous, edges)
            levels.append(finished.filter("node IS NOT NULL").drop("part"))
            unions.append(finished.filter("node IS NULL").select("label", "part"))
    all_unions = materialize(reduce(DataFrame.union, unions).distinct(), "unions")
    return NearestSeeds(
        materialize(reduce(DataFrame.union, levels), "reached"), all_unions
    )


def _is_union(label_column: str) -> Column:
    return F.col(label_column).startswith(spreading.UNION_PREFIX)


def _set_label() -> Column:
    """Aggregate ``part`` into a label: its only value, or a union-prefixed 128-bit digest."""
    hashes = [f"hex(bit_xor(xxhash64({salt}, part)))" for salt in range(2)]
    digest = f"concat_ws('{spreading.UNION_PREFIX}', '', {', '.join(hashes)})"
    return F.expr(f"if(count(*) = 1, min(part), {digest}) AS label")


def _finish_search_in_tasks(
    frontier: DataFrame, previous: DataFrame, edges: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the completed search for small components and the frontier of oversized ones."""
    edges = rows_not_in(edges, previous, ["node"])
    edges = rows_not_in(edges, previous.selectExpr("node AS neighbour"), ["neighbour"])
    canonical_edges = edges.selectExpr("node AS a", "neighbour AS b").filter("a < b")
    components = connected_components(canonical_edges)
    edges, seeds = (
        materialize(lookup_join(df, components, ["node"], "inner"), "placed")
        for df in (edges, frontier)
    )
    oversized = oversized_components(edges)
    small_seeds, small_edges = (
        rows_not_in(df, oversized, ["component"]).groupBy("component")
        for df in (seeds, rows_in(edges, seeds, ["component"]))
    )
    register_module_by_value(spreading)
    groups = small_seeds.cogroup(small_edges)
    finished = materialize(
        groups.applyInArrow(spreading.spread_labels, spreading.PROPAGATION_SCHEMA),
        "spread",
    )
    return finished, rows_in(seeds, oversized, ["component"]).select(frontier.columns)
