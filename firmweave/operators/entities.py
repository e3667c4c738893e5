"""Entity resolution: cluster records linked transitively by shared keys and historical matches."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmweave.operators.graph import connected_components, nearest_seeds
from firmweave.operators.keys import key_holders, exclude_high_frequency_keys
from firmweave.operators.records import count_per_side, select_side
from firmweave.operators.skew import (
    Tiling,
    detail_join,
    lookup_join,
    rows_in,
    rows_not_in,
)
from firmweave.operators.summaries import summarize_set_unions
from firmweave.schemas import KEY, NAME, PAIR, PREPARED_VALUES, RECORD, SIDE_IDS
from firmweave.sources.scratch import materialize

CLUSTER_KEY = ["cluster_side", "cluster_id"]


class EntityGraph:
    """Graph of records linked by past matches and shared keys, excluding high-frequency keys."""

    def __init__(self, records: DataFrame, history: DataFrame) -> None:
        self._records = records
        self._history = history

    @cached_property
    def _holders(self) -> DataFrame:
        return exclude_high_frequency_keys(
            materialize(key_holders(self._records), "holders")
        )

    @property
    def _links(self) -> DataFrame:
        """One row per link, with a sorted array of the records that it connects."""
        ids = self._records.select(RECORD).distinct()
        matched = self._history.select(PAIR).distinct()
        for side, id_column in SIDE_IDS.items():
            known_ids = select_side(ids, side)
            matched = Tiling.for_lookup(self._history, [id_column]).join(
                matched, known_ids, "semi"
            )
        endpoints = ", ".join(
            f"('{s}' AS side, {id_} AS record_id)" for s, id_ in SIDE_IDS.items()
        )
        # With high-frequency keys excluded, collect_list is bounded at ten records per side.
        members = F.sort_array(F.collect_list(F.struct(RECORD))).alias("members")
        shared_keys = (
            self._holders.groupBy(KEY).agg(members).filter("size(members) > 1")
        )
        return (
            shared_keys.select("members")
            .union(matched.selectExpr(f"array({endpoints})"))
            .distinct()
        )

    def clusters(self) -> DataFrame:
        """Return each record with its cluster's key and size.

        The key is the cluster's first record, with clients sorted before registry entries.
        """
        star_edges = self._links.selectExpr(
            "members[0] AS a", "explode(slice(members, 2, size(members))) AS b"
        )
        assignments = (
            self._records.select(RECORD)
            .distinct()
            .selectExpr("struct(side, record_id) AS node")
            .join(connected_components(star_edges), "node", "left")
            .selectExpr("node", "coalesce(component, node) AS component")
        )
        assignments = materialize(assignments, "placed")
        summary = assignments.groupBy("component").agg(
            F.min("node").alias("first"), F.count("*").alias("cluster_size")
        )
        return lookup_join(assignments, summary, ["component"], "inner").selectExpr(
            "node.*",
            "first.side AS cluster_side",
            "first.record_id AS cluster_id",
            "cluster_size",
        )

    def golden_records(self, clusters: DataFrame) -> DataFrame:
        """Build one golden record per cluster from each field's most common value among members.

        Ties are broken by preferring a value found in the registry, then the smallest value.
        """
        names = self._records.unpivot(
            RECORD, [NAME, "sigle"], "field", "value"
        ).distinct()
        keys = self._holders.selectExpr(
            *RECORD, "key_type AS field", "key_value AS value"
        )
        # A row with a null field represents the member itself, so one pass also counts members.
        member_values = lookup_join(
            names.union(keys).filter("value != ''"), clusters, RECORD, "inner"
        )
        value_counts = (
            member_values.unionByName(clusters, allowMissingColumns=True)
            .groupBy(*CLUSTER_KEY, "field", "value")
            .agg(*count_per_side("ids"))
        )
        sort_key = "(-client_ids - registry_ids, registry_ids = 0, value)"
        return value_counts.groupBy(CLUSTER_KEY).agg(
            *(
                F.expr(f"max({s}_ids) FILTER (WHERE field IS NULL) AS {s}_ids")
                for s in SIDE_IDS
            ),
            *(
                F.expr(
                    f"min_by(value, {sort_key}) FILTER (WHERE field = '{field}') AS {field}"
                )
                for field in PREPARED_VALUES
            ),
        )

    def propagate_ice(self) -> DataFrame:
        """Propagate ICEs to records without a usable one from the nearest linked records with one.

        The traversal propagates one label per set of nearest sources. Values are looked up at the
        end, once per label, so a hub between M sources and N records costs O(M + N).
        """
        source_ices = self._holders.filter(
            "key_type = 'ice' AND key_value != ''"
        ).selectExpr("concat(side, ':', record_id) AS node", "key_value AS ice")
        source_ices = materialize(source_ices, "offers")
        all_edges = (
            self._links.selectExpr(
                "transform(members, m -> concat(m.side, ':', m.record_id)) ends"
            )
            .selectExpr("ends", "explode(ends) AS node")
            .selectExpr("node", "explode(array_remove(ends, node)) AS neighbour")
        )
        sources = source_ices.selectExpr("node AS neighbour")
        edges = materialize(rows_not_in(all_edges, sources, ["neighbour"]), "edges")

        nearest = nearest_seeds(
            rows_in(edges, source_ices, ["node"]).select("node").distinct(), edges
        )
        parts = materialize(nearest.parts(), "parts")
        seeds = materialize(nearest.seeds_of(parts).toDF("part", "node"), "seeds")
        ice_values = (
            detail_join(seeds, source_ices, ["node"]).select("part", "ice").distinct()
        )
        ice_options = summarize_set_unions(
            parts, materialize(ice_values, "values"), ["label"], ["part"], "ice"
        )
        return lookup_join(
            nearest.nodes.filter("hops > 0"), ice_options, ["label"], "inner"
        ).selectExpr(
            "split_part(node, ':', 1) AS side",
            "bigint(split_part(node, ':', 2)) AS record_id",
            "least AS ice",
            "hops",
            "size AS ice_options",
        )
