"""Find connected components within groups, emitting spanning trees instead of all links."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmweave.config import Limit
from firmweave.llm.arrays import union_roots
from firmweave.llm.tiles import (
    WITHIN,
    all_slice_ids,
    map_tiles,
    assign_slice,
    probe_tiles,
    slice_count,
    tile_pairs,
)
from firmweave.operators.graph import connected_components
from firmweave.sources.scratch import materialize

# Takes two arrays of row indices and returns a boolean mask of the linked pairs.
PairPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]

_PASSTHROUGH_COLUMNS = ["group", "slices", "leader", "weight", "id"]
_ROOTS_SCHEMA = "group long, slices int, leader long, weight long, id long, root long"


def find_spanning_links(
    members_df: DataFrame,
    features_df: DataFrame,
    predicate_factory: Callable[[pa.RecordBatch], PairPredicate],
    slice_capacity: int,
) -> DataFrame:
    """Return links (``a``, ``b``) with the same connectivity as comparing all pairs in each group.

    ``features_df`` holds the predicate's inputs, keyed by ``id``. A group whose total weight
    exceeds ``slice_capacity`` is sliced, and its leader (the minimum id) is replicated to every
    slice. Members connected to the leader in their own slice need not be compared with each other,
    so a large group of duplicates takes linear work. Only the remaining members are compared with
    the rest of their group.
    """
    groups_df = members_df.groupBy("group").agg(
        slice_count(slice_capacity).alias("slices"),
        F.min("id").alias("leader"),
        F.count("*").alias("size"),
    )
    # Materialize before the join so that adaptive query execution can split skewed groups.
    groups_df = materialize(groups_df.filter("size > 1").drop("size"), "groups")

    assigned_slice = F.array(assign_slice("slices"))
    target_slices = F.when(F.expr("id = leader"), all_slice_ids("slices")).otherwise(
        assigned_slice
    )
    sliced_df = (
        members_df.join(groups_df, "group")
        .join(features_df, "id")
        .withColumn("left_slice", F.explode(target_slices))
        .withColumns({"right_slice": F.col("left_slice"), "side": F.lit(WITHIN)})
    )
    is_needed_sql = "id != root OR (slices > 1 AND id != leader)"
    roots_df = materialize(
        _find_tile_roots(sliced_df, predicate_factory).filter(is_needed_sql), "rooted"
    )

    multi_slice_df = roots_df.filter("slices > 1")
    is_disconnected = F.expr("root != leader")
    if not multi_slice_df.filter(is_disconnected).isEmpty():
        probe_groups = multi_slice_df.filter(is_disconnected).groupBy("group")
        probe_groups = materialize(
            probe_groups.agg(slice_count(slice_capacity).alias("probe_slices")), "loose"
        )
        tiles_df = probe_tiles(
            multi_slice_df.join(probe_groups, "group").join(features_df, "id"),
            is_disconnected,
        )
        roots_df = roots_df.union(_find_tile_roots(tiles_df, predicate_factory))
    return roots_df.filter("id != root").selectExpr("root AS a", "id AS b")


def assign_component_ids(links_df: DataFrame) -> DataFrame:
    """Map each ``id`` in the links (``a``, ``b``) to the minimum id in its connected component.

    The result's second column is ``component_id``. Components are computed with distributed joins,
    unless the link count is small enough to fit in a single task.
    """
    links_df = materialize(links_df.select("a", "b").distinct(), "links")
    if links_df.count() <= Limit.ROWS_PER_TASK.of(links_df.sparkSession):
        components_df = links_df.coalesce(1).mapInArrow(
            _contract_links, "id long, component_id long"
        )
    else:
        nodes_df = connected_components(links_df)
        min_ids_df = nodes_df.groupBy("component").agg(
            F.min("node").alias("component_id")
        )
        joined_df = nodes_df.join(materialize(min_ids_df, "names"), "component")
        components_df = joined_df.selectExpr("node AS id", "component_id")
    return materialize(components_df, "components")


def _find_tile_roots(
    tiles_df: DataFrame, predicate_factory: Callable[[pa.RecordBatch], PairPredicate]
) -> DataFrame:
    """Find each row's union-find ``root`` within its tile, skipping already connected pairs."""

    def find_roots(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        is_linked = predicate_factory(batch)
        roots = np.arange(batch.num_rows)
        for left, right in tile_pairs(batch):
            if (disconnected_mask := roots[left] != roots[right]).any():
                left = left[disconnected_mask]
                right = right[disconnected_mask]
                link_mask = is_linked(left, right)
                union_roots(roots, left[link_mask], right[link_mask])
        yield batch.select(_PASSTHROUGH_COLUMNS).append_column(
            "root", batch["id"].take(roots)
        )

    return map_tiles(tiles_df, find_roots, _ROOTS_SCHEMA)


def _contract_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    endpoints = [np.column_stack([batch["a"], batch["b"]]).ravel() for batch in batches]
    if endpoints:
        ids, node_indices = np.unique(np.concatenate(endpoints), return_inverse=True)
        roots = np.arange(len(ids))
        union_roots(roots, node_indices[0::2], node_indices[1::2])
        yield pa.record_batch({"id": ids, "component_id": ids[roots]})
