"""Reduce many-to-many key matches to one entry per client and one client per entry."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmweave.config import Limit, MatchConfig
from firmweave.functions.similarity import bigram_distance
from firmweave.operators.candidates import select_usable_names
from firmweave.operators.exact import STAGE_KEY
from firmweave.operators.nearest import find_nearest_neighbors
from firmweave.operators.records import split_sides, count_per_side
from firmweave.operators.selection import select_one_to_one
from firmweave.operators.skew import (
    lookup_join,
    many_to_many_join,
    rows_in,
    rows_not_in,
)
from firmweave.operators.waterfall import Waterfall
from firmweave.schemas import CLIENT_ID, ENTRY_ID, PAIR, RECORD
from firmweave.sources.scratch import materialize

# Comparing a name directly with this many others is cheaper than a nearest-neighbor search.
_DIRECT_COMPARISON_LIMIT = 5

# A client with a hot key is retried at the next threshold only if the previous one found nothing.
_DISTANCE_THRESHOLDS = (0.5, 0.75, 1.0)


def select_unique_matches(waterfall: Waterfall) -> DataFrame:
    """Reduce the waterfall's matches to one-to-one pairs by name distance (``name_dist``)."""
    matched = waterfall.records.filter("stage IS NOT NULL")
    keys = (
        matched.filter("key_value IS NOT NULL").select(*RECORD, *STAGE_KEY).distinct()
    )
    shared_keys = materialize(
        keys.groupBy(STAGE_KEY)
        .agg(*count_per_side("ids"))
        .filter("client_ids * registry_ids > 0"),
        "shared-keys",
    )
    names = matched.select(*RECORD, "cleaned").distinct()
    records = materialize(
        many_to_many_join(rows_in(keys, shared_keys, STAGE_KEY), names, RECORD),
        "holders",
    )

    limit = Limit.PAIRS_MEASURED.of(shared_keys.sparkSession)
    hot_keys = shared_keys.filter(
        f"client_ids * registry_ids > {limit} AND least(client_ids, registry_ids) > {_DIRECT_COMPARISON_LIMIT}"
    )
    candidate_dfs = [
        waterfall.name_matches,
        _compare_directly(rows_not_in(records, hot_keys, STAGE_KEY)),
    ]
    if not hot_keys.isEmpty():
        hot_key_records = materialize(rows_in(records, hot_keys, STAGE_KEY), "crowds")
        candidate_dfs += _search_hot_keys(hot_key_records, waterfall.config)

    columns = [*PAIR, "stage", "coalesce(jaccard_dist, 1) AS name_dist"]
    pairs = reduce(DataFrame.union, (df.selectExpr(*columns) for df in candidate_dfs))
    return select_one_to_one(pairs, ["name_dist"], ["name_dist"])


def _compare_directly(records: DataFrame) -> DataFrame:
    """Compute the name distance for every client-entry pair that shares a key."""
    clients, entries = split_sides(records, *STAGE_KEY, "cleaned")
    entries = entries.withColumnRenamed("cleaned", "entry_name")
    pairs = many_to_many_join(clients, entries, STAGE_KEY, Limit.PAIRS_MEASURED)
    return pairs.withColumn("jaccard_dist", bigram_distance("cleaned", "entry_name"))


def _search_hot_keys(records: DataFrame, config: MatchConfig) -> list[DataFrame]:
    """Find each client's nearest entry within a hot (placeholder) key without a cross join."""
    all_clients, all_entries = split_sides(records, *STAGE_KEY)
    # A client sharing no bigram with any entry is equidistant from all, so use the smallest id.
    first_entries = all_entries.groupBy(STAGE_KEY).agg(F.min(ENTRY_ID).alias(ENTRY_ID))
    fallback = lookup_join(all_clients, first_entries, STAGE_KEY, "inner")
    candidate_dfs = [fallback.withColumn("jaccard_dist", F.lit(1.0))]

    unmatched_clients, entries = select_usable_names(records, *STAGE_KEY)
    for threshold in _DISTANCE_THRESHOLDS:
        if unmatched_clients.isEmpty():
            break
        search_config = replace(
            config, max_distance=threshold, max_candidates=1, approximate=False
        )
        neighbors = materialize(
            find_nearest_neighbors(
                unmatched_clients, entries, search_config, STAGE_KEY
            ),
            "nearest",
        )
        candidate_dfs.append(neighbors)
        unmatched_clients = materialize(
            rows_not_in(unmatched_clients, neighbors, [CLIENT_ID]), "seekers"
        )
    return candidate_dfs
