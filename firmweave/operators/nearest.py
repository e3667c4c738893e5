"""Top-k nearest neighbor search on names, without enumerating all similar pairs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmweave.config import Limit, MatchConfig
from firmweave.operators.name_encoding import EncodedNames
from firmweave.operators.name_search import NameSearch
from firmweave.operators.ranking import top_per_key
from firmweave.operators.skew import Tiling, lookup_join, rows_in
from firmweave.sources.scratch import materialize

_MIN_DISTANCE_THRESHOLD = 0.05


def precompute_name_pairs(
    inputs: Sequence[tuple[DataFrame, DataFrame]], config: MatchConfig
) -> DataFrame | None:
    """Materialize one name search for reuse across calls to :func:`find_nearest_neighbors`.

    Returns ``None`` if a dense cluster of near-duplicate names yields too many pairs to enumerate.
    """
    queries, targets = (reduce(DataFrame.union, side) for side in zip(*inputs))
    search = NameSearch(EncodedNames.of(queries, targets, config), config)
    return None if search.is_dense else materialize(search.pairs(), "name-pairs")


def find_nearest_neighbors(
    queries: DataFrame,
    targets: DataFrame,
    config: MatchConfig,
    within: Sequence[str] = (),
    names: EncodedNames | None = None,
    name_pairs: DataFrame | None = None,
) -> DataFrame:
    """Return each query's ``config.max_candidates`` nearest targets, breaking ties by smallest id.

    Besides ``cleaned`` and ``within``, both inputs must contain only their id columns.
    Targets are ranked per distinct name before the queries are joined, so duplicate names never
    cause a many-to-many join. Pass ``names`` to reuse the encoded inputs, or ``name_pairs`` to
    reuse the result of :func:`precompute_name_pairs`.
    """
    query_id_cols, target_id_cols = (
        [column for column in df.columns if column not in ("cleaned", *within)]
        for df in (queries, targets)
    )
    left_keys = [*within, "left_name"]
    right_keys = [*within, "right_name"]
    k = config.max_candidates
    if names is None and name_pairs is None:
        names = EncodedNames.of(queries, targets, config, within)
    target_names = targets.withColumnRenamed("cleaned", "right_name")

    def limit_targets_per_name(df: DataFrame) -> DataFrame:
        """Keep the ``k`` smallest ids per name, since targets sharing a name tie on distance."""
        return top_per_key(df.distinct(), right_keys, target_id_cols, k)

    def rank_candidates(pairs: DataFrame, keys: list[str]) -> DataFrame:
        min_distances = pairs.groupBy(*keys, *target_id_cols).agg(
            F.expr("min(jaccard_dist) AS jaccard_dist")
        )
        return top_per_key(
            min_distances, keys, ["jaccard_dist", *target_id_cols], k, "candidate_rank"
        )

    def rank_materialized_pairs(pairs: DataFrame) -> DataFrame:
        top_targets = limit_targets_per_name(rows_in(target_names, pairs, right_keys))
        return rank_candidates(
            lookup_join(pairs, top_targets, right_keys, "inner"), left_keys
        )

    def search_and_rank(
        search: NameSearch, resolved_names: DataFrame | None = None
    ) -> DataFrame:
        if names.right_counts.total() > Limit.ROWS_PER_TASK.of(targets.sparkSession):
            return rank_materialized_pairs(
                materialize(search.pairs(resolved_names), "name-pairs")
            )
        # No name can overload a task, so each pair of steps on the same key can share one shuffle.
        top_targets = limit_targets_per_name(target_names.repartition(*right_keys))
        candidates = (
            search.pairs(resolved_names)
            .join(top_targets, right_keys)
            .repartition(*left_keys)
        )
        return rank_candidates(candidates, left_keys)

    def find_nearest_per_name(distance: float) -> DataFrame:
        if name_pairs is not None:
            return rank_materialized_pairs(name_pairs)
        search = NameSearch(names, replace(config, max_distance=distance))
        if not search.is_dense or distance / 2 < _MIN_DISTANCE_THRESHOLD:
            return search_and_rank(search)
        # In a dense cluster of near-duplicates, most names find k candidates at a smaller
        # distance and do not need to be compared with the whole cluster.
        close_matches = materialize(find_nearest_per_name(distance / 2), "close-names")
        resolved_names = close_matches.filter(f"candidate_rank = {k}")
        return close_matches.join(resolved_names, left_keys, "semi").unionByName(
            search_and_rank(search, resolved_names)
        )

    query_names = queries.withColumnRenamed("cleaned", "left_name")
    name_tiling, query_tiling = Tiling.for_lookups(
        query_names, left_keys, query_id_cols
    )
    candidates = name_tiling.join(
        query_names, find_nearest_per_name(config.max_distance)
    )
    return rank_candidates(query_tiling.cluster(candidates), [*within, *query_id_cols])
