"""Detect duplicate clients: companies that the bank stores under two client ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmweave.config import MatchConfig
from firmweave.functions.similarity import SCORE_DECIMALS
from firmweave.operators.candidates import attach_rows, split_off_wide_ids
from firmweave.operators.name_encoding import EncodedNames
from firmweave.operators.name_search import NameSearch
from firmweave.operators.records import union_sides
from firmweave.operators.scoring import (
    SUPPORTING_FIELDS,
    supporting_field_exprs,
    name_field_combinations,
    expand_to_row_pairs,
    with_scores,
)
from firmweave.operators.skew import many_to_many_join
from firmweave.schemas import CLIENT, CLIENT_ID, ENTRY_ID, PAIR, SIDE_IDS
from firmweave.sources.scratch import materialize

MIN_DUPLICATE_SCORE = 0.5


def duplicate_clients(
    clients: DataFrame, config: MatchConfig, min_score: float = MIN_DUPLICATE_SCORE
) -> DataFrame:
    """Find client id pairs with similar names and a weighted score of at least ``min_score``.

    This is a self-join with clients also on the registry side, so the usual matching rules apply.
    Ids with the same name and fields share a *profile*. Each unordered pair of profiles is scored
    once, and only pairs that meet the threshold are expanded to their ids.
    """
    records = union_sides(clients, clients.withColumnRenamed(CLIENT_ID, ENTRY_ID))
    non_skewed, skewed_pairs = split_off_wide_ids(records, config)

    def score_and_filter(pairs: DataFrame, *keys: str) -> DataFrame:
        # Equivalent to comparing the rounded score, but avoids the cost of rounding every pair.
        meets_threshold = F.col("score") >= min_score - 0.5 * 10**-SCORE_DECIMALS
        return (
            with_scores(pairs, config)
            .filter(meets_threshold)
            .select(*keys, "jaccard_dist", "score")
        )

    profile_columns = ["cleaned", *SUPPORTING_FIELDS.values()]
    members = name_field_combinations(non_skewed.filter(F.col("side") == CLIENT))
    profile_hash = F.unhex(F.md5(F.to_json(F.struct(profile_columns))))
    members = materialize(members.withColumn("profile", profile_hash), "members")
    profiles = materialize(
        members.select("profile", *profile_columns).distinct(), "profiles"
    )
    matches = score_and_filter(
        _profile_pairs(profiles, config), *(f"profile_{s}" for s in SIDE_IDS)
    )
    for side, id_column in SIDE_IDS.items():
        ids = members.selectExpr(
            f"profile AS profile_{side}", f"record_id AS {id_column}"
        )
        matches = many_to_many_join(
            materialize(matches, "alike"), ids, [f"profile_{side}"]
        )

    matches = matches.select(*PAIR, "jaccard_dist", "score")
    if skewed_pairs is not None:
        unique_pairs = skewed_pairs.filter(f"{CLIENT_ID} < {ENTRY_ID}")
        matches = matches.union(
            score_and_filter(expand_to_row_pairs(unique_pairs, records), *PAIR)
        )
    return (
        matches.filter(f"{CLIENT_ID} != {ENTRY_ID}")
        .groupBy(F.least(*PAIR).alias("client_a"), F.greatest(*PAIR).alias("client_b"))
        .agg(F.min("jaccard_dist").alias("jaccard_dist"), F.max("score").alias("score"))
    )


def _profile_pairs(profiles: DataFrame, config: MatchConfig) -> DataFrame:
    """Return each unordered pair of profiles with similar names once, including self-pairs."""
    name_pairs = NameSearch(EncodedNames.of(profiles, profiles, config), config).pairs()
    sides = (
        profiles.selectExpr(
            f"profile AS profile_{side}", "cleaned", *supporting_field_exprs(side)
        )
        for side in SIDE_IDS
    )
    pairs = attach_rows(name_pairs.filter("left_name <= right_name"), *sides)
    return pairs.filter("left_name < right_name OR profile_client <= profile_registry")
