"""Compute name distances, field similarities and weighted scores for pairs of ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmweave.config import Limit, MatchConfig
from firmweave.functions.similarity import (
    round_score,
    edit_similarity,
    jaccard_distance,
)
from firmweave.functions.text import bigrams
from firmweave.operators.records import pair_value_exprs, select_side, find_skewed_ids
from firmweave.operators.skew import Tiling, many_to_many_join
from firmweave.schemas import COPIED_FIELDS, COPIED_NAMES, PAIR, RECORD, SIDE_IDS

# Fields scored in addition to the name, mapped from short name to prepared column.
SUPPORTING_FIELDS = {"rc": "rc_and_ct", "sigle": "sigle", "ice": "ice"}

SIMILARITIES = ["sim_name", *(f"sim_{field}" for field in SUPPORTING_FIELDS)]
SCORES = ["score_name", *(f"score_{field}" for field in SUPPORTING_FIELDS), "score"]


def expand_to_row_pairs(pairs: DataFrame, records: DataFrame) -> DataFrame:
    """Expand each id pair to every combination of its prepared rows (usually just one)."""
    bigram_columns = [
        bigrams(f"cleaned_{side}").alias(f"bigrams_{side}") for side in SIDE_IDS
    ]
    side_dfs = [
        select_side(records, s, *pair_value_exprs(s), f"cleaned AS cleaned_{s}")
        for s in SIDE_IDS
    ]
    if find_skewed_ids(records).isEmpty():
        for tiling, side_df in zip(
            Tiling.for_lookups(pairs, *([id_] for id_ in PAIR)), side_dfs
        ):
            pairs = tiling.join(pairs, side_df)
        return pairs.select("*", *bigram_columns)
    # This join fans out, so compute bigrams before it rather than once per pair.
    for id_column, side_df, bigram_column in zip(PAIR, side_dfs, bigram_columns):
        pairs = many_to_many_join(
            pairs, side_df.select("*", bigram_column), [id_column], Limit.PAIRS_MEASURED
        )
    return pairs


def name_field_combinations(records: DataFrame) -> DataFrame:
    """Combine each usable name of an id with the supporting fields of each of its rows.

    Names and fields are scored independently, so a name-similarity join on the result has all
    the scoring inputs for a pair, and most pairs can be dropped or counted before any shuffle.
    The output is quadratic in the rows per id, so ``records`` should not contain skewed ids.
    """
    names = records.filter("cleaned IS NOT NULL").select(*RECORD, "cleaned")
    fields = records.select(*RECORD, *SUPPORTING_FIELDS.values())
    return names.join(fields, RECORD).distinct()


def supporting_field_exprs(side: str) -> list[str]:
    """Return SQL expressions that alias the supporting fields with a ``side`` suffix."""
    return [f"{column} AS {column}_{side}" for column in SUPPORTING_FIELDS.values()]


def name_distance() -> Column:
    """Return the Jaccard distance between the names in a row from :func:`expand_to_row_pairs`."""
    return jaccard_distance("bigrams_client", "bigrams_registry")


def field_similarities() -> dict[str, Column]:
    """Return the similarity of each supporting field's ``_client`` and ``_registry`` columns."""
    return {
        f"sim_{field}": edit_similarity(f"{column}_client", f"{column}_registry")
        for field, column in SUPPORTING_FIELDS.items()
    }


def with_name_distance(pairs: DataFrame, records: DataFrame) -> DataFrame:
    """Add the minimum ``jaccard_dist`` between each pair's names, or null if a side has no name.

    No distance threshold is applied. Pairs with an id that has no prepared row are dropped.
    """
    min_distance = F.min(name_distance()).alias("jaccard_dist")
    return expand_to_row_pairs(pairs, records).groupBy(pairs.columns).agg(min_distance)


def with_similarities(
    pairs: DataFrame, records: DataFrame, **extra: Column
) -> DataFrame:
    """Add the four similarities and any ``extra`` ones, each the maximum over the pair's rows."""
    similarities = {
        "sim_name": F.coalesce(1.0 - name_distance(), F.lit(0.0)),
        **field_similarities(),
        **extra,
    }
    max_similarities = [
        F.max(value).alias(name) for name, value in similarities.items()
    ]
    return (
        expand_to_row_pairs(pairs, records)
        .groupBy(pairs.columns)
        .agg(*max_similarities)
    )


def with_scores(row_pairs: DataFrame, config: MatchConfig) -> DataFrame:
    """Add weighted score columns. Requires ``jaccard_dist`` and both sides' supporting fields."""
    weights = {
        "rc": config.rc_weight,
        "sigle": config.sigle_weight,
        "ice": config.ice_weight,
    }
    threshold = float(config.field_threshold)
    field_score_exprs = [
        f"if(sim_{field} > {threshold!r}D, sim_{field} * {float(weight)!r}D, 0) AS score_{field}"
        for field, weight in weights.items()
    ]
    name_score_expr = (
        f"(1 - jaccard_dist) * {float(config.name_weight)!r}D AS score_name"
    )
    return (
        row_pairs.withColumns(field_similarities())
        .selectExpr(*row_pairs.columns, name_score_expr, *field_score_exprs)
        .selectExpr("*", f"{' + '.join(SCORES[:-1])} AS score")
    )


def score_candidates(
    candidates: DataFrame, records: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return one scored row per candidate, with its nearest names and best-scoring rows' fields."""
    pair_columns = [*PAIR, "jaccard_dist"]
    best_fields = F.struct(
        (-round_score("score")).alias("rank"), *COPIED_FIELDS, *SCORES
    )
    distance = F.coalesce(name_distance(), F.lit(float("inf")))
    nearest_names = F.struct(distance.alias("rank"), *COPIED_NAMES)
    return (
        with_scores(
            expand_to_row_pairs(candidates.select(pair_columns), records), config
        )
        .select(
            *pair_columns, best_fields.alias("fields"), nearest_names.alias("names")
        )
        .groupBy(pair_columns)
        .agg(F.min("fields").alias("fields"), F.min("names").alias("names"))
        .selectExpr(*pair_columns, "fields.*", "names.*")
        .selectExpr(*pair_columns, *COPIED_FIELDS, *COPIED_NAMES, *SCORES)
    )
