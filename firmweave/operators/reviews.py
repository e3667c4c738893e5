"""Evaluate match quality against manual reviews and sample matches for further review."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmweave.functions.similarity import round_score
from firmweave.operators.exact import KEY_STAGES, STAGE_KEY
from firmweave.operators.ranking import top_per_key
from firmweave.operators.records import select_side
from firmweave.operators.scoring import with_similarities
from firmweave.operators.skew import Tiling, detail_join, many_to_many_join
from firmweave.operators.summaries import fill_missing_counts
from firmweave.operators.waterfall import NAME_STAGE, Waterfall
from firmweave.schemas import CLIENT_ID, ENTRY_ID, PAIR, SIDE_IDS
from firmweave.sources.scratch import materialize

STRONG_NAME_SCORE = 0.5

_PRECISION = "try_divide(confirmed, confirmed + refuted) AS match_precision"


def get_latest_verdicts(reviews: DataFrame) -> DataFrame:
    """Return the latest non-null review verdict for each pair."""
    decided = reviews.filter("is_match IS NOT NULL")
    latest = top_per_key(decided, PAIR, [F.desc("reviewed_at"), F.desc("review_id")])
    return latest.select(*PAIR, "is_match", "reviewed_at")


def build_review_features(
    reviews: DataFrame, records: DataFrame, **extra: Column
) -> DataFrame:
    """Return the latest verdict and similarities of each reviewed pair with both ids prepared."""
    return with_similarities(get_latest_verdicts(reviews), records, **extra)


def _verdict_counts() -> list[Column]:
    return [
        F.expr("count_if(is_match) AS confirmed"),
        F.expr("count_if(NOT is_match) AS refuted"),
    ]


def _filter_exact_matches(pairs: DataFrame, waterfall: Waterfall) -> DataFrame:
    """Return the distinct rows of ``pairs`` matched by an exact stage, with that stage added."""
    clients, entries = waterfall.key_holders
    return (
        detail_join(pairs, clients, [CLIENT_ID])
        .join(entries, [ENTRY_ID, *STAGE_KEY], "semi")
        .select(*pairs.columns, "stage")
        .distinct()
    )


def evaluate_match_quality(waterfall: Waterfall, reviews: DataFrame) -> DataFrame:
    """Compute precision and recall per stage and overall.

    Exact-match counts are derived from key group sizes; only the reviewed pairs are generated.
    """
    ground_truth = get_latest_verdicts(reviews)
    for side, id_column in SIDE_IDS.items():
        prepared_ids = select_side(waterfall.records, side).distinct()
        ground_truth = Tiling.for_lookup(reviews, [id_column]).join(
            ground_truth, prepared_ids, "semi"
        )
    ground_truth = materialize(ground_truth, "truth")

    name_matches = waterfall.name_matches.join(ground_truth, PAIR, "left")
    counts = (
        name_matches.selectExpr("stage", "1L AS pairs", "is_match")
        .union(waterfall.key_reach.selectExpr("stage", "size", "NULL"))
        .union(
            _filter_exact_matches(ground_truth, waterfall).selectExpr(
                "stage", "0", "is_match"
            )
        )
        .withColumn("stage", F.expr("explode(array(stage, 'all'))"))
        .groupBy("stage")
        .agg(F.sum("pairs").alias("pairs"), *_verdict_counts())
    )
    true_pair_count = ground_truth.filter("is_match").count()
    return fill_missing_counts(
        counts, "stage", [*KEY_STAGES, NAME_STAGE, "all"]
    ).selectExpr(
        "*", _PRECISION, f"try_divide(confirmed, {true_pair_count}) AS match_recall"
    )


def sweep_thresholds(
    name_matches: DataFrame,
    reviews: DataFrame,
    thresholds_pct: range = range(20, 100, 5),
) -> DataFrame:
    """Report the count and quality of name matches retained at each score threshold (percent)."""
    labeled = name_matches.select(*PAIR, "score").join(
        get_latest_verdicts(reviews), PAIR, "left"
    )
    labeled = materialize(labeled, "judged")
    counts = (
        labeled.withColumn("min_score_pct", F.explode(F.lit(list(thresholds_pct))))
        .filter(round_score("score") >= F.col("min_score_pct") / 100)
        .groupBy("min_score_pct")
        .agg(F.count("*").alias("kept"), *_verdict_counts())
    )
    true_match_count = labeled.filter("is_match").count()
    return fill_missing_counts(counts, "min_score_pct", thresholds_pct).selectExpr(
        "*", _PRECISION, f"try_divide(confirmed, {true_match_count}) AS true_retained"
    )


def sample_for_review(
    waterfall: Waterfall, reviews: DataFrame, per_stratum: int = 50
) -> DataFrame:
    """Return a stratified sample of unreviewed matches, taking the lowest SHA-256 pair hashes.

    Each stratum's size gives an estimated hash cutoff. Pairs above it are filtered out as the
    exact matches are generated, which avoids shuffling all the pairs of a placeholder key.
    """
    reviewed = reviews.select(PAIR).distinct()
    is_strong = round_score("score") >= STRONG_NAME_SCORE
    name_stratum = F.when(is_strong, "name_strong").otherwise("name_weak")
    name_matches = waterfall.name_matches.select(*PAIR, name_stratum.alias("stratum"))
    name_matches = materialize(name_matches.join(reviewed, PAIR, "anti"), "name-strata")
    # Safe to collect: one row per stratum, so at most four rows.
    sizes = dict(
        name_matches.selectExpr("stratum", "1L AS pairs")
        .union(waterfall.key_reach.select("stage", "size"))
        .union(_filter_exact_matches(reviewed, waterfall).selectExpr("stage", "-1"))
        .groupBy("stratum")
        .sum("pairs")
        .collect()
    )
    stratum_size = F.lit(None).cast("long")
    for stratum, size in sizes.items():
        stratum_size = F.when(F.col("stratum") == stratum, size).otherwise(stratum_size)

    exact_matches = many_to_many_join(*waterfall.key_holders, STAGE_KEY).selectExpr(
        *PAIR, "stage AS stratum"
    )
    matches = exact_matches.union(name_matches).withColumn("stratum_size", stratum_size)
    pair_hash = F.sha2(F.concat_ws(":", *PAIR), 256)
    hash_fraction = (
        F.conv(F.substring(pair_hash, 1, 13), 16, 10).cast("double") / 16**13
    )
    target_count = sum(min(size, per_stratum) for size in sizes.values())
    rank_cutoff = 4 * per_stratum
    while True:
        candidates = matches.filter(
            hash_fraction * F.col("stratum_size") <= rank_cutoff
        ).distinct()
        unreviewed = candidates.join(reviewed, PAIR, "anti")
        sample = materialize(
            top_per_key(unreviewed, ["stratum"], [pair_hash], per_stratum), "drawn"
        )
        if sample.count() == target_count or rank_cutoff >= max(sizes.values()):
            weight = f"stratum_size / least(stratum_size, {per_stratum})"
            return sample.selectExpr("*", f"{weight} AS sample_weight")
        rank_cutoff *= 4
