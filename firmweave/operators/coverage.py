"""Report the waterfall's match coverage and revalidate historical matches."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmweave.config import MatchConfig
from firmweave.functions.text import normalized_key, standardized
from firmweave.operators.candidates import select_usable_names
from firmweave.operators.exact import KEY_STAGES
from firmweave.operators.nearest import find_nearest_neighbors
from firmweave.operators.records import select_side
from firmweave.operators.scoring import name_distance, expand_to_row_pairs
from firmweave.operators.selection import select_best_matches, select_best_per_client
from firmweave.operators.skew import lookup_join, rows_not_in
from firmweave.operators.waterfall import NAME_STAGE, Waterfall
from firmweave.schemas import CLIENT, CLIENT_ID, ENTRY_ID, NAME, PAIR
from firmweave.session import run_concurrently
from firmweave.sources.scratch import materialize


def match_rate_by_court(waterfall: Waterfall, raw_clients: DataFrame) -> DataFrame:
    """Count matches by stage and unmatched clients per court, using each client's latest court."""
    latest_court_order = "(-unix_micros(record_time), court = '', court)"
    courts = (
        raw_clients.filter(f"{CLIENT_ID} IS NOT NULL AND record_time IS NOT NULL")
        .withColumn("court", F.coalesce(standardized("centr_imm"), F.lit("")))
        .groupBy(CLIENT_ID)
        .agg(F.expr(f"min({latest_court_order}).court AS court"))
    )
    return (
        courts.join(waterfall.matched_clients, CLIENT_ID, "left")
        .groupBy("court")
        .agg(
            F.count("*").alias("client_ids"),
            *(
                F.expr(f"count_if(stage = '{s}') AS by_{s}")
                for s in (*KEY_STAGES, NAME_STAGE)
            ),
            F.expr("count_if(stage IS NULL) AS unmatched"),
            F.expr("count(stage) / count(*) AS match_rate"),
        )
    )


def unmatched_reasons(waterfall: Waterfall) -> DataFrame:
    """Return each unmatched client with the first step of the name stage that excluded it."""
    clients = (
        select_side(waterfall.remainder, CLIENT, NAME, "cleaned")
        .groupBy(CLIENT_ID)
        .agg(F.count(NAME).alias("names"), F.count("cleaned").alias("usable_names"))
    )
    top_candidates = materialize(select_best_per_client(waterfall.scored), "picks")
    best_matches = select_best_matches(top_candidates).selectExpr(
        ENTRY_ID, f"{CLIENT_ID} AS winner_id"
    )
    candidate_outcomes = lookup_join(
        top_candidates, best_matches, [ENTRY_ID]
    ).selectExpr(
        CLIENT_ID, f"{ENTRY_ID} AS best_bilid", "score AS best_score", "winner_id"
    )
    # A client without candidates can only be similar to entries already matched by an exact stage.
    remaining_clients, _ = select_usable_names(waterfall.remainder)
    _, matched_entries = select_usable_names(
        waterfall.records.filter("stage IS NOT NULL")
    )
    without_candidates = rows_not_in(remaining_clients, top_candidates, [CLIENT_ID])
    nearest_entries = find_nearest_neighbors(
        without_candidates, matched_entries, replace(waterfall.config, max_candidates=1)
    )
    return (
        clients.join(candidate_outcomes, CLIENT_ID, "left")
        .filter(f"NOT winner_id <=> {CLIENT_ID}")
        .join(nearest_entries, CLIENT_ID, "left")
        .selectExpr(
            CLIENT_ID,
            f"""CASE WHEN names = 0 THEN 'no_name'
                     WHEN usable_names = 0 THEN 'no_bigrams'
                     WHEN winner_id IS NOT NULL THEN 'outbid'
                     WHEN {ENTRY_ID} IS NOT NULL THEN 'entries_taken'
                     ELSE 'no_similar_name' END AS reason""",
            "best_bilid",
            "best_score",
            "winner_id",
        )
    )


def _linked_entries(waterfall: Waterfall) -> DataFrame:
    """Return each matched client with its stage and a summary of its set of linked entries."""
    name_links = waterfall.name_matches.selectExpr(
        CLIENT_ID,
        "stage",
        "1L AS size",
        f"{ENTRY_ID} AS least",
        f"xxhash64({ENTRY_ID}) AS digest",
    )
    links = waterfall.key_reach.unionByName(name_links)
    entries_expr = "(size, least, digest) AS entries"
    return materialize(links.selectExpr(CLIENT_ID, "stage", entries_expr), "links")


def match_lift(before: Waterfall, after: Waterfall) -> DataFrame:
    """Count clients by stage transition between two runs over the same ids.

    ``relinked`` counts clients matched in both runs, but to different entries.
    """
    spark = before.spark
    old_links, new_links = run_concurrently(
        spark, lambda: _linked_entries(before), lambda: _linked_entries(after)
    )
    return (
        select_side(before.records, CLIENT)
        .distinct()
        .join(
            old_links.toDF(CLIENT_ID, "stage_before", "entries_before"),
            CLIENT_ID,
            "left",
        )
        .join(
            new_links.toDF(CLIENT_ID, "stage_after", "entries_after"), CLIENT_ID, "left"
        )
        .fillna("none")
        .groupBy("stage_before", "stage_after")
        .agg(
            F.count("*").alias("client_ids"),
            F.expr("count_if(entries_before != entries_after) AS relinked"),
        )
    )


def recheck_history(
    history: DataFrame, records: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return each historical match with the strongest evidence for it in the current records."""
    pairs = history.groupBy(PAIR).agg(F.min("match_time").alias("first_matched"))
    key_match_flags = [
        F.bool_or(
            normalized_key(f"{c}_client") == normalized_key(f"{c}_registry")
        ).alias(stage)
        for stage, c in KEY_STAGES.items()
    ]
    distance = F.min(name_distance()).alias("jaccard_dist")
    evidence = (
        expand_to_row_pairs(pairs, records)
        .groupBy(PAIR)
        .agg(distance, *key_match_flags)
    )
    validation_results = evidence.selectExpr(
        *PAIR,
        "jaccard_dist",
        f"""CASE WHEN ice THEN 'ice' WHEN rc THEN 'rc'
                 WHEN jaccard_dist < {config.max_distance!r}D THEN 'name'
                 ELSE 'broken' END AS verdict""",
    )
    return pairs.join(validation_results, PAIR, "left").fillna({"verdict": "missing"})
