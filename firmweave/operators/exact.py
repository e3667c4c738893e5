"""Exact match stages: match on ICE, then match the remaining records on register number."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmweave.functions.dates import timestamp_literal
from firmweave.functions.text import normalized_key
from firmweave.operators.records import pair_value_exprs, select_side
from firmweave.operators.skew import Tiling, many_to_many_join
from firmweave.schemas import MATCH_COLUMNS, RECORD, SIDE_IDS
from firmweave.sources.scratch import materialize

# Exact match stages in execution order, each mapped to the prepared column used as its join key.
KEY_STAGES = {"ice": "ice", "rc": "rc_and_ct"}

STAGE_KEY = ["stage", "key_value"]


def assign_stages(records: DataFrame) -> DataFrame:
    """Add the ``stage`` that matches each row's id, or null, and the row's key for that stage.

    An id is matched if any of its keys occurs on the other side. This check generates no pairs,
    so finding the unmatched records costs the same however many share a placeholder key.
    """
    keys = {
        f"{stage}_key": normalized_key(column) for stage, column in KEY_STAGES.items()
    }
    keyed = materialize(
        records.filter("record_id IS NOT NULL").withColumns(keys), "keyed"
    )
    record_tiling, *key_tilings = Tiling.for_lookups(
        keyed, RECORD, *(["side", key] for key in keys)
    )
    unmatched, matched = keyed, []
    for stage, key, key_tiling in zip(KEY_STAGES, keys, key_tilings):
        # Spark infers the first two null checks for only one input of the join below. Applying
        # them to both lets the inputs reuse one scan and shuffle of the still unmatched rows.
        rows_with_key = unmatched.filter(
            " AND ".join(f"{c} IS NOT NULL" for c in (*RECORD, key))
        )
        other_side_keys = rows_with_key.selectExpr(
            "if(side = 'client', 'registry', 'client') AS side", key
        )
        stage_matches = key_tiling.filter(rows_with_key, other_side_keys, "semi")
        matched.append(stage_matches.selectExpr(*RECORD, f"'{stage}' AS stage"))
        unmatched = record_tiling.filter(unmatched, stage_matches, "anti")

    key_cases = " ".join(f"WHEN '{stage}' THEN {stage}_key" for stage in KEY_STAGES)
    # An id has at most one stage. Grouping by the id alone lets the join reuse the same shuffle.
    stages = (
        reduce(DataFrame.union, matched)
        .groupBy(RECORD)
        .agg(F.min("stage").alias("stage"))
    )
    return (
        record_tiling.join(keyed, stages, "left")
        .withColumn("key_value", F.expr(f"CASE stage {key_cases} END"))
        .drop(*keys)
    )


def key_matches(staged: DataFrame, run_time: datetime) -> DataFrame:
    """Return one match per pair of client and registry rows sharing a stage and key, uncapped."""
    rows_with_key = staged.filter("key_value IS NOT NULL")
    clients, entries = (
        select_side(rows_with_key, s, *STAGE_KEY, *pair_value_exprs(s))
        for s in SIDE_IDS
    )
    match_literals = {
        "score": F.lit(1.0),
        "jaccard_dist": F.lit(0.0),
        "match_time": timestamp_literal(run_time),
    }
    pairs = many_to_many_join(clients, entries, STAGE_KEY)
    return pairs.withColumns(match_literals).select(*MATCH_COLUMNS, "stage")


def exact_match(records: DataFrame, column: str, run_time: datetime) -> DataFrame:
    """Run one exact stage over all ``records``, pairing rows with equal keys in ``column``."""
    keyed = records.withColumns(
        {"stage": F.lit(column), "key_value": normalized_key(column)}
    )
    return key_matches(keyed, run_time).drop("stage")
