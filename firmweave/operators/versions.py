"""Registry change history (SCD Type 2) and point-in-time lookup of entry versions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmweave.operators.ranking import with_sequence_columns
from firmweave.operators.skew import lookup_join, rows_in
from firmweave.schemas import ENTRY_ID, PAIR
from firmweave.sources.scratch import materialize

_TRACKED_COLUMNS = ["denomination", "sigle", "rc", "tribunal", "ice"]


def build_change_history(raw_registry: DataFrame) -> DataFrame:
    """Return one validity period per change to an entry's tracked columns.

    Rows with the same entry and date are deduplicated by keeping the one that sorts first.
    """
    states = (
        raw_registry.filter(f"{ENTRY_ID} IS NOT NULL AND date_technique IS NOT NULL")
        .groupBy(ENTRY_ID, F.col("date_technique").alias("valid_from"))
        .agg(F.min(F.struct(_TRACKED_COLUMNS)).alias("state"))
    )
    changes = (
        with_sequence_columns(states, [ENTRY_ID], ["valid_from"], carry="state")
        .filter("NOT state <=> previous")
        .select(states.columns)
    )
    return with_sequence_columns(
        changes, [ENTRY_ID], ["valid_from"], carry="valid_from"
    ).selectExpr(
        ENTRY_ID,
        "int(position) AS version_no",
        "state.*",
        "valid_from",
        "following AS valid_to",
    )


def join_versions_as_of_match(
    match_history: DataFrame, raw_registry: DataFrame
) -> DataFrame:
    """Join each past match to the entry version valid at match time, and count later versions.

    Version start times and match times are unioned into one timeline per entry. The running count
    of starts gives each match's version number, which avoids joining it to every version.
    """
    matches = match_history.select(*PAIR, "match_time").distinct()
    versions = materialize(
        build_change_history(rows_in(raw_registry, match_history, [ENTRY_ID])),
        "versions",
    )

    timeline = versions.selectExpr(
        ENTRY_ID, "valid_from AS match_time", "false AS is_match"
    ).union(
        match_history.selectExpr(ENTRY_ID, "match_time", "true AS is_match").distinct()
    )
    as_of_versions = (
        with_sequence_columns(
            timeline, [ENTRY_ID], ["match_time", "is_match"], step="int(NOT is_match)"
        )
        .filter("is_match")
        .selectExpr(ENTRY_ID, "match_time", "int(position) AS versions_so_far")
    )
    as_of_versions = materialize(as_of_versions, "in-force")
    version_counts = versions.groupBy(ENTRY_ID).agg(F.count("*").alias("all_versions"))
    version_lookup = versions.withColumn("versions_so_far", F.col("version_no"))
    version_details = lookup_join(
        lookup_join(as_of_versions, version_counts, [ENTRY_ID]),
        version_lookup,
        [ENTRY_ID, "versions_so_far"],
    )
    return lookup_join(matches, version_details, [ENTRY_ID, "match_time"]).selectExpr(
        *matches.columns,
        "version_no",
        "denomination",
        "rc",
        "tribunal",
        "ice",
        "valid_from",
        "coalesce(all_versions, 0) - versions_so_far AS later_versions",
    )
