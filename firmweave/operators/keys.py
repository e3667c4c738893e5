"""Data quality checks for exact-match keys: high-frequency, conflicting and mistyped values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmweave.functions.text import is_usable_key, normalized_key
from firmweave.operators.records import split_sides, count_per_side
from firmweave.operators.skew import (
    detail_join,
    lookup_join,
    many_to_many_join,
    rows_in,
    rows_not_in,
    repartition_if_small,
)
from firmweave.operators.summaries import summarize_set_unions
from firmweave.schemas import CLIENT_ID, ENTRY_ID, KEY, PAIR, RECORD
from firmweave.sources.scratch import materialize

# No real company has more ids than this on one side, so a key that does is a placeholder value.
MAX_IDS_PER_KEY = 10

ICE_LENGTH = 15


def normalized_keys(records: DataFrame) -> DataFrame:
    """Return one row per record, key type and distinct usable value, both raw and normalised."""
    return (
        records.unpivot(RECORD, ["ice", "rc_and_ct"], "key_type", "raw_value")
        .filter(is_usable_key("raw_value"))
        .distinct()
        .withColumn("key_value", normalized_key("raw_value"))
    )


def key_holders(records: DataFrame) -> DataFrame:
    """Return one row per record and normalised key."""
    return (
        records.unpivot(RECORD, ["ice", "rc_and_ct"], "key_type", "raw_value")
        .filter(is_usable_key("raw_value"))
        .select(*RECORD, "key_type", normalized_key("raw_value").alias("key_value"))
        .distinct()
    )


def crowded_keys(record_keys: DataFrame, max_ids: int = MAX_IDS_PER_KEY) -> DataFrame:
    """Return keys shared by more than ``max_ids`` ids on either side, with their pair counts."""
    return (
        record_keys.groupBy(KEY)
        .agg(*count_per_side("ids"))
        .filter(f"greatest(client_ids, registry_ids) > {max_ids}")
        .selectExpr("*", "client_ids * registry_ids AS id_pairs")
    )


def exclude_high_frequency_keys(
    record_keys: DataFrame, max_ids: int = MAX_IDS_PER_KEY
) -> DataFrame:
    """Drop rows whose key is shared by more than ``max_ids`` ids on either side."""
    return rows_not_in(
        record_keys, materialize(crowded_keys(record_keys, max_ids), "crowded"), KEY
    )


def match_excluding_keys(record_keys: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Run both exact stages without ``excluded_keys``, whose records can match on other keys."""
    clients, entries = split_sides(rows_not_in(record_keys, excluded_keys, KEY), *KEY)
    links = materialize(
        clients.join(entries, KEY)
        .groupBy(*PAIR, F.expr("if(key_type = 'ice', 'ice', 'rc') AS stage"))
        .agg(F.min("key_value").alias("key_value")),
        "key-links",
    )
    ice_links = links.filter("stage = 'ice'")
    rc_links = links.filter("stage = 'rc'")
    for id_column in PAIR:
        rc_links = rows_not_in(rc_links, ice_links, [id_column])
    return ice_links.unionByName(rc_links)


def find_key_conflicts(record_keys: DataFrame) -> DataFrame:
    """Find clients whose ICE and register number both match entries, but with none in common."""
    clients, entries = split_sides(record_keys, "struct(key_type, key_value) AS key")
    entry_counts = entries.groupBy("key").agg(F.count("*").alias("size"))
    matched_keys = materialize(
        lookup_join(clients, entry_counts, ["key"], "inner"), "leads"
    )

    ice_keys, rc_keys = (
        matched_keys.filter(f"key.key_type = '{key_type}'").selectExpr(
            CLIENT_ID, f"struct(size, key) AS {key_type}"
        )
        for key_type in ("ice", "rc_and_ct")
    )
    # Join on the less frequent key, then check whether its entries also have the other key. This
    # avoids fanning out to all entries of a placeholder value for each client.
    key_pairs = detail_join(ice_keys, rc_keys, [CLIENT_ID]).selectExpr(
        CLIENT_ID,
        "least(ice, rc_and_ct).key AS key",
        "greatest(ice, rc_and_ct).key AS other",
    )
    common_entries = detail_join(
        key_pairs.drop(CLIENT_ID).distinct(), entries, ["key"]
    ).join(entries.withColumnRenamed("key", "other"), [ENTRY_ID, "other"], "semi")
    consistent = (
        rows_in(key_pairs, common_entries, ["key", "other"])
        .select(CLIENT_ID)
        .distinct()
    )
    conflicted = (
        key_pairs.select(CLIENT_ID).distinct().join(consistent, CLIENT_ID, "anti")
    )

    conflicting_keys = rows_in(matched_keys, conflicted, [CLIENT_ID]).select(
        CLIENT_ID, "key.key_type", "key"
    )
    group_columns = [CLIENT_ID, "key_type"]
    return (
        summarize_set_unions(
            materialize(conflicting_keys, "conflicted"),
            entries,
            group_columns,
            ["key"],
            ENTRY_ID,
        )
        .groupBy(CLIENT_ID)
        .agg(
            F.expr("max(size) FILTER (WHERE key_type = 'ice') AS ice_entries"),
            F.expr("max(size) FILTER (WHERE key_type = 'rc_and_ct') AS rc_entries"),
            F.expr("max(least) FILTER (WHERE key_type = 'ice') AS ice_bilid"),
            F.expr("max(least) FILTER (WHERE key_type = 'rc_and_ct') AS rc_bilid"),
        )
    )


def find_near_ice_candidates(record_keys: DataFrame) -> DataFrame:
    """Pair clients and entries whose ICEs differ by one substitution, swap, insertion or deletion.

    Such values become equal after deleting at most one character from each, so their deletion
    variants serve as the join key. Only a few distinct values can share a variant.
    """
    ice_keys = record_keys.filter(
        f"key_type = 'ice' AND abs(length(key_value) - {ICE_LENGTH}) <= 1"
    )
    clients, entries = split_sides(ice_keys, "key_value")
    clients = clients.withColumnRenamed("key_value", "ice_client")
    entries = entries.withColumnRenamed("key_value", "ice_registry")

    def hash_deletion_variants(df: DataFrame, ice_column: str) -> DataFrame:
        return (
            repartition_if_small(df.select(ice_column).distinct())
            .selectExpr(
                ice_column,
                f"explode(sequence(1, length({ice_column}) + 1)) AS position",
            )
            .selectExpr(
                ice_column,
                f"xxhash64(overlay({ice_column}, '', position, 1)) AS deletion",
            )
        )

    transposed = "overlay(ice_client, reverse(substr(ice_client, at, 2)), at)"
    edit_kind = f"""CASE
        WHEN levenshtein(ice_client, ice_registry) = 1 THEN
            CASE length(ice_client) - length(ice_registry)
                WHEN 0 THEN 'substitution' WHEN 1 THEN 'extra' ELSE 'missing' END
        WHEN exists(sequence(1, length(ice_client) - 1), at -> {transposed} = ice_registry) THEN 'swap'
    END"""
    near_matches = materialize(
        hash_deletion_variants(clients, "ice_client")
        .join(hash_deletion_variants(entries, "ice_registry").hint("merge"), "deletion")
        .filter("ice_client != ice_registry")
        .selectExpr("ice_client", "ice_registry", f"{edit_kind} AS edit_kind")
        .filter("edit_kind IS NOT NULL")
        .distinct(),
        "near-ices",
    )
    pairs = many_to_many_join(
        detail_join(clients, near_matches, ["ice_client"]), entries, ["ice_registry"]
    )
    return pairs.select(*PAIR, *near_matches.columns)
