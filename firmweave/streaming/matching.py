"""Streaming record linkage by exact key, by key within a time window, or by name similarity."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmweave.functions.text import normalized_key
from firmweave.operators.exact import KEY_STAGES, STAGE_KEY
from firmweave.operators.feed import accepted_records, validate_lines
from firmweave.operators.name_encoding import EncodedNames
from firmweave.operators.names import NameCleaner
from firmweave.operators.nearest import find_nearest_neighbors
from firmweave.operators.preparation import (
    aggregate_client_ice,
    prepare_clients,
    prepare_registry,
    standardize_clients,
    standardize_registry,
)
from firmweave.operators.records import split_sides, union_sides
from firmweave.operators.skew import Tiling, many_to_many_join, rows_in, rows_not_in
from firmweave.schemas import (
    CLIENT_ID,
    ENTRY_ID,
    FEED_LINE,
    NAME,
    PAIR,
    PAIR_IDS,
    RECORD,
)
from firmweave.sources.scratch import materialize
from firmweave.stores.upserts import UpsertTable
from firmweave.streaming.base import StaticTables, StreamJob


def _aggregate_seen_range(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen")
    )


class ExactMatchStream(StreamJob):
    """Links each incoming client version to the registry by ICE, else by register number."""

    sources = ("raw_clients",)

    def set_up(self, static: StaticTables) -> UpsertTable:
        registry = prepare_registry(static("raw_registry"), static("cities"))
        key_cols = [
            normalized_key(column).alias(stage) for stage, column in KEY_STAGES.items()
        ]
        entry_keys = (
            registry.unpivot(ENTRY_ID, key_cols, *STAGE_KEY).dropna().distinct()
        )
        self._entry_keys = materialize(entry_keys, "entry-keys")

        # A client's ICE is the same in all its versions, so ICE matches can be precomputed.
        ice_keys = aggregate_client_ice(static("client_identifiers")).select(
            CLIENT_ID,
            F.lit("ice").alias("stage"),
            normalized_key("ice").alias("key_value"),
        )
        self._ice_hits = materialize(
            rows_in(ice_keys, self._entry_keys, STAGE_KEY), "ice-hits"
        )
        return UpsertTable(
            self.spark,
            f"{self.state_dir}/links",
            f"{PAIR_IDS}, stage string, first_seen timestamp, last_seen timestamp",
            lambda links: _aggregate_seen_range(links, *PAIR, "stage"),
        )

    def changes(self, batch: DataFrame, version: int) -> DataFrame:
        client_versions = standardize_clients(batch, "record_time").select(
            CLIENT_ID,
            normalized_key("rc_and_ct").alias("rc_key"),
            F.col("record_time").alias("first_seen"),
            F.col("record_time").alias("last_seen"),
        )
        seen_ranges = _aggregate_seen_range(client_versions, CLIENT_ID, "rc_key")
        with_ice = Tiling.for_lookup(batch, [CLIENT_ID]).join(
            seen_ranges, self._ice_hits, "left"
        )
        with_join_key = with_ice.selectExpr(
            "* EXCEPT (stage, key_value)",
            "coalesce(stage, 'rc') AS stage",
            "coalesce(key_value, rc_key) AS key_value",
        )
        client_keys = materialize(
            _aggregate_seen_range(with_join_key, CLIENT_ID, *STAGE_KEY).dropna(),
            "probes",
        )
        matching_entries = rows_in(self._entry_keys, client_keys, STAGE_KEY)
        return many_to_many_join(client_keys, matching_entries, STAGE_KEY).drop(
            "key_value"
        )


def _aggregate_link_totals(links: DataFrame) -> DataFrame:
    return links.groupBy(PAIR).agg(
        F.sum("meetings").alias("meetings"), F.min("linked_at").alias("linked_at")
    )


class TwoSidedMatchStream(StreamJob):
    """Links client and registry updates that share a register number within a time window.

    Spark's stream-stream join would keep all rows with a placeholder number in one task's state
    indefinitely. Earlier updates are instead stored in a table partitioned by period: each batch
    reads only the partitions that can contain a match, and hot keys are split into tiles as in
    other skewed joins. Matching update pairs are counted in ``meetings``, not stored.
    """

    sources = ("raw_clients", "raw_registry")
    window = timedelta(days=31)

    def set_up(self, static: StaticTables) -> UpsertTable:
        self._cities = static("cities")
        self._window_micros = self.window // timedelta(microseconds=1)
        self._updates = UpsertTable(
            self.spark,
            f"{self.state_dir}/updates",
            "side string, record_id bigint, key_value string, time bigint",
            period=self._period(),
        )
        return UpsertTable(
            self.spark,
            f"{self.state_dir}/links",
            f"{PAIR_IDS}, meetings bigint, linked_at timestamp",
            _aggregate_link_totals,
        )

    def transform(self, *streams: DataFrame) -> DataFrame:
        raw_clients, raw_registry = streams
        return raw_clients.unionByName(raw_registry, allowMissingColumns=True)

    def changes(self, batch: DataFrame, version: int) -> DataFrame:
        # Standardizing one side filters out the other side's rows, where its ID column is null.
        updates = union_sides(
            standardize_clients(batch, "record_time"),
            standardize_registry(batch, self._cities, "date_technique"),
        ).select(
            *RECORD,
            normalized_key("rc_and_ct").alias("key_value"),
            F.unix_micros(F.coalesce("record_time", "date_technique")).alias("time"),
        )
        incoming = materialize(updates.dropna().distinct(), "arrived")
        # Safe to collect: at most one value per period in the history.
        periods = {
            row[0] for row in incoming.select(self._reach()).distinct().collect()
        }
        existing = self._updates.read(version, periods)
        same_key = materialize(
            rows_in(existing, incoming, ["key_value"]), "earlier-updates"
        )
        inserted = self._updates.upsert(
            incoming.join(same_key, incoming.columns, "anti"), version
        )
        matches = self._meetings(inserted, same_key)

        # A pair can already have been counted only if one update was stored under another key.
        rekeyed = materialize(
            rows_in(existing, inserted, [*RECORD, "time"]), "renumbered"
        )
        if not rekeyed.isEmpty():
            candidates = materialize(
                rows_in(existing, rekeyed, ["key_value"]), "partners"
            )
            matches = matches.join(
                self._meetings(rekeyed, candidates), matches.columns, "anti"
            )
        linked_at = "timestamp_micros(greatest(time, entry_time)) AS linked_at"
        return _aggregate_link_totals(
            matches.selectExpr(*PAIR, "1 AS meetings", linked_at)
        )

    def _period(self, offset_micros: int = 0) -> Column:
        return F.expr(f"(time + {offset_micros}) DIV {2 * self._window_micros + 1}")

    def _reach(self) -> Column:
        """Explode to the periods an update can match: at most two, as each spans two windows."""
        first = self._period(-self._window_micros)
        last = self._period(self._window_micros)
        return F.explode(F.sequence(first, last)).alias("period")

    def _meetings(self, updates: DataFrame, existing: DataFrame) -> DataFrame:
        """Return distinct matches within ``updates`` and between ``updates`` and ``existing``."""
        client_updates, entry_updates = split_sides(updates, "key_value", "time")
        existing_clients, existing_entries = split_sides(existing, "key_value", "time")
        clients = client_updates.selectExpr("*", "true AS for_own_client").union(
            existing_clients.selectExpr("*", "false")
        )
        entries = existing_entries.selectExpr("*", "true AS for_own_client").union(
            entry_updates.selectExpr("*", "explode(array(true, false))")
        )
        clients = clients.select("*", self._reach())
        entries = entries.withColumn("period", self._period())
        entries = entries.withColumnRenamed("time", "entry_time")
        return (
            many_to_many_join(
                clients, entries, ["key_value", "period", "for_own_client"]
            )
            .filter(f"abs(time - entry_time) <= {self._window_micros}")
            .select(*PAIR, "time", "entry_time")
            .distinct()
        )


class NameScreeningStream(StreamJob):
    """Screens each feed record against unmatched clients and emits the nearest name match."""

    sources = ("registry_feed",)

    def set_up(self, static: StaticTables) -> UpsertTable:
        self._cleaner = NameCleaner(static("stop_words"), self.config.legacy_accents)
        prepared = prepare_clients(static("raw_clients"), static("client_identifiers"))
        unmatched = rows_not_in(prepared, static("match_history"), [CLIENT_ID])
        self._clients = materialize(
            self._with_bigrams(unmatched, CLIENT_ID), "client-names"
        )
        self._encoded = EncodedNames.of(
            self._clients.limit(0), self._clients, self.config
        )
        return UpsertTable(
            self.spark,
            f"{self.state_dir}/hits",
            f"file_name string, line_no int, {ENTRY_ID} bigint, {CLIENT_ID} bigint, "
            "jaccard_dist double",
        )

    def transform(self, *streams: DataFrame) -> DataFrame:
        """Deduplicate lines in Spark's state store so batches need not read earlier matches."""
        (feed,) = streams
        return feed.dropDuplicates(FEED_LINE)

    def changes(self, batch: DataFrame, version: int) -> DataFrame:
        records = accepted_records(validate_lines(materialize(batch, "lines")))
        records = records.withColumnRenamed("denomination", NAME)
        lines = materialize(
            self._with_bigrams(records, *FEED_LINE, ENTRY_ID), "line-names"
        )
        encoded = self._encoded.with_left(lines)
        config = replace(self.config, max_candidates=1)
        return find_nearest_neighbors(lines, self._clients, config, names=encoded).drop(
            "candidate_rank"
        )

    def _with_bigrams(self, df: DataFrame, *id_cols: str) -> DataFrame:
        return (
            self._cleaner.add_cleaned(df)
            .filter("cleaned IS NOT NULL")
            .select(*id_cols, "cleaned")
        )
