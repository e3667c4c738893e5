"""Streaming jobs for registry feed ingestion and monthly freshness metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmweave.functions.dates import utc_month
from firmweave.functions.text import is_usable_key
from firmweave.operators.feed import accepted_records, validate_lines, rejected_lines
from firmweave.schemas import FEED_LINE
from firmweave.sources.scratch import materialize
from firmweave.stores.registry import RegistryStore
from firmweave.stores.upserts import UpsertTable
from firmweave.streaming.base import StaticTables, StreamJob


class RegistryFeedStream(StreamJob):
    """Validates feed lines, quarantines each invalid line once and upserts the valid records."""

    sources = ("registry_feed",)

    def set_up(self, static: StaticTables) -> UpsertTable:
        path = f"{self.state_dir}/registry"
        self._registry = RegistryStore(path, static("raw_registry"), static("cities"))
        self.quarantine = UpsertTable(
            self.spark,
            f"{self.state_dir}/quarantine",
            "file_name string, line_no int, line_text string, reason string",
        )
        return self._registry.table

    def changes(self, batch: DataFrame, version: int) -> DataFrame:
        validated = materialize(validate_lines(batch), "judged")
        new_rejects = rejected_lines(validated).join(
            self.quarantine.read(version), FEED_LINE, "anti"
        )
        self.quarantine.upsert(new_rejects, version)
        return self._registry.changes(accepted_records(validated))


def _aggregate_monthly_totals(rows: DataFrame) -> DataFrame:
    sums = [
        F.sum(column).alias(column) for column in ("records", "entries", "usable_ice")
    ]
    return rows.groupBy("month_start").agg(*sums, F.max("newest").alias("newest"))


class FreshnessStream(StreamJob):
    """Maintains the monthly registry record counts used by the freshness check.

    Spark's state store deduplicates rows by digest and entries by ID within each month, so each
    batch's counts can be added directly to the monthly totals.
    """

    sources = ("raw_registry",)

    def set_up(self, static: StaticTables) -> UpsertTable:
        return UpsertTable(
            self.spark,
            f"{self.state_dir}/months",
            "month_start date, records bigint, entries bigint, usable_ice bigint, newest timestamp",
            _aggregate_monthly_totals,
        )

    def transform(self, *streams: DataFrame) -> DataFrame:
        (raw_registry,) = streams
        timestamped = raw_registry.filter("date_technique IS NOT NULL")
        month = utc_month("date_technique").alias("month_start")
        digest_cols = [
            *timestamped.drop("date_technique").columns,
            F.unix_micros("date_technique"),
        ]
        records = timestamped.select(
            month,
            F.unhex(F.md5(F.to_json(F.struct(digest_cols)))).alias("digest"),
            is_usable_key("ice").cast("int").alias("usable_ice"),
            F.col("date_technique").alias("newest"),
        )
        entries = timestamped.filter("bilid IS NOT NULL").select(month, "bilid")
        combined = records.unionByName(entries, allowMissingColumns=True)
        return combined.dropDuplicates(["month_start", "digest", "bilid"])

    def changes(self, batch: DataFrame, version: int) -> DataFrame:
        count_exprs = (
            "int(digest IS NOT NULL) AS records",
            "int(bilid IS NOT NULL) AS entries",
        )
        return _aggregate_monthly_totals(batch.selectExpr("*", *count_exprs))
