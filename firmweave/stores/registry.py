"""The prepared registry as a persisted table, updated by merging incoming batches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmweave.operators.preparation import prepare_registry
from firmweave.operators.ranking import get_latest_rows
from firmweave.schemas import ENTRY_ID, PREPARED_REGISTRY, PREPARED_VALUES
from firmweave.stores.upserts import UpsertTable


def _get_latest_entries(rows: DataFrame) -> DataFrame:
    return (
        get_latest_rows(rows, ENTRY_ID, "date_technique")
        .groupBy(ENTRY_ID, *PREPARED_VALUES, "date_technique")
        .agg(F.bool_or("from_feed").alias("from_feed"))
    )


class RegistryStore:
    """The timestamped prepared registry, initialized from ``raw_registry`` and updated by upserts.

    Per entry, rows with a later timestamp replace the stored rows, rows with an equal one are
    added and older rows are ignored. Merges are therefore idempotent and order-independent.
    """

    def __init__(self, path: str, raw_registry: DataFrame, cities: DataFrame) -> None:
        self._cities = cities
        schema = f"{PREPARED_REGISTRY}, date_technique timestamp, from_feed boolean"
        self.table = UpsertTable(cities.sparkSession, path, schema, _get_latest_entries)
        self.table.initialize(lambda: self.changes(raw_registry, from_feed=False))

    def changes(self, raw_df: DataFrame, from_feed: bool = True) -> DataFrame:
        """Transform raw records to the table's schema."""
        prepared_df = prepare_registry(raw_df, self._cities, "date_technique")
        return prepared_df.withColumn("from_feed", F.lit(from_feed))

    def merge(self, raw_df: DataFrame) -> DataFrame:
        """Upsert raw records, compact the table and return its contents."""
        self.table.upsert(self.changes(raw_df))
        self.table.compact()
        return self.table.read().drop("from_feed")
