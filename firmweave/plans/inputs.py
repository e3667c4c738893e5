"""Access to a data directory's input tables and the prepared DataFrames most queries use."""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from firmweave.config import MatchConfig
from firmweave.operators.keys import key_holders
from firmweave.operators.names import NameCleaner
from firmweave.operators.preparation import prepare_clients, prepare_registry
from firmweave.operators.records import union_sides
from firmweave.operators.waterfall import Waterfall
from firmweave.schemas import INPUT_TABLES
from firmweave.sources.files import Location
from firmweave.sources.scratch import materialize, scratch_path
from firmweave.sources.tables import read_table, table_path

# Queries use a fixed run time instead of the system clock to keep results reproducible.
DEFAULT_RUN_TIME = datetime(2024, 12, 31, tzinfo=timezone.utc)


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if set, otherwise a new scratch path."""
    return output_dir or scratch_path(spark, "output")


def create_database(spark: SparkSession, base_dir: str) -> str:
    """Create a uniquely named database located under ``base_dir`` and return its name."""
    name = f"firmweave_{uuid.uuid4().hex}"
    location = Location(spark, f"{base_dir}/{name}").absolute()
    spark.sql(f"CREATE DATABASE {name} LOCATION {{location}}", location=location)
    return name


class Inputs:
    """Reader for the Parquet tables in ``data_dir``, accessed by name: ``inputs["cities"]``."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = spark
        self.data_dir = data_dir

    def __getitem__(self, table: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, table)

    def register(self, database: str, *tables: str) -> None:
        """Register input tables in the catalog as external tables, without copying their data."""
        for table in tables:
            path = Location(self.spark, table_path(self.data_dir, table)).absolute()
            schema = StructType.fromDDL(INPUT_TABLES[table])
            self.spark.catalog.createTable(
                f"{database}.{table}", path, "parquet", schema
            )

    def clients(self) -> DataFrame:
        """Return the prepared clients."""
        return prepare_clients(self["raw_clients"], self["client_identifiers"])

    def registry(self) -> DataFrame:
        """Return the prepared registry."""
        return prepare_registry(self["raw_registry"], self["cities"])

    def records(self) -> DataFrame:
        """Return the union of the prepared client and registry records."""
        return union_sides(self.clients(), self.registry())

    def cleaner(self, config: MatchConfig = MatchConfig()) -> NameCleaner:
        """Build a name cleaner from the ``stop_words`` input table."""
        return NameCleaner(self["stop_words"], config.legacy_accents)

    def named_records(self, config: MatchConfig = MatchConfig()) -> DataFrame:
        """Return the records with their cleaned names, materialized for reuse."""
        return materialize(self.cleaner(config).add_cleaned(self.records()), "named")

    def key_holders(self) -> DataFrame:
        """Return each record's normalized keys, materialized for reuse."""
        return materialize(key_holders(self.records()), "holders")

    def waterfall(
        self, config: MatchConfig = MatchConfig(), run_time: datetime = DEFAULT_RUN_TIME
    ) -> Waterfall:
        """Build the match waterfall for the prepared clients and registry."""
        return Waterfall(
            self.clients(), self.registry(), self["stop_words"], run_time, config
        )
