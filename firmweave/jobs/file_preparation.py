"""File job: read four raw CSV tables and write the enriched clients and the prepared registry."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from firmweave import schemas
from firmweave.jobs.launcher import Run, launch
from firmweave.jobs.settings import FileSettings
from firmweave.operators.enrichment import enrich_clients
from firmweave.operators.preparation import prepare_clients, prepare_registry
from firmweave.session import run_concurrently
from firmweave.sources.scratch import materialize
from firmweave.sources.tables import read_committed_csv, read_export, write_csv_folders


def run_job(run: Run, settings: FileSettings) -> None:
    """Standardise clients and registry, keep the latest rows, enrich clients and write both."""
    spark = run.spark

    def load_export(path: str, schema: str) -> DataFrame:
        """Materialize a CSV export as a scratch table so that it is parsed only once."""
        return materialize(
            read_export(spark, path, schema, settings.csv_line_breaks), "export"
        )

    def build_clients() -> DataFrame:
        raw_clients, identifiers = run_concurrently(
            spark,
            partial(load_export, settings.clients_csv, schemas.RAW_CLIENTS),
            partial(load_export, settings.identifiers_csv, schemas.CLIENT_IDENTIFIERS),
        )
        pages = spark.read.schema(schemas.DIRECTORY_PAGES).parquet(
            settings.directory_pages
        )
        return enrich_clients(prepare_clients(raw_clients, identifiers), pages)

    def build_registry() -> DataFrame:
        raw_registry = load_export(settings.registry_csv, schemas.RAW_REGISTRY)
        return prepare_registry(
            raw_registry, load_export(settings.cities_csv, schemas.CITIES)
        )

    paths = settings.prepared_clients_csv, settings.prepared_registry_csv
    prepared_dfs = run_concurrently(spark, build_clients, build_registry)
    write_csv_folders(dict(zip(paths, prepared_dfs)), settings.single_file)


def read_prepared(
    spark: SparkSession, settings: FileSettings
) -> tuple[DataFrame, DataFrame]:
    """Read the enriched clients and the prepared registry. Both writes must have committed."""
    return (
        read_committed_csv(
            spark, settings.prepared_clients_csv, schemas.ENRICHED_CLIENTS
        ),
        read_committed_csv(
            spark, settings.prepared_registry_csv, schemas.PREPARED_REGISTRY
        ),
    )


def main(argv: Sequence[str] | None = None) -> None:
    launch("file-preparation", FileSettings, run_job, argv)


if __name__ == "__main__":
    main()
