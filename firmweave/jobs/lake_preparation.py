"""Table job: prepare the unmatched company clients and registry entries."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from firmweave.functions.dates import as_utc
from firmweave.jobs.launcher import Run, launch
from firmweave.jobs.settings import LakeSettings
from firmweave.operators.incremental import (
    exclude_matched,
    filter_clients_by_recency,
    registry_is_recent,
)
from firmweave.operators.preparation import (
    filter_company_rows,
    prepare_clients,
    prepare_registry,
)
from firmweave.schemas import SOURCE_COLUMN_NAMES
from firmweave.sources.catalog import save_tables

log = logging.getLogger(__name__)


def run_job(run: Run, settings: LakeSettings) -> list[DataFrame]:
    """Exclude matched records, apply the recency filter, and save both prepared tables.

    Returns the saved clients and registry.
    """
    load_table = run.spark.table
    clients = load_table(settings.source(settings.clients_table)).withColumnsRenamed(
        SOURCE_COLUMN_NAMES
    )
    raw_clients, raw_registry = exclude_matched(
        filter_company_rows(clients),
        load_table(settings.source(settings.registry_table)),
        load_table(settings.output(settings.match_table)),
    )
    is_recent = registry_is_recent(raw_registry, as_utc(run.time))
    log.info(
        "trying %s",
        "all unmatched clients" if is_recent else "only the clients never tried",
    )
    raw_clients = filter_clients_by_recency(
        raw_clients, load_table(settings.output(settings.trace_table)), is_recent
    )

    identifiers = load_table(settings.source(settings.identifiers_table))
    cities = load_table(settings.source(settings.cities_table))
    prepared_tables = {
        settings.prepared_clients_table: prepare_clients(raw_clients, identifiers),
        settings.prepared_registry_table: prepare_registry(raw_registry, cities),
    }
    return save_tables(
        prepared_tables, settings.output_database, f"{settings.work_dir}/fallback"
    )


def main(argv: Sequence[str] | None = None) -> None:
    launch("lake-preparation", LakeSettings, run_job, argv)


if __name__ == "__main__":
    main()
