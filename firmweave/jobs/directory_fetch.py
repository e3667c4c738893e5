"""Crawl job: run pending directory searches, store the pages and enrich the clients."""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmweave import schemas
from firmweave.functions.dates import timestamp_literal
from firmweave.jobs.launcher import Run, launch
from firmweave.operators.cards import USABLE_PAGE
from firmweave.operators.enrichment import (
    select_enriched_columns,
    fetch_queue,
    with_lookup_results,
)
from firmweave.operators.preparation import prepare_clients
from firmweave.operators.skew import lookup_join
from firmweave.schemas import SEARCH
from firmweave.sources.directory import DirectoryClient, Fetcher
from firmweave.sources.files import Location
from firmweave.sources.scratch import IterationTables, materialize
from firmweave.sources.tables import read_export, write_table

log = logging.getLogger(__name__)

SEARCHES_PER_COMMIT = 20_000


@dataclass(frozen=True)
class DirectoryFetchSettings:
    """Input paths, output tables and request limits for the directory crawl.

    Attributes:
        enriched_clients: Parquet table to overwrite after the crawl. Leave empty to skip it.
        searches_per_commit: Approximate batch size, and so the number of requests that may have
            to be repeated if the job is interrupted.
    """

    clients_csv: str
    identifiers_csv: str
    directory_pages: str
    directory_url: str
    enriched_clients: str = ""
    page_max_age_days: int = 90
    fetch_timeout_seconds: float = 10.0
    fetch_tasks: int = 8
    fetch_threads: int = 4
    searches_per_commit: int = SEARCHES_PER_COMMIT


class Crawl:
    """A resumable crawl that appends to the page table at ``path``.

    The first attempt of a run checkpoints the maximum page id alongside the table. Pages with a
    higher id and the run's timestamp belong to this run, so a restart can skip completed searches.
    """

    def __init__(self, run: Run, path: str) -> None:
        self._run = run
        self._path = path
        Location(run.spark, path).make_folder()
        # Spark ignores directories whose name starts with an underscore.
        checkpoint = Location(run.spark, f"{path}/_crawls/{run.name}")
        if not (checkpoint.exists() and checkpoint.read_text()):
            checkpoint.write_text(str(_max_page_id(self.pages())))
        self._last_old_id = int(checkpoint.read_text())

    def pages(self) -> DataFrame:
        """Read the current page table."""
        return self._run.spark.read.schema(schemas.DIRECTORY_PAGES).parquet(self._path)

    def new_pages(self) -> DataFrame:
        """Return the pages written by any attempt of this run."""
        is_current_run = F.col("fetched_at") == timestamp_literal(self._run.time)
        return self.pages().filter(
            is_current_run & (F.col("page_id") > self._last_old_id)
        )

    def send_due(
        self,
        clients: DataFrame,
        fetch: Fetcher,
        fresh_since: datetime,
        searches_per_commit: int = SEARCHES_PER_COMMIT,
    ) -> None:
        """Fetch and append a page for each search with no usable page since ``fresh_since``.

        Failed requests are also recorded.
        """
        queue = fetch_queue(clients, self.pages(), fresh_since)
        pending = materialize(
            queue.select(SEARCH).join(self.new_pages(), SEARCH, "anti"), "due"
        )
        num_chunks = math.ceil(pending.count() / searches_per_commit)
        pending = pending.withColumn(
            "chunk", F.pmod(F.xxhash64(*SEARCH), F.lit(num_chunks))
        )
        if num_chunks > 1:
            # Sort by chunk so that data skipping limits each scan to that chunk's rows.
            pending = materialize(pending.orderBy("chunk"), "chunks")

        last_id = _max_page_id(self.pages())
        tables = IterationTables()
        for chunk in range(num_chunks):
            pages = fetch(
                pending.filter(F.col("chunk") == chunk).select(SEARCH)
            ).select(
                (F.monotonically_increasing_id() + last_id + 1).alias("page_id"),
                *SEARCH,
                timestamp_literal(self._run.time).alias("fetched_at"),
                *["http_status", "html"],
            )
            pages = tables.store(pages, "pages")
            pages.write.parquet(self._path, mode="append")
            last_id = max(last_id, _max_page_id(pages))
            log.info("stored the pages of chunk %d of %d", chunk + 1, num_chunks)

    def enriched_clients(self, clients: DataFrame) -> DataFrame:
        """Enrich clients from the full page table and add each search's ``fetch_outcome``."""
        outcome_expr = f"if({USABLE_PAGE}, 'fetched', 'failed') AS outcome"
        outcomes = self.new_pages().selectExpr(*SEARCH, outcome_expr)
        results = materialize(with_lookup_results(clients, self.pages()), "answered")
        default = "if(search_type IS NULL, 'no_lookup', 'not_due')"
        return select_enriched_columns(
            lookup_join(results, outcomes, SEARCH),
            f"coalesce(outcome, {default}) AS fetch_outcome",
        )


def _max_page_id(pages: DataFrame) -> int:
    return pages.selectExpr("max(page_id)").first()[0] or 0


def run_job(run: Run, settings: DirectoryFetchSettings) -> None:
    """Look up the clients whose directory page is missing, failed or stale."""
    raw_clients = read_export(run.spark, settings.clients_csv, schemas.RAW_CLIENTS)
    identifiers = read_export(
        run.spark, settings.identifiers_csv, schemas.CLIENT_IDENTIFIERS
    )
    clients = materialize(
        prepare_clients(materialize(raw_clients, "raw"), identifiers), "clients"
    )
    directory = DirectoryClient(
        settings.directory_url,
        settings.fetch_timeout_seconds,
        settings.fetch_tasks,
        settings.fetch_threads,
    )
    crawl = Crawl(run, settings.directory_pages)
    fresh_since = run.time - timedelta(days=settings.page_max_age_days)
    crawl.send_due(clients, directory.fetch, fresh_since, settings.searches_per_commit)
    if settings.enriched_clients:
        write_table(crawl.enriched_clients(clients), settings.enriched_clients)


def main(argv: Sequence[str] | None = None) -> None:
    launch("directory-fetch", DirectoryFetchSettings, run_job, argv)


if __name__ == "__main__":
    main()
