"""Ingest registry feed files and merge their records into the stored prepared registry."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from firmweave.jobs.launcher import Run, launch
from firmweave.operators.feed import accepted_records, validate_lines, rejected_lines
from firmweave.session import run_concurrently
from firmweave.sources.scratch import materialize
from firmweave.sources.tables import read_table, write_table
from firmweave.stores.registry import RegistryStore


@dataclass(frozen=True)
class FeedSettings:
    """``data_dir`` holds the feed, the raw registry and the cities; output goes to ``feed_dir``."""

    data_dir: str
    feed_dir: str


def ingest(feed: DataFrame, output_dir: str) -> DataFrame:
    """Validate the feed, write ``accepted`` and ``quarantine``, and return the accepted records."""
    validated = materialize(validate_lines(feed), "judged")
    accepted, _ = run_concurrently(
        feed.sparkSession,
        lambda: write_table(accepted_records(validated), f"{output_dir}/accepted"),
        lambda: write_table(rejected_lines(validated), f"{output_dir}/quarantine"),
    )
    return accepted


def run_job(run: Run, settings: FeedSettings) -> DataFrame:
    """Ingest the feed and merge it. Returns the stored registry."""
    feed, raw_registry, cities = (
        read_table(run.spark, settings.data_dir, name)
        for name in ("registry_feed", "raw_registry", "cities")
    )
    registry_store, accepted = run_concurrently(
        run.spark,
        lambda: RegistryStore(f"{settings.feed_dir}/registry", raw_registry, cities),
        lambda: ingest(feed, settings.feed_dir),
    )
    return registry_store.merge(accepted)


def main(argv: Sequence[str] | None = None) -> None:
    launch("registry-feed", FeedSettings, run_job, argv)


if __name__ == "__main__":
    main()
