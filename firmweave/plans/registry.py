"""Queries on the registry feed and the registry's change history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from firmweave.jobs import registry_feed
from firmweave.jobs.launcher import Run
from firmweave.operators import feed, versions
from firmweave.plans.inputs import DEFAULT_RUN_TIME, Inputs, resolve_output_dir
from firmweave.sources.scratch import materialize


def ingest_registry_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load valid records from the feed's CSV files and quarantine invalid lines."""
    lines = Inputs(spark, data_dir)["registry_feed"]
    return registry_feed.ingest(lines, resolve_output_dir(spark, output_dir))


def rejected_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejected feed lines with their raw text and reason, to report back to the registry."""
    return feed.rejected_lines(
        feed.validate_lines(Inputs(spark, data_dir)["registry_feed"])
    )


def registry_feed_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate, accepted and rejected lines and new entries for each feed file."""
    inputs = Inputs(spark, data_dir)
    lines = inputs["registry_feed"]
    validated_lines = materialize(feed.validate_lines(lines), "judged")
    return feed.audit_files(lines, validated_lines, inputs["raw_registry"])


def registry_feed_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the feed into the prepared registry table and return the updated table."""
    settings = registry_feed.FeedSettings(
        data_dir, resolve_output_dir(spark, output_dir)
    )
    return registry_feed.run_job(Run(spark, DEFAULT_RUN_TIME), settings)


def registry_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history with one validity period per actual change to an entry."""
    return versions.build_change_history(Inputs(spark, data_dir)["raw_registry"])


def registry_at_match_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the registry version as of each historical match and later changes, for auditing."""
    inputs = Inputs(spark, data_dir)
    return versions.join_versions_as_of_match(
        inputs["match_history"], inputs["raw_registry"]
    )
