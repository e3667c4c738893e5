"""Queries that run each streaming job by replaying a full input table in micro-batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from firmweave.streaming.clients import EnrichmentStream, PreparedClientStream
from firmweave.streaming.matching import (
    ExactMatchStream,
    NameScreeningStream,
    TwoSidedMatchStream,
)
from firmweave.streaming.registry import FreshnessStream, RegistryFeedStream
from firmweave.streaming.replay import replay


def stream_prepare_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the prepared clients from a stream that includes late and duplicate versions."""
    return replay(PreparedClientStream, spark, data_dir)


def stream_directory_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the enriched clients as directory pages are fetched."""
    return replay(EnrichmentStream, spark, data_dir)


def stream_registry_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the prepared registry as feed lines arrive, quarantining invalid lines."""
    return replay(RegistryFeedStream, spark, data_dir)


def stream_registry_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly registry delivery counts as rows arrive."""
    return replay(FreshnessStream, spark, data_dir)


def stream_exact_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match incoming client versions to the registry by ICE, falling back to register number."""
    return replay(ExactMatchStream, spark, data_dir)


def stream_two_sided_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join client and registry updates on register number when they are at most 31 days apart."""
    return replay(TwoSidedMatchStream, spark, data_dir)


def stream_name_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the unmatched client with the most similar name for each incoming feed record."""
    return replay(NameScreeningStream, spark, data_dir)
