"""Queries that filter, standardize and validate client and registry data before matching."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from firmweave.operators import incremental, preparation, profiling, validation
from firmweave.operators.ranking import latest_rows
from firmweave.operators.records import union_sides
from firmweave.plans.inputs import Inputs, create_database
from firmweave.schemas import CLIENT_ID, ENTRY_ID
from firmweave.sources.scratch import scratch_path

GATE_DAYS = (date(2024, 12, 31), date(2025, 1, 31))

# Raw columns used as join keys downstream.
JOIN_COLUMNS = (
    ("raw_clients", CLIENT_ID),
    ("raw_clients", "no_rgcom"),
    ("client_identifiers", "valeur_identifiant"),
    ("raw_registry", "ice"),
    ("raw_registry", "tribunal"),
)


def attach_client_ice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the client's ICE (common company id) to each raw client row."""
    inputs = Inputs(spark, data_dir)
    return preparation.attach_ice(inputs["raw_clients"], inputs["client_identifiers"])


def latest_client_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest raw rows for each client, keeping distinct rows that tie on timestamp."""
    return latest_rows(Inputs(spark, data_dir)["raw_clients"], CLIENT_ID, "record_time")


def prepare_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's latest rows in the five-column matching schema."""
    return Inputs(spark, data_dir).clients()


def prepare_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each registry entry's latest rows in the five-column matching schema."""
    return Inputs(spark, data_dir).registry()


def recover_partial_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare clients, keeping names with only one field populated and flagging recovered rows."""
    inputs = Inputs(spark, data_dir)
    return preparation.recover_partial_names(
        inputs["raw_clients"], inputs["client_identifiers"]
    )


def scan_company_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read company clients from the catalog and prepare them, excluding test accounts."""
    inputs = Inputs(spark, data_dir)
    database = create_database(spark, scratch_path(spark, "catalog"))
    inputs.register(database, "raw_clients")
    return preparation.prepare_company_clients(
        spark.table(f"{database}.raw_clients"), inputs["client_identifiers"]
    )


def exclude_matched_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the id, name and timestamp of raw rows on both sides not matched by a previous run."""
    inputs = Inputs(spark, data_dir)
    clients, registry = incremental.exclude_matched(
        inputs["raw_clients"], inputs["raw_registry"], inputs["match_history"]
    )
    return union_sides(
        clients.selectExpr(CLIENT_ID, "raisoc1_nom AS raw_name", "record_time"),
        registry.selectExpr(
            ENTRY_ID, "denomination AS raw_name", "date_technique AS record_time"
        ),
    )


def recency_gate(
    spark: SparkSession, data_dir: str, days: Sequence[date] = GATE_DAYS
) -> DataFrame:
    """Report which unmatched clients pass the recency filter for each run date in ``days``."""
    inputs = Inputs(spark, data_dir)
    tables = ("raw_clients", "raw_registry", "match_history", "match_trace")
    return incremental.recency_filter_report(*(inputs[table] for table in tables), days)


def unmapped_courts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find court names with no code, which break register-number matching, and suggest a fix."""
    inputs = Inputs(spark, data_dir)
    return preparation.find_unmapped_courts(inputs["raw_registry"], inputs["cities"])


def validate_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null ids, missing timestamps, ids with tied rows and unmatchable rows per side."""
    inputs = Inputs(spark, data_dir)
    raw = inputs["raw_clients"], inputs["raw_registry"]
    return validation.build_input_report(
        *raw, inputs.clients(), inputs.registry(), inputs.cleaner()
    )


def approx_key_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the key cardinality and key overlap of the raw client and registry data."""
    inputs = Inputs(spark, data_dir)
    registry = inputs["raw_registry"]
    client_ices = preparation.filter_ice_rows(inputs["client_identifiers"]).select(
        "valeur_identifiant"
    )
    return profiling.estimate_key_overlap(
        {
            "ice": (client_ices, registry.select("ice")),
            "rc": (inputs["raw_clients"].select("no_rgcom"), registry.select("rc")),
        }
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hot keys in the raw join columns: shared accounts, placeholders, dominant courts."""
    inputs = Inputs(spark, data_dir)
    return profiling.estimate_hot_keys(
        {
            f"{table}.{column}": inputs[table].select(column)
            for table, column in JOIN_COLUMNS
        }
    )
