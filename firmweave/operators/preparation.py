"""Standardise raw client and registry rows into the five columns used for matching."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmweave.functions.text import standardized
from firmweave.operators.ranking import get_latest_rows
from firmweave.operators.skew import lookup_join
from firmweave.schemas import CLIENT_ID, ENTRY_ID, NAME, PREPARED_VALUES

# Source system codes: the identifier type for an ICE, the client category for a company,
# and the LIKE pattern that matches test account names.
ICE_IDENTIFIER_TYPE = "09"
COMPANY_CATEGORY = "3"
TEST_ACCOUNT_PATTERN = "%specimen raison_socia2%"


def filter_company_rows(raw_clients: DataFrame) -> DataFrame:
    """Return the raw client rows that describe companies rather than individuals."""
    return raw_clients.filter(F.col("categ") == COMPANY_CATEGORY)


def filter_ice_rows(identifiers: DataFrame) -> DataFrame:
    """Return the identifier rows of type ICE."""
    return identifiers.filter(F.col("code_type_identifiant") == ICE_IDENTIFIER_TYPE)


def aggregate_client_ice(identifiers: DataFrame) -> DataFrame:
    """Return the minimum ICE (for determinism) and distinct ICE count of each client with one."""
    return (
        filter_ice_rows(identifiers)
        .groupBy(CLIENT_ID)
        .agg(
            F.min("valeur_identifiant").alias("ice"),
            F.count_distinct("valeur_identifiant").alias("ice_values"),
        )
    )


def attach_ice(raw_clients: DataFrame, identifiers: DataFrame) -> DataFrame:
    """Add ``ice`` and ``ice_values`` to each raw client row, preserving the row count."""
    return lookup_join(
        raw_clients, aggregate_client_ice(identifiers), [CLIENT_ID]
    ).fillna({"ice_values": 0})


def standardize_clients(raw_clients: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select the id, standardised name, acronym and register number, plus ``extra_cols``.

    Rows with a null id or timestamp are dropped.
    """
    return raw_clients.filter(
        f"{CLIENT_ID} IS NOT NULL AND record_time IS NOT NULL"
    ).select(
        CLIENT_ID,
        standardized("raisoc1_nom", "raisoc2_prenom").alias(NAME),
        standardized("sigle").alias("sigle"),
        standardized("no_rgcom", "centr_imm").alias("rc_and_ct"),
        *extra_cols,
    )


def get_latest_clients(
    raw_clients: DataFrame, ice_lookup: DataFrame, *extra_cols: Column | str
) -> DataFrame:
    """Return each client's distinct latest rows, standardised and joined with its ICE.

    ``ice_lookup`` is the output of :func:`aggregate_client_ice`.
    """
    latest = get_latest_rows(
        raw_clients, CLIENT_ID, "record_time", ice_lookup.select(CLIENT_ID, "ice")
    )
    return standardize_clients(latest, "ice", *extra_cols).distinct()


def prepare_clients(raw_clients: DataFrame, identifiers: DataFrame) -> DataFrame:
    """Prepare clients for matching, keeping all distinct rows tied at an id's latest timestamp."""
    return get_latest_clients(raw_clients, aggregate_client_ice(identifiers))


def exclude_test_accounts(clients: DataFrame) -> DataFrame:
    """Drop prepared rows whose name is null or matches the test account pattern."""
    return clients.filter(~F.col(NAME).like(TEST_ACCOUNT_PATTERN))


def prepare_company_clients(
    raw_clients: DataFrame, identifiers: DataFrame
) -> DataFrame:
    """Prepare company clients, excluding null names and test accounts."""
    return exclude_test_accounts(
        prepare_clients(filter_company_rows(raw_clients), identifiers)
    )


def recover_partial_names(raw_clients: DataFrame, identifiers: DataFrame) -> DataFrame:
    """Prepare clients, keeping names that have only one of their two fields populated.

    Standard preparation sets such names to null. ``recovered`` flags the rows it would not produce.
    """
    name_fields = ("raisoc1_nom", "raisoc2_prenom")
    partial_name = F.coalesce(*(standardized(field) for field in name_fields)).alias(
        "partial_name"
    )
    return (
        get_latest_clients(raw_clients, aggregate_client_ice(identifiers), partial_name)
        .withColumn(
            "is_partial", F.expr(f"{NAME} IS NULL AND partial_name IS NOT NULL")
        )
        .withColumn(NAME, F.coalesce(NAME, "partial_name"))
        .groupBy(CLIENT_ID, *PREPARED_VALUES)
        .agg(F.bool_and("is_partial").alias("recovered"))
    )


def standardize_registry(
    raw_registry: DataFrame, cities: DataFrame, *extra_cols: str
) -> DataFrame:
    """Select the five matching columns of each registry row, once per code of its court.

    Rows with a null id or timestamp are dropped. A court with no code in ``cities`` falls back
    to its city name.
    """
    valid_rows = raw_registry.filter(
        f"{ENTRY_ID} IS NOT NULL AND date_technique IS NOT NULL"
    )
    court_codes = cities.selectExpr("ville AS tribunal", "code_ville").distinct()
    return lookup_join(valid_rows, court_codes, ["tribunal"]).select(
        ENTRY_ID,
        standardized("denomination").alias(NAME),
        standardized("sigle").alias("sigle"),
        standardized("rc", F.coalesce("code_ville", "tribunal")).alias("rc_and_ct"),
        "ice",
        *extra_cols,
    )


def prepare_registry(
    raw_registry: DataFrame, cities: DataFrame, *extra_cols: str
) -> DataFrame:
    """Return each entry's distinct latest rows, standardised, plus the raw ``extra_cols``."""
    latest = get_latest_rows(raw_registry, ENTRY_ID, "date_technique")
    return standardize_registry(latest, cities, *extra_cols).distinct()


def find_unmapped_courts(raw_registry: DataFrame, cities: DataFrame) -> DataFrame:
    """Return courts with no code, suggesting that of a city differing only in case or padding."""
    mapped_cities = cities.filter("code_ville IS NOT NULL")
    suggestions = mapped_cities.groupBy(standardized("ville").alias("town")).agg(
        F.min(F.trim("code_ville")).alias("suggested_code")
    )
    return (
        raw_registry.filter("tribunal IS NOT NULL")
        .groupBy("tribunal")
        .agg(
            F.count("*").alias("raw_rows"), F.count_distinct(ENTRY_ID).alias("entries")
        )
        .join(mapped_cities.selectExpr("ville AS tribunal"), "tribunal", "anti")
        .join(suggestions, standardized("tribunal") == F.col("town"), "left")
        .drop("town")
    )
