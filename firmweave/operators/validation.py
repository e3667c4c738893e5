"""Validate the client and registry inputs before matching."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmweave.functions.text import is_usable_key
from firmweave.operators.names import NameCleaner
from firmweave.operators.records import count_per_side, union_sides
from firmweave.operators.summaries import fill_missing_counts
from firmweave.schemas import CLIENT_ID, ENTRY_ID, PREPARED_VALUES, RECORD, SIDE_IDS

log = logging.getLogger(__name__)


def require_columns(clients: DataFrame, registry: DataFrame) -> None:
    """Raise a ``ValueError`` listing any required columns missing from either side."""
    missing = [
        f"{side}.{column}"
        for (side, id_column), df in zip(SIDE_IDS.items(), (clients, registry))
        for column in (id_column, *PREPARED_VALUES)
        if column not in df.columns
    ]
    if missing:
        raise ValueError(f"required columns are missing: {', '.join(missing)}")


def warn_on_null_ids(clients: DataFrame, registry: DataFrame) -> Mapping[str, int]:
    """Count the rows with a null id on each side, and log a warning if there are any."""
    ids = union_sides(clients.select(CLIENT_ID), registry.select(ENTRY_ID))
    counts = dict(
        zip(SIDE_IDS, ids.filter("record_id IS NULL").agg(*count_per_side("n")).first())
    )
    if any(counts.values()):
        log.warning(
            "rows without an id: %(client)d client, %(registry)d registry", counts
        )
    return counts


def build_input_report(
    raw_clients: DataFrame,
    raw_registry: DataFrame,
    clients: DataFrame,
    registry: DataFrame,
    cleaner: NameCleaner,
) -> DataFrame:
    """Count, per side, raw rows dropped by preparation and prepared rows a stage cannot use."""
    require_columns(clients, registry)
    warn_on_null_ids(raw_clients, raw_registry)
    raw_counts = (
        union_sides(
            raw_clients.selectExpr(CLIENT_ID, "record_time"),
            raw_registry.selectExpr(ENTRY_ID, "date_technique AS record_time"),
        )
        .groupBy("side")
        .agg(
            F.count("*").alias("raw_rows"),
            F.expr("count_if(record_id IS NULL) AS null_id_rows"),
            F.expr("count_if(record_time IS NULL) AS null_time_rows"),
        )
    )
    no_ice = ~is_usable_key("ice")
    no_rc = ~is_usable_key("rc_and_ct")
    no_name = F.col("cleaned").isNull()
    quality_checks = {
        "no_ice_rows": no_ice,
        "no_rc_rows": no_rc,
        "no_name_rows": no_name,
        "unmatchable_rows": no_ice & no_rc & no_name,
    }
    prepared_counts = (
        cleaner.add_cleaned(union_sides(clients, registry))
        .groupBy(RECORD)
        .agg(
            F.count("*").alias("n"),
            *(F.count_if(check).alias(name) for name, check in quality_checks.items()),
        )
        .groupBy("side")
        .agg(
            F.sum("n").alias("prepared_rows"),
            F.count("*").alias("prepared_ids"),
            F.expr("count_if(n > 1) AS tied_ids"),
            *(F.sum(name).alias(name) for name in quality_checks),
        )
    )
    return fill_missing_counts(
        raw_counts.join(prepared_counts, "side", "left"), "side", SIDE_IDS
    )
