"""Queries on the exact-match join keys: ICE and register number."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from firmweave.operators import keys
from firmweave.plans.inputs import Inputs, resolve_output_dir
from firmweave.sources.tables import write_table

log = logging.getLogger(__name__)


def normalize_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all usable client and registry keys, normalized for exact matching."""
    return keys.normalized_keys(Inputs(spark, data_dir).records())


def ambiguous_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys shared by multiple records on one side and count the pairs each would produce."""
    return keys.crowded_keys(
        keys.key_holders(Inputs(spark, data_dir).records()), max_ids=1
    )


def guarded_exact_match(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run both exact stages without high-frequency placeholder keys, listed in ``crowded_keys``."""
    record_keys = Inputs(spark, data_dir).key_holders()
    report_path = f"{resolve_output_dir(spark, output_dir)}/crowded_keys"
    high_frequency_keys = write_table(keys.crowded_keys(record_keys), report_path)
    log.info("the keys that were set aside are listed in %s", report_path)
    return keys.match_excluding_keys(record_keys, high_frequency_keys)


def key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clients whose ICE and register number match different registry entries."""
    return keys.find_key_conflicts(Inputs(spark, data_dir).key_holders())


def near_ice_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find client-entry pairs whose ICEs differ by a single-character typo."""
    return keys.find_near_ice_candidates(Inputs(spark, data_dir).key_holders())
