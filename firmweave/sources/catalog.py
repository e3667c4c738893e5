"""Fault-tolerant, retry-safe writes to ORC catalog tables."""

from __future__ import annotations

import logging
import re
import uuid
from collections.abc import Mapping, Sequence
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession

from firmweave.session import run_concurrently
from firmweave.sources.files import Location, TemporaryFolder, replacing_folders
from firmweave.sources.scratch import materialize

log = logging.getLogger(__name__)

# Spark ignores files with a leading underscore, so the change log can sit beside the data files.
_CHANGE_LIST = "_applied_changes"
_VERSION_SUFFIX_PATTERN = re.compile(r"__v[0-9a-f]{32}$")
# Storage property holding the ID of the run that saved the table.
_RUN_ID_PROPERTY = "firmweave.run"


def save_tables(
    tables: Mapping[str, DataFrame], database: str, fallback_dir: str
) -> list[DataFrame]:
    """Overwrite one ORC table per name, tag all with one run ID and return the saved tables.

    If any catalog write fails, all tables are written as Parquet under ``fallback_dir`` instead,
    so that a metastore outage does not lose the run's output.
    """
    spark = next(iter(tables.values())).sparkSession
    run_id = uuid.uuid4().hex

    def save_table(name: str) -> DataFrame:
        writer = tables[name].write.option(_RUN_ID_PROPERTY, run_id)
        writer.saveAsTable(f"{database}.{name}", format="orc", mode="overwrite")
        return spark.table(f"{database}.{name}")

    try:
        return run_concurrently(spark, *(partial(save_table, name) for name in tables))
    except (PySparkException, Py4JJavaError) as error:
        log.warning(
            "cannot save to %s, writing to %s instead: %s",
            database,
            fallback_dir,
            error,
        )
    paths = [f"{fallback_dir}/{name}" for name in tables]
    with replacing_folders(spark, paths) as staging_paths:
        for df, path in zip(tables.values(), staging_paths):
            df.write.parquet(path)
    return [spark.read.parquet(path) for path in paths]


def read_consistent_tables(
    spark: SparkSession, tables: Sequence[str]
) -> list[DataFrame]:
    """Read the tables, raising ``ValueError`` if their :func:`save_tables` run IDs differ."""
    properties = (
        _describe_table(spark, table).get("Storage Properties", "") for table in tables
    )
    run_ids = {
        tuple(re.findall(rf"{re.escape(_RUN_ID_PROPERTY)}=(\w+)", text))
        for text in properties
    }
    if len(run_ids) > 1:
        raise ValueError(
            f"{' and '.join(tables)} come from different runs; prepare them again"
        )
    return [spark.table(table) for table in tables]


def append_idempotent(table: str, rows: DataFrame, run_filter: Column) -> None:
    """Append the ``rows`` not already written by an earlier attempt, preserving duplicates.

    ``run_filter`` limits the comparison to the table rows that this run may have written.
    """
    target_df = rows.sparkSession.table(table)
    missing_df = rows.select(target_df.columns)
    existing_df = target_df.filter(run_filter)
    if not existing_df.isEmpty():
        missing_df = materialize(missing_df.exceptAll(existing_df), "missing")
        if missing_df.isEmpty():
            return
    missing_df.write.insertInto(table)


def _describe_table(spark: SparkSession, table: str) -> dict[str, str]:
    metadata_rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()
    return {row.col_name: row.data_type for row in metadata_rows}


def table_location(spark: SparkSession, table: str) -> str:
    """Return the storage location of a catalog table."""
    return _describe_table(spark, table)["Location"].rstrip("/")


def applied_changes(spark: SparkSession, table: str) -> list[str]:
    """Return the names of the changes that :func:`replace_table` has applied to a table."""
    change_log = Location(spark, f"{table_location(spark, table)}/{_CHANGE_LIST}")
    return change_log.read_text().splitlines() if change_log.exists() else []


def replace_table(table: str, rows: DataFrame, change_name: str) -> bool:
    """Atomically replace an ORC table's data with ``rows``, which may be derived from that table.

    The rows are written to a new sibling directory. A single catalog update then switches the
    table location and thereby records ``change_name`` as applied, so readers never see a missing
    or partial table. The old files are retained for rollback. If ``rows`` is empty or the
    replacement fails, the table is unchanged and the new directory is removed. Returns whether
    the table was replaced.

    Partitioned and bucketed tables are rejected because they would not read the new location.
    """
    spark = rows.sparkSession
    metadata = _describe_table(spark, table)
    if "# Partition Information" in metadata or "Bucket Columns" in metadata:
        raise ValueError(
            f"{table} is partitioned or bucketed, so it cannot be replaced at once"
        )
    if (
        "orc"
        not in f"{metadata.get('Provider')} {metadata.get('Serde Library')}".lower()
    ):
        raise ValueError(f"{table} is no ORC table")
    old_path = metadata["Location"].rstrip("/")
    base_path = _VERSION_SUFFIX_PATTERN.sub("", old_path)
    changes = "\n".join([*applied_changes(spark, table), change_name])

    with TemporaryFolder(spark, f"{base_path}__v") as version_dir:
        schema = spark.table(table).schema
        rows.to(schema).write.orc(version_dir.path)
        if spark.read.schema(schema).orc(version_dir.path).isEmpty():
            return False
        Location(spark, f"{version_dir.path}/{_CHANGE_LIST}").write_text(changes)
        version_dir.keep = True
        try:
            _point_at(spark, table, version_dir.path)
        except Exception:
            # The catalog update may have committed even if its response was lost.
            version_dir.keep = table_location(spark, table) != old_path
            raise
    if old_path == base_path and metadata["Type"] == "MANAGED":
        # Spark can only recreate a managed table if its original directory no longer exists.
        Location(spark, base_path).move_to(f"{base_path}__v{uuid.uuid4().hex}")
    return True


def _point_at(spark: SparkSession, table: str, folder: str) -> None:
    spark.sql(f"ALTER TABLE {table} SET LOCATION {{folder}}", folder=folder)
    spark.catalog.refreshTable(table)
