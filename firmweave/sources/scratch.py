"""Intermediate tables in the cluster's shared folder, ``spark.checkpoint.dir``.

A result that several steps read is written once as Parquet. Unlike a cache it outlives lost
executors, it cuts the lineage of loops, and it tells the optimiser its true size.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession

from firmweave.sources.files import SUCCESS_MARKER_OPTION, Location, TemporaryFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scope_folder: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="firmweave-"))
    return sc.getCheckpointDir()


@lru_cache(maxsize=8)
def _application_folder(spark: SparkSession, parent: str) -> str:
    """Return this application's scratch directory, which is deleted when the application exits."""
    app_dir = Location(spark, f"{parent}/firmweave-{uuid.uuid4().hex}")
    app_dir.make_folder()
    app_dir.file_system.deleteOnExit(app_dir.hadoop_path)
    return app_dir.path


def _scratch_prefix(spark: SparkSession, label: str) -> str:
    return f"{_scope_folder.get() or _application_folder(spark, shared_folder(spark))}/{label}-"


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path that is cleaned up when the scope or the application ends."""
    return _scratch_prefix(spark, label) + uuid.uuid4().hex


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch tables on exit, so long-running streams do not accumulate them."""
    with TemporaryFolder(
        spark, f"{shared_folder(spark)}/firmweave-scope-"
    ) as scope_dir:
        token = _scope_folder.set(scope_dir.path)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Eagerly write ``rows`` to a scratch table and return a DataFrame that reads it."""
    return _stored(rows, scratch_path(rows.sparkSession, label))


def materialize_partitioned(rows: DataFrame, label: str, column: str) -> DataFrame:
    """Materialize ``rows`` as a scratch table partitioned by ``column`` for partition pruning.

    Spark sorts the rows on write unless they are already ordered by that column.
    """
    path = scratch_path(rows.sparkSession, label)
    # Empty input writes no data files, so an object store needs the marker for the path to exist.
    rows.write.option(SUCCESS_MARKER_OPTION, True).partitionBy(column).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path).select(rows.columns)


class IterationTables:
    """Scratch tables for a loop in which each iteration supersedes the previous one's tables."""

    def __init__(self) -> None:
        self._folders: dict[str, TemporaryFolder] = {}

    def store(self, rows: DataFrame, label: str) -> DataFrame:
        """Materialize ``rows``, then delete the previous table stored under ``label``."""
        temp_dir = TemporaryFolder(
            rows.sparkSession, _scratch_prefix(rows.sparkSession, label)
        )
        materialized_df = _stored(rows, temp_dir.path)
        if label in self._folders:
            self._folders[label].remove()
        self._folders[label] = temp_dir
        return materialized_df


def _stored(rows: DataFrame, path: str) -> DataFrame:
    rows.write.option(SUCCESS_MARKER_OPTION, False).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
