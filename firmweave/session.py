"""Spark session configuration and helpers shared by the jobs."""

from __future__ import annotations

import contextvars
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from types import ModuleType
from typing import Any

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Comparison and parsing are CPU-heavy, so avoid coalescing small shuffles into one partition.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Loops and micro-batches reuse more distinct codegen stages than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and partition counts come from the cluster config."""
    options = {**SESSION_DEFAULTS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=options).getOrCreate()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so straggler tasks do not leave cores idle.

    Waits for all actions, then returns their results or raises the first error in argument order.
    """
    wrap_target = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(contextvars.copy_context().run, wrap_target(fn))
            for fn in actions
        ]
    return [future.result() for future in futures]


def register_module_by_value(module: ModuleType) -> None:
    """Pickle a self-contained helper module by value so executors need not install this package."""
    cloudpickle.register_pickle_by_value(module)
