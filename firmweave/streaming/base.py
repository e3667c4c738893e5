"""Base class for streaming jobs, with checkpointing and exactly-once batch semantics."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable
from typing import Any, ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from firmweave.config import MatchConfig
from firmweave.sources.scratch import scratch_scope
from firmweave.stores.upserts import UpsertTable

# Loads a static input table by name, like ``spark.table``.
StaticTables = Callable[[str], DataFrame]


class StreamJob(ABC):
    """Incrementally updates ``table`` from one or more streams.

    Checkpoints and tables are both stored under ``state_dir``; a job restarted on the same
    directory resumes from its checkpoint. No job sets a watermark, since late data must never be
    dropped.
    """

    # Names of the streaming input tables, in the order that ``start`` expects them.
    sources: ClassVar[tuple[str, ...]]

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        static_tables: StaticTables,
        config: MatchConfig = MatchConfig(),
    ) -> None:
        self.spark = spark
        self.state_dir = state_dir
        self.config = config
        self.table = self.set_up(static_tables)

    @abstractmethod
    def set_up(self, static_tables: StaticTables) -> UpsertTable:
        """Prepare the static inputs shared by all batches and return the target table."""

    def transform(self, *streams: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""
        (stream_df,) = streams
        return stream_df

    @abstractmethod
    def changes(self, batch_df: DataFrame, version: int) -> DataFrame:
        """Return the rows to upsert into ``table``. Write any other tables before returning."""

    def result(self) -> DataFrame:
        """Return the job's current output."""
        return self.table.read()

    def start(self, *streams: DataFrame, **trigger_options: Any) -> StreamingQuery:
        """Start the query. By default it processes all available data and then stops."""
        return (
            self.transform(*streams)
            .writeStream.foreachBatch(self.apply_batch)
            .option("checkpointLocation", f"{self.state_dir}/progress")
            .trigger(**(trigger_options or {"availableNow": True}))
            .start()
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch, unless it was already committed before a restart."""
        version = batch_id + 1
        if self.table.has(version):
            # Spark only updates its state store when the batch is consumed.
            batch_df.write.save(format="noop", mode="overwrite")
            return
        with scratch_scope(self.spark):
            self.table.upsert(self.changes(batch_df, version), version)
