"""A Parquet table whose upsert cost is proportional to the batch size, not the table size."""

from __future__ import annotations

import re
from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame, SparkSession

from firmweave.sources.files import SUCCESS_MARKER_OPTION, Location

_SNAPSHOT, _BATCH = "snapshot", "batch"
_COMMIT_MARKER_PATTERN = re.compile(rf"/({_SNAPSHOT}|{_BATCH})-(\d+)/_SUCCESS$")

# Compact at this batch interval, but only if the pending batches reach this fraction of the last
# snapshot's size. This keeps the total data rewritten proportional to the data upserted.
_COMPACTION_INTERVAL = 16
_COMPACTION_SIZE_RATIO = 0.25


class UpsertTable:
    """A merge-on-read table made up of a snapshot and the versioned batches written after it.

    ``merge`` must be associative and commutative. Each snapshot or batch is a directory that
    becomes visible only once Spark commits it, so a failed write has no effect, and a committed
    version is never rewritten. Superseded directories are left to the retention policy.

    If the integer expression ``period`` is given, snapshots and batches are partitioned by it, and
    reads can be restricted to specific periods.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame] = lambda df: df,
        period: Column | None = None,
    ) -> None:
        self._spark = spark
        self._path = path
        self._schema = schema
        self._merge = merge
        self._period = period

    def initialize(self, build_snapshot: Callable[[], DataFrame]) -> None:
        """Write the initial snapshot if none exists. Its rows must already be merged."""
        if not self._versions(_SNAPSHOT):
            self._write(build_snapshot(), _SNAPSHOT, 0)

    def has(self, version: int) -> bool:
        return Location(
            self._spark, f"{self._folder(_BATCH, version)}/_SUCCESS"
        ).exists()

    def next_version(self) -> int:
        return max(self._versions(_BATCH), default=0) + 1

    def upsert(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Write ``df`` as batch ``version`` (1-based, default next) and return the stored batch."""
        version = version or self.next_version()
        if not self.has(version):
            self._write(df, _BATCH, version)
            if version % _COMPACTION_INTERVAL == 0 and self._batches_are_large():
                self.compact()
        return self._read([self._folder(_BATCH, version)])

    def read(
        self, before: int | None = None, periods: Collection[int] | None = None
    ) -> DataFrame:
        """Read the table, optionally limited to versions below ``before`` and to ``periods``."""
        snapshot_paths, batch_paths = self._current_folders(before)
        df = self._read(snapshot_paths + batch_paths, periods)
        return self._merge(df) if batch_paths else df

    def compact(self) -> None:
        """Compact pending batches into a new snapshot, so that reads do not need to merge."""
        if self._current_folders()[1]:
            self._write(self.read(), _SNAPSHOT, max(self._versions(_BATCH)))

    def _batches_are_large(self) -> bool:
        snapshot_bytes, batch_bytes = (
            sum(Location(self._spark, path).size() for path in paths)
            for paths in self._current_folders()
        )
        return batch_bytes >= snapshot_bytes * _COMPACTION_SIZE_RATIO

    def _current_folders(
        self, before: int | None = None
    ) -> tuple[list[str], list[str]]:
        snapshot_versions, batch_versions = (
            [
                version
                for version in self._versions(kind)
                if before is None or version < before
            ]
            for kind in (_SNAPSHOT, _BATCH)
        )
        return (
            [self._folder(_SNAPSHOT, version) for version in snapshot_versions[-1:]],
            [
                self._folder(_BATCH, v)
                for v in batch_versions
                if v > max(snapshot_versions, default=0)
            ],
        )

    def _versions(self, kind: str) -> list[int]:
        markers = Location(self._spark, f"{self._path}/{kind}-*/_SUCCESS").matches()
        return sorted(
            int(_COMMIT_MARKER_PATTERN.search(marker)[2]) for marker in markers
        )

    def _folder(self, kind: str, version: int) -> str:
        return f"{self._path}/{kind}-{version:08d}"

    def _write(self, df: DataFrame, kind: str, version: int) -> None:
        writer = df.write
        if self._period is not None:
            rebalanced_df = df.withColumn("period", self._period).hint(
                "rebalance", "period"
            )
            writer = rebalanced_df.write.partitionBy("period")
        writer = writer.option(SUCCESS_MARKER_OPTION, True)
        writer.parquet(self._folder(kind, version), mode="overwrite")

    def _read(
        self, paths: list[str], periods: Collection[int] | None = None
    ) -> DataFrame:
        if self._period is not None:
            partitions = (
                path
                for root in paths
                for path in Location(self._spark, f"{root}/*=*").matches()
            )
            paths = [
                p
                for p in partitions
                if periods is None or int(p.rpartition("=")[2]) in periods
            ]
        return self._spark.read.schema(self._schema).parquet(*paths)
