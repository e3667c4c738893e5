"""File system utilities for any Hadoop-compatible path."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from functools import lru_cache
from urllib.parse import unquote

from py4j.java_gateway import JavaClass, JVMView
from pyspark.sql import SparkSession

# Write option that controls whether a ``_SUCCESS`` marker is created on commit.
SUCCESS_MARKER_OPTION = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


@lru_cache(maxsize=32)
def _java_class(jvm: JVMView, name: str) -> JavaClass:
    return getattr(jvm, name)


class Location:
    """A file or directory on HDFS, an object store or the local disk."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self.hadoop_path = self.java("org.apache.hadoop.fs.Path")(path)
        self.file_system = self.hadoop_path.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    @classmethod
    def from_uri(cls, spark: SparkSession, uri: str) -> Location:
        """Create a location from a percent-encoded URI, the format Spark reports files in."""
        return cls(spark, unquote(uri))

    def java(self, class_name: str) -> JavaClass:
        """Look up a Java class in the session's JVM."""
        return _java_class(self.spark._jvm, class_name)

    def absolute(self) -> str:
        """Return the fully qualified path, resolved against the working directory."""
        return self.file_system.makeQualified(self.hadoop_path).toString()

    def exists(self) -> bool:
        return self.file_system.exists(self.hadoop_path)

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self.file_system.getContentSummary(self.hadoop_path).getLength()

    def matches(self) -> list[str]:
        """Expand this path as a glob pattern and return the sorted matches."""
        statuses = self.file_system.globStatus(self.hadoop_path) or []
        return sorted(status.getPath().toString() for status in statuses)

    def make_folder(self) -> None:
        self.file_system.mkdirs(self.hadoop_path)

    def move_to(self, path: str) -> None:
        if not self.file_system.rename(
            self.hadoop_path, Location(self.spark, path).hadoop_path
        ):
            raise OSError(f"could not move {self.path} to {path}")

    def read_text(self) -> str:
        stream = self.file_system.open(self.hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def read_start(self, size: int) -> bytes:
        """Read the first ``size`` bytes, decompressing if the file extension matches a codec."""
        codec_factory = self.java(
            "org.apache.hadoop.io.compress.CompressionCodecFactory"
        )
        codec = codec_factory(self.file_system.getConf()).getCodec(self.hadoop_path)
        stream = self.file_system.open(self.hadoop_path)
        try:
            return bytes(
                (codec.createInputStream(stream) if codec else stream).readNBytes(size)
            )
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        stream = self.file_system.create(self.hadoop_path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()


class TemporaryFolder(Location):
    """A uniquely named temporary directory, the only kind of location that supports deletion.

    As a context manager it is deleted on exit, unless ``keep`` has been set.
    """

    def __init__(self, spark: SparkSession, prefix: str) -> None:
        super().__init__(spark, prefix + uuid.uuid4().hex)
        self.keep = False

    def remove(self) -> None:
        self.file_system.delete(self.hadoop_path, True)

    def __enter__(self) -> TemporaryFolder:
        return self

    def __exit__(self, *exc_info: object) -> None:
        if not self.keep:
            self.remove()


@contextmanager
def replacing_folders(spark: SparkSession, paths: Sequence[str]) -> Iterator[list[str]]:
    """Yield a staging path for each of ``paths``, and swap them all in when the block succeeds.

    On any error the old directories are left in place or restored. If the process crashes during
    the swap, a directory may be missing, but none is partial and old and new versions are never
    mixed. Old directories are kept as ``<path>.replaced-<id>`` until the storage retention policy
    expires them.
    """
    targets = [Location(spark, path.rstrip("/")) for path in paths]
    with ExitStack() as cleanup, ExitStack() as rollback:
        staging_dirs = [
            cleanup.enter_context(TemporaryFolder(spark, f"{t.path}.unfinished-"))
            for t in targets
        ]
        yield [folder.path for folder in staging_dirs]

        backup_suffix = f".replaced-{uuid.uuid4().hex}"
        moves = [
            (target, target.path + backup_suffix)
            for target in targets
            if target.exists()
        ]
        moves += [
            (folder, target.path) for folder, target in zip(staging_dirs, targets)
        ]
        for source, destination in moves:
            source.move_to(destination)
            rollback.callback(Location(spark, destination).move_to, source.path)
        rollback.pop_all()
