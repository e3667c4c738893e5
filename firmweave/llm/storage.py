"""Manifest-based storage for custom-format files that tasks read and write in a shared folder.

Each task attempt writes uniquely named files and reports them as rows. Spark commits those rows as
the folder's manifest, and readers open only the files it lists. Executor loss or speculative
execution can leave orphan files, but never adds duplicate or partial files to the dataset.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from urllib.parse import quote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmweave.sources.files import Location

_MANIFEST = "manifest"


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random access. Local files are memory-mapped."""
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_input_file(path)


@contextmanager
def new_task_file(
    folder: str, number: int, suffix: str
) -> Iterator[tuple[str, pa.NativeFile]]:
    """Yield the name and output stream of this task's ``number``-th file, deleting it on error."""
    name = f"part-{TaskContext.get().partitionId():06d}-{number:04d}-{uuid.uuid4().hex}{suffix}"
    filesystem, path = _resolve_filesystem(f"{folder}/{name}")
    try:
        with filesystem.open_output_stream(
            path, compression=None, buffer_size=1 << 20
        ) as stream:
            yield name, stream
    except BaseException:
        with suppress(OSError):
            filesystem.delete_file(path)
        raise


def create_dataset_folder(spark: SparkSession, folder: str) -> str:
    """Create a dataset folder and return its absolute URI. Fail if it already has a manifest."""
    if Location(spark, f"{folder}/{_MANIFEST}").exists():
        raise FileExistsError(f"{folder} already holds a data set")
    location = Location(spark, folder)
    location.make_folder()
    return location.absolute()


def commit_manifest(files_df: DataFrame, folder: str) -> DataFrame:
    """Commit the dataset by evaluating ``files_df`` and publishing its rows as the manifest."""
    staging = Location(files_df.sparkSession, f"{folder}/unfinished-{uuid.uuid4().hex}")
    files_df.write.parquet(staging.path)
    staging.move_to(f"{folder}/{_MANIFEST}")
    return read_manifest(files_df.sparkSession, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read a committed dataset's manifest and add each file's absolute ``path``."""
    prefix = F.lit(f"{Location(spark, folder).absolute()}/")
    return spark.read.parquet(f"{folder}/{_MANIFEST}").withColumn(
        "path", F.concat(prefix, "file")
    )


def load_manifest(folder: str) -> pa.Table:
    """Load a committed dataset's manifest without Spark, sorted by file name."""
    filesystem, path = _resolve_filesystem(f"{folder}/{_MANIFEST}")
    return pq.read_table(path, filesystem=filesystem).sort_by("file")


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow filesystem and path."""
    if uri.startswith("file:") or "://" not in uri:
        return fs.LocalFileSystem(use_mmap=True), re.sub("^file:/+", "/", uri)
    return fs.FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", uri), safe=":/@"))
