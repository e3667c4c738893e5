"""Read and write Parquet tables and CSV files with headers. Reads always use an explicit schema."""

from __future__ import annotations

import csv
import io
import re
from collections import defaultdict
from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from firmweave.schemas import INPUT_TABLES, SOURCE_COLUMN_NAMES
from firmweave.session import run_concurrently
from firmweave.sources.files import SUCCESS_MARKER_OPTION, Location, replacing_folders

# RFC 4180 quoting with no whitespace trimming, so that any text round-trips unchanged.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
}
_CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# Multiline CSV files are not splittable, so each must be small enough for one task to read.
_CSV_ROWS_PER_FILE = 1_000_000
_MAX_HEADER_BYTES = 64 << 10


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table under ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table from ``data_dir``."""
    return spark.read.schema(INPUT_TABLES[name]).parquet(table_path(data_dir, name))


def read_stream(
    spark: SparkSession, folder: str, name: str, **options: int
) -> DataFrame:
    """Stream the Parquet files arriving in ``folder`` with the schema of input table ``name``."""
    return (
        spark.readStream.schema(INPUT_TABLES[name]).options(**options).parquet(folder)
    )


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` via a staging directory and return the new table."""
    with replacing_folders(rows.sparkSession, [path]) as (staging_path,):
        rows.write.parquet(staging_path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def read_csv(
    spark: SparkSession, path: str | list[str], schema: str, multiline: bool = True
) -> DataFrame:
    """Read CSV files with headers, failing on a header mismatch or a malformed value.

    Empty fields are read as null. With ``multiline``, values may contain line breaks, so files
    are not splittable and each is read by a single task.
    """
    return (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS)
        .csv(path, multiLine=multiline, enforceSchema=False, mode="FAILFAST")
    )


def read_committed_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the output of :func:`write_csv`, raising if its ``_SUCCESS`` marker is missing."""
    if not Location(spark, f"{path}/_SUCCESS").exists():
        raise FileNotFoundError(f"{path} is missing or was not written to the end")
    return read_csv(spark, path, schema)


def read_export(
    spark: SparkSession, path: str, schema: str, multiline: bool = True
) -> DataFrame:
    """Read a source system's CSV export, allowing extra columns and any column order per file.

    All headers are validated before any rows are read. The error names a file with missing columns.
    """
    column_types = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(schema)
    }
    base_df = read_csv(spark, path, schema)
    files_by_header = defaultdict(list)
    for uri in sorted(base_df.inputFiles()):
        file = Location.from_uri(spark, uri)
        if header := _read_header(file):
            files_by_header[header].append(file.path)

    dfs = [base_df.limit(0)]
    for header, files in files_by_header.items():
        canonical_names = [SOURCE_COLUMN_NAMES.get(column, column) for column in header]
        if missing := [name for name in column_types if name not in canonical_names]:
            raise ValueError(f"{files[0]} lacks the columns {', '.join(missing)}")
        ddl_fields = [
            f"`{c}` {column_types.get(name, 'string')}"
            for c, name in zip(header, canonical_names)
        ]
        escaped_paths = [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", file) for file in files]
        df = read_csv(spark, escaped_paths, ", ".join(ddl_fields), multiline)
        dfs.append(df.toDF(*canonical_names).selectExpr(*column_types))
    return reduce(DataFrame.union, dfs)


def _read_header(file: Location) -> tuple[str, ...]:
    """Return the column names from the file's first non-blank line."""
    head = file.read_start(_MAX_HEADER_BYTES).decode("utf-8-sig", errors="replace")
    return tuple(next(filter(None, csv.reader(io.StringIO(head, newline=""))), ()))


def write_csv(rows: DataFrame, path: str, single_file: bool = False) -> None:
    """Write a single table as CSV with headers. See :func:`write_csv_folders`."""
    write_csv_folders({path: rows}, single_file)


def write_csv_folders(
    dfs_by_path: Mapping[str, DataFrame], single_file: bool = False
) -> None:
    """Write each table as CSV with headers, replacing old output only after all writes succeed.

    ``single_file`` repartitions each table to one partition and is meant for small extracts.
    """
    spark = next(iter(dfs_by_path.values())).sparkSession

    def write(rows: DataFrame, path: str) -> None:
        writer = (rows.repartition(1) if single_file else rows).write.options(
            **_CSV_OPTIONS,
            quoteAll=True,
            lineSep="\n",
            timestampFormat=_CSV_TIMESTAMP_FORMAT,
            maxRecordsPerFile=0 if single_file else _CSV_ROWS_PER_FILE,
        )
        writer.option(SUCCESS_MARKER_OPTION, True).csv(path)

    with replacing_folders(spark, list(dfs_by_path)) as staging_paths:
        run_concurrently(
            spark,
            *(
                partial(write, *args)
                for args in zip(dfs_by_path.values(), staging_paths)
            ),
        )
