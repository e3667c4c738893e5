"""Upper bounds on DataFrame size, computed without running a Spark job."""

from __future__ import annotations

import math
import re

from pyspark.sql import DataFrame

from firmweave.sources.files import Location

_MAX_FILES_MEASURED = 64

# Logical plan operators that never output more rows than they read.
_NON_EXPANDING_OPERATOR_PATTERN = re.compile(
    r"[ :+-]*(Project|Filter|Aggregate|Deduplicate|Window|Union|Sort|Repartition\w*|\w+Limit"
    r"|ResolvedHint|SubqueryAlias|View|Join Left(Semi|Anti)|(?P<scan>Relation))\b"
)


def input_size_bytes(df: DataFrame) -> float:
    """Return the total size of the input files, or infinity if there are none or too many."""
    files = _files(df)
    return sum(file.size() for file in files) if files else math.inf


def row_count_upper_bound(df: DataFrame) -> float:
    """Return an upper bound on the row count of ``df`` from its Parquet or ORC file footers.

    Returns infinity for other sources, and for plans with a join or another operator that can
    multiply rows, since the input then does not bound the output.
    """
    files = _files(df)
    if not files:
        return math.inf
    plan = df._jdf.queryExecution().analyzed().toString()
    matches = [
        _NON_EXPANDING_OPERATOR_PATTERN.match(line) for line in plan.splitlines()
    ]
    if not all(matches):
        return math.inf
    return sum(map(_read_footer_row_count, files)) * sum(
        bool(match["scan"]) for match in matches
    )


def _files(df: DataFrame) -> list[Location]:
    uris = df.inputFiles()
    uris_to_measure = uris if len(uris) <= _MAX_FILES_MEASURED else []
    return [Location.from_uri(df.sparkSession, uri) for uri in uris_to_measure]


def _read_footer_row_count(file: Location) -> float:
    hadoop_conf = file.file_system.getConf()
    if file.path.endswith(".parquet"):
        reader = file.java("org.apache.parquet.hadoop.ParquetFileReader").open(
            hadoop_conf, file.hadoop_path
        )
        count = reader.getRecordCount()
    elif file.path.endswith(".orc"):
        orc = file.java("org.apache.orc.OrcFile")
        reader = orc.createReader(file.hadoop_path, orc.readerOptions(hadoop_conf))
        count = reader.getNumberOfRows()
    else:
        return math.inf
    reader.close()
    return count
