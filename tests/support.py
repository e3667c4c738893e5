"""Test helpers for building small DataFrames and comparing results."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime, timezone

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from firmweave.plans import sql
from firmweave.schemas import INPUT_TABLES
from firmweave.sources.tables import table_path

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "double": pa.float64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def utc(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=timezone.utc)


def make_arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    fields = [column.split() for column in schema.split(",")]
    arrow_schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in fields])
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def to_sorted_tuples(rows: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Return the rows as tuples in a canonical order, with timestamps normalized to UTC."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))
    utc_rows = [
        tuple(v.astimezone(timezone.utc) if isinstance(v, datetime) else v for v in row)
        for row in rows
    ]
    return sorted(
        utc_rows,
        key=lambda row: [f"{v:.7f}" if isinstance(v, float) else repr(v) for v in row],
    )


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows match in any order, including duplicates, with a tolerance for floats."""
    actual = to_sorted_tuples(actual)
    expected = to_sorted_tuples(expected)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            approx_row = [
                pytest.approx(v, abs=1e-12) if isinstance(v, float) else v
                for v in expected_row
            ]
            assert list(actual_row) == approx_row
    assert len(actual) == len(expected)


class Database:
    """DuckDB database for running reference SQL against the input tables in a data directory."""

    def __init__(self, data_dir: str) -> None:
        self._connection = duckdb.connect(config={"threads": 2})
        self._given: set[str] = set()
        for name in INPUT_TABLES:
            self._connection.sql(
                f"CREATE TABLE {name} AS FROM '{table_path(data_dir, name)}'"
            )

    def select(self, statement: str) -> pa.Table:
        return pa.table(self._connection.sql(statement))

    def query(self, name: str) -> pa.Table:
        return self.select(sql.build_statement(name, frozenset(self._given - {name})))

    def put(self, name: str, table: pa.Table) -> None:
        """Create or replace a table, overriding any input table or SQL step with the same name."""
        self._connection.register("incoming", table)
        self._connection.sql(f"CREATE OR REPLACE TABLE {name} AS FROM incoming")
        self._given.add(name)
