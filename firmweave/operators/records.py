"""Prepared client and registry rows in one *records* table, distinguished by ``side``.

Most steps treat clients and entries the same way, so unioning them halves the code and the stages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmweave.config import Limit
from firmweave.schemas import CLIENT, NAME, RECORD, REGISTRY, SIDE_IDS


def union_sides(clients: DataFrame, registry: DataFrame) -> DataFrame:
    """Union both sides, keyed by ``side`` and ``record_id``. Missing columns are set to null."""

    def tag_side(df: DataFrame, side: str) -> DataFrame:
        value_cols = [column for column in df.columns if column != SIDE_IDS[side]]
        return df.selectExpr(
            f"'{side}' AS side", f"{SIDE_IDS[side]} AS record_id", *value_cols
        )

    return tag_side(clients, CLIENT).unionByName(
        tag_side(registry, REGISTRY), allowMissingColumns=True
    )


def select_side(records: DataFrame, side: str, *expressions: str) -> DataFrame:
    """Filter to one side and select its original id column and the given SQL expressions."""
    return records.filter(f"side = '{side}'").selectExpr(
        f"record_id AS {SIDE_IDS[side]}", *expressions
    )


def split_sides(records: DataFrame, *expressions: str) -> tuple[DataFrame, DataFrame]:
    """Split records into client and registry DataFrames using :func:`select_side`."""
    return select_side(records, CLIENT, *expressions), select_side(
        records, REGISTRY, *expressions
    )


def pair_value_exprs(side: str) -> list[str]:
    """Return SQL expressions that alias one side's prepared values as pair columns."""
    aliases = [f"{field} AS {field}_{side}" for field in ("rc_and_ct", "sigle", "ice")]
    return [*aliases, f"{NAME} AS rs_{side}"]


def count_per_side(suffix: str) -> list[Column]:
    """Return a row count aggregate for each side, aliased as ``<side>_<suffix>``."""
    return [
        F.expr(f"count_if(side = '{side}') AS {side}_{suffix}") for side in SIDE_IDS
    ]


def find_skewed_ids(records: DataFrame) -> DataFrame:
    """Return ids over the row limit, such as a shared account with many ties at its latest time."""
    limit = Limit.ROWS_PER_ID.of(records.sparkSession)
    return records.groupBy(RECORD).count().filter(f"count > {limit}").drop("count")
