"""DataFrame helpers shared by several operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmweave.operators.skew import broadcast_if_small, repartition_if_small
from firmweave.sources.scratch import materialize


def sanitize_text(column: str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with replacement characters."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit("")).alias(
        column
    )


def texts_of(docs_df: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Select ``doc_id``, sanitized ``text`` and ``extra_columns``, partitioned to use all cores."""
    return repartition_if_small(
        docs_df.select(
            F.col("doc_id").cast("long"), sanitize_text("text"), *extra_columns
        ),
        "doc_id",
    )


def total_text_bytes(docs_df: DataFrame) -> int:
    """Return the total size of the ``text`` column in bytes."""
    return docs_df.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def materialize_lookup(lookup_df: DataFrame, label: str) -> DataFrame:
    """Materialize a narrow lookup table and broadcast it if small, to avoid shuffling the texts."""
    materialized_df = materialize(lookup_df, label)
    return broadcast_if_small(materialized_df, materialized_df.count())


def exclude_documents(docs_df: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Anti-join ``docs_df`` with ``rejected_df`` on ``doc_id``, leaving the columns unchanged."""
    ids_df = materialize_lookup(rejected_df.select("doc_id").dropna(), "rejected")
    return docs_df.join(ids_df, docs_df["doc_id"] == ids_df["doc_id"], "anti")


def resolve_labels(labels_df: DataFrame) -> DataFrame:
    """Return the maximum ``label`` per ``doc_id``, ignoring values other than 0 and 1."""
    valid_df = labels_df.select(
        F.col("doc_id").cast("long"), F.col("label").cast("int")
    )
    valid_df = valid_df.filter("doc_id IS NOT NULL AND label IN (0, 1)")
    return valid_df.groupBy("doc_id").agg(F.max("label").alias("label"))
