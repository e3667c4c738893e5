"""Schemas and readers for corpus tables, each stored as ``<name>.parquet`` in the corpus folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from firmweave.sources.tables import table_path

CORPUS_TABLES = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

# Hold out 20% of documents from training to measure accuracy.
HELD_OUT = "crc32(string(doc_id)) % 5 = 0"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table with its declared schema."""
    return spark.read.schema(CORPUS_TABLES[name]).parquet(table_path(data_dir, name))


def training_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    """Return (``doc_id``, ``label``) rows from ``label_col``, excluding held-out documents."""
    labels = read_corpus_table(spark, data_dir, "labels")
    return labels.filter(f"NOT ({HELD_OUT})").selectExpr(
        "doc_id", f"{label_col} AS label"
    )
