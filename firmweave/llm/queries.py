"""Queries that run each operator on a full corpus table. All take ``(spark, data_dir)``."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmweave.llm.chat import add_token_masks, render_perspectives
from firmweave.llm.decontamination import contamination_report
from firmweave.llm.embeddings import PivotConfig, find_similar_vectors
from firmweave.llm.near_duplicates import MinHashConfig, near_duplicates
from firmweave.llm.pieces import encode_pieces
from firmweave.llm.quality import QualityConfig, fit_quality, score_quality
from firmweave.llm.substrings import SubstringConfig, find_repeated_passages
from firmweave.llm.tables import HELD_OUT, read_corpus_table, training_labels
from firmweave.llm.token_files import (
    TokenLayout,
    read_token_documents,
    write_token_files,
)
from firmweave.llm.tokenizer_file import tokenizer_path
from firmweave.llm.web_archives import locate_records, read_records, write_archives
from firmweave.sources.scratch import scratch_path

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"
GOOD_FROM, TOXIC_FROM = 0.3, 0.5

# Pages have no capture timestamp, so use a fixed one to keep queries independent of the clock.
_CAPTURED_AT = datetime(2024, 12, 31, tzinfo=timezone.utc)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a shingle similarity threshold of 0.85."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return near_duplicates(docs, MinHashConfig(threshold=0.85))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality from its text and length, holding out 20% from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    labels = training_labels(spark, data_dir, "quality")
    model = fit_quality(docs, labels, QualityConfig(metadata=("n_chars",)))
    return _select_predictions(score_quality(docs, model), GOOD_FROM)


def sentencepiece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids, with parity and round-trip checks."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return encode_pieces(docs, tokenizer_path(PIECE_MODEL))


def token_file_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the documents as packed token files and return the per-document index."""
    folder = output_dir or scratch_path(spark, "tokens")
    docs = read_corpus_table(spark, data_dir, "documents")
    write_token_files(
        docs, folder, tokenizer_path(BYTE_TOKENIZER), TokenLayout(end_id=2)
    )
    return read_token_documents(spark, folder, with_ids=False)


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match and cluster embeddings within each label at a cosine similarity threshold of 0.98."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return find_similar_vectors(vectors, PivotConfig(threshold=0.98))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word windows; return each document's word counts and remaining-text digest."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    normalised_text = F.trim(
        F.regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    digest = F.sha2(F.coalesce(normalised_text, F.lit("")), 256).alias("kept_sha256")
    deduplicated_df = find_repeated_passages(docs, SubstringConfig(window=20))
    return deduplicated_df.select("doc_id", "n_words", "n_removed", digest)


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages as zipped web archives and read back the record metadata."""
    pages = read_corpus_table(spark, data_dir, "pages")
    archives = write_archives(
        pages, output_dir or scratch_path(spark, "archives"), _CAPTURED_AT
    )
    records = read_records(locate_records(archives), with_payload=False)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render conversations from each participant's perspective, with token ids and loss masks."""
    turns = read_corpus_table(spark, data_dir, "conversations")
    return add_token_masks(render_perspectives(turns), tokenizer_path(BYTE_TOKENIZER))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the benchmark items found in each document, verbatim or with substituted values."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return contamination_report(docs, read_corpus_table(spark, data_dir, "benchmark"))


def _select_predictions(scores: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    extra_cols = scores.drop("doc_id", "score").columns
    return scores.select(
        "doc_id", F.expr(HELD_OUT).alias("held_out"), "score", predicted, *extra_cols
    )
