"""Clean and tokenize a raw document corpus in five stages.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the output of the previous stage and
``sf_dir`` is the corpus directory containing the labels and the benchmark. All stages but the last
preserve the columns of ``docs``. Null texts and ids, duplicate rows and extra columns are handled
as documented by each stage's operator. Empty input produces empty output.

Run it with ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmweave.llm.decontamination import drop_contaminated
from firmweave.llm.frames import exclude_documents
from firmweave.llm.near_duplicates import drop_near_duplicates
from firmweave.llm.pieces import encode_pieces
from firmweave.llm.queries import PIECE_MODEL, TOXIC_FROM
from firmweave.llm.substrings import cut_repeated_passages
from firmweave.llm.tables import read_corpus_table, training_labels
from firmweave.llm.tokenizer_file import tokenizer_path
from firmweave.llm.toxicity import fit_toxicity, score_toxicity
from firmweave.session import build_session
from firmweave.sources.scratch import materialize


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the labelled documents and drop ids whose text scores as toxic."""
    train_df = read_corpus_table(spark, sf_dir, "documents")
    model = fit_toxicity(train_df, training_labels(spark, sf_dir, "toxic"))
    return exclude_documents(
        docs, score_toxicity(docs, model).filter(F.col("score") >= TOXIC_FROM)
    )


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (similarity threshold 0.8)."""
    return drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove previously seen passages of 20 or more words and recompute ``n_chars``.

    No document is dropped, even if its text becomes empty.
    """
    return cut_repeated_passages(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def reject_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop ids whose text contains a benchmark item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids and check that they decode back to its text."""
    return encode_pieces(docs, tokenizer_path(PIECE_MODEL))


STAGES = [
    ("toxicity", reject_toxic),
    ("near_duplicates", keep_one_copy),
    ("repeated_passages", cut_repeats),
    ("decontamination", reject_contaminated),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materializing each output as Parquet in shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument("output_dir", help="new folder for the encoded documents")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.data_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
