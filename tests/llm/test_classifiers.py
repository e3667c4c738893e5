"""Tests for the quality and toxicity classifiers: model math, holdout accuracy and edge cases."""

from __future__ import annotations

import random
import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from firmweave.llm import queries
from firmweave.llm.factorisation import (
    FactorisationMachine,
    SparseRows,
    TrainingConfig,
    train,
)
from firmweave.llm.quality import QualityConfig, fit_quality, score_quality
from firmweave.llm.tables import training_labels
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, random_words
from tests.support import make_df, to_sorted_tuples

LABELS_SCHEMA = "doc_id bigint, label int"
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (None, "a"),
    (4, "a"),
    (99, " ".join(random_words(0, 100_000))),
]


def holdout_confusion_matrix(scores, corpus, label_col):
    """Count (label, prediction) pairs over the holdout documents."""
    labels = dict(corpus.rows(f"SELECT doc_id, {label_col} FROM labels"))
    matrix = np.zeros((2, 2))
    rows = to_sorted_tuples(scores)
    assert sorted(row[0] for row in rows) == list(corpus.texts())
    for doc_id, is_holdout, score, predicted, *_ in rows:
        assert (
            is_holdout == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
            and 0 <= score <= 1
        )
        if is_holdout and doc_id in labels:
            matrix[labels[doc_id], predicted] += 1
    return matrix


def assert_edge_case_rows_are_scored(scores):
    rows = to_sorted_tuples(scores.select("doc_id", "score"))
    score_by_id = dict(rows)
    assert len(rows) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for _, score in rows
    )
    assert score_by_id[0] == score_by_id[1] and score_by_id[None] == score_by_id[4]


def test_training_labels_exclude_holdout_documents(spark, data_dir):
    doc_ids = [
        row.doc_id for row in training_labels(spark, data_dir, "toxic").collect()
    ]
    assert doc_ids and all(zlib.crc32(str(doc_id).encode()) % 5 for doc_id in doc_ids)


def test_log_odds_and_gradient_match_pairwise_reference():
    rng = np.random.default_rng(0)
    parameters = rng.normal(size=(4, 6))
    labels = np.array([1, 0, 1])
    rows = SparseRows(
        np.array([0, 2, 3, 5, 1, 2]), rng.normal(size=6), np.array([0, 4, 4, 6])
    )

    def pairwise_log_odds(parameters):
        for row in np.split(
            parameters.T[rows.slots] * rows.values[:, None], rows.offsets[1:-1]
        ):
            yield row[:, 0].sum() + sum(a[1:] @ b[1:] for a, b in combinations(row, 2))

    def loss(parameters):
        return np.logaddexp(
            0, (1 - 2 * labels) * list(pairwise_log_odds(parameters))
        ).mean()

    model = FactorisationMachine(parameters)
    steps = 1e-6 * np.eye(24).reshape(24, 4, 6)
    assert model.log_odds(rows) == pytest.approx(list(pairwise_log_odds(parameters)))
    numerical_grad = [
        (loss(parameters + step) - loss(parameters - step)) / 2e-6 for step in steps
    ]
    assert model.gradient(rows, labels).ravel() == pytest.approx(
        numerical_grad, abs=1e-6
    )


def test_sharded_training_learns_xor_interaction(spark):
    rows = [
        (n, (n + n // 2) % 2, [n % 2, 2 + n // 2 % 2], [1.0, 1.0]) for n in range(300)
    ]
    schema = "id long, label int, slots array<int>, values array<float>"
    model = train(
        spark.createDataFrame(rows, schema), 4, TrainingConfig(shard_rows=100)
    )
    cases = SparseRows(
        np.array([0, 2, 1, 2, 0, 3, 1, 3]), np.ones(8), np.arange(0, 9, 2)
    )
    assert (model.log_odds(cases) * [-1, 1, 1, -1] > 1).all()


def test_quality_has_high_per_class_recall_on_holdout(spark, data_dir, corpus):
    matrix = holdout_confusion_matrix(
        queries.quality_scores(spark, data_dir), corpus, "quality"
    )
    assert (matrix.diagonal() >= 0.9 * matrix.sum(axis=1)).all()


@pytest.mark.parametrize(
    "labels", [[], [(0, 0), (1, None), (4, 1), (4, 0), (None, 1), (99, 1)]]
)
def test_quality_scores_edge_case_rows_with_few_or_no_labels(spark, labels):
    metadata = {
        "size": F.lit(float("nan")),
        "kind": F.lit("x"),
        "blank": F.lit(None).cast("long"),
    }
    docs = make_documents_df(spark, EDGE_CASE_ROWS).withColumns(
        {**metadata, "label": F.lit("clash")}
    )
    config = QualityConfig(metadata=tuple(metadata), training=TrainingConfig(steps=5))
    model = fit_quality(docs, make_df(spark, LABELS_SCHEMA, labels), config)
    assert_edge_case_rows_are_scored(score_quality(docs, model))
    assert score_quality(docs.limit(0), model).isEmpty()
