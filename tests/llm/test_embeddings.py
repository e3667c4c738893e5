"""Tests for vector similarity search against brute-force pairwise cosine similarity."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from firmweave.llm import queries
from firmweave.llm.embeddings import PivotConfig, link_recall, find_similar_vectors
from firmweave.llm.tables import CORPUS_TABLES
from firmweave.sources.tables import table_path
from tests.llm.corpus import connected_components, with_conflicting_columns
from tests.support import assert_same_rows, to_sorted_tuples

SCHEMA = "vec_id bigint, embedding array<double>, label int"


def make_vectors_df(spark, rows):
    return with_conflicting_columns(spark.createDataFrame(rows, SCHEMA))


def brute_force(vectors, labels):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    np.fill_diagonal(adjacency, False)
    component_ids = connected_components(
        range(len(unit_vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (n, int(row.sum()), component_ids[n], component_ids[n] == n)
        for n, row in enumerate(adjacency)
    ]


def test_dense_cluster_with_duplicates_matches_brute_force_across_tiles(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(600, 64))
    vectors[:200] = vectors[0] + 0.03 * rng.normal(size=(200, 64))
    vectors[200:240], vectors[300:310] = vectors[5], 3 * vectors[310]
    labels = (np.arange(600) % 7 == 0).astype(int)
    rows = list(zip(range(600), vectors.tolist(), labels.tolist()))
    result_df = find_similar_vectors(
        make_vectors_df(spark, rows), PivotConfig(slice_rows=50)
    )
    assert_same_rows(result_df, brute_force(vectors, labels))


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(2)
    vectors = np.repeat(rng.normal(size=(500, 64)), 4, axis=0) + 0.14 * rng.normal(
        size=(2000, 64)
    )
    vectors_df = make_vectors_df(
        spark, [(n, vector, 0) for n, vector in enumerate(vectors.tolist())]
    )
    result_df = find_similar_vectors(vectors_df)
    link_counts = np.array([row[1] for row in sorted(to_sorted_tuples(result_df))])
    expected_counts = np.array([row[1] for row in brute_force(vectors, np.zeros(2000))])
    assert (
        1000 < expected_counts.sum() < 5000 and (link_counts <= expected_counts).all()
    )
    assert link_counts.sum() >= 0.95 * expected_counts.sum()
    recall = link_recall(vectors_df, result_df, F.col("vec_id") % 3 == 0)
    assert recall == pytest.approx(link_counts[::3].sum() / expected_counts[::3].sum())


def test_query_finds_noisy_duplicates_of_stored_vectors(spark, corpus, tmp_path):
    rows = corpus.rows(
        "SELECT vec_id, embedding, label FROM embeddings ORDER BY vec_id"
    )
    rng = np.random.default_rng(3)
    rows += [
        (n + 10**9, rng.normal(v, 0.15 * np.std(v)).tolist(), label)
        for n, v, label in rows
    ]
    vectors_df = spark.createDataFrame(rows, CORPUS_TABLES["embeddings"])
    vectors_df.write.parquet(table_path(str(tmp_path), "embeddings"))

    ids, vectors, labels = map(np.array, zip(*rows))
    _, expected_counts, expected_components, _ = np.array(
        brute_force(vectors, labels)
    ).T
    actual = sorted(
        to_sorted_tuples(queries.near_duplicate_vectors(spark, str(tmp_path)))
    )
    actual_ids, link_counts, component_ids, is_kept = np.array(actual).T
    assert np.array_equal(actual_ids, ids) and np.array_equal(
        is_kept, component_ids == ids
    )
    assert (
        link_counts <= expected_counts
    ).all() and link_counts.sum() >= 0.95 * expected_counts.sum() > 0
    assert np.array_equal(
        expected_components[np.searchsorted(ids, component_ids)], expected_components
    )


def test_invalid_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ]
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [(20, [1.0, 2.0], None), (21, [1.0, 2.0], None), (22, [1.0, 2.0, 0.0], 1)]
    linked_rows = [(30, [1.0, 2.0], 1), (30, [1.0, 2.0], 1), (31, [1e200, 2e200], 1)]
    result_df = find_similar_vectors(
        make_vectors_df(spark, [*rows, *linked_rows, (None, [1.0, 2.0], 1)])
    )
    expected = [(id_, 0, id_, True) for id_, *_ in rows] + [(None, 0, None, True)]
    assert_same_rows(
        result_df, expected + [(30, 1, 30, True)] * 2 + [(31, 1, 30, False)]
    )


def test_empty_input_returns_empty_result(spark):
    result_df = find_similar_vectors(make_vectors_df(spark, []))
    assert (
        result_df.columns == ["vec_id", "n_links", "component_id", "kept"]
        and result_df.isEmpty()
    )
