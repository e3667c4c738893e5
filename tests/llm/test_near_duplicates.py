"""Tests for near-duplicate clustering against brute-force Jaccard similarity of shingle sets."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from firmweave.config import Limit
from firmweave.llm import linking, queries, sql
from firmweave.llm.near_duplicates import (
    MinHashConfig,
    drop_near_duplicates,
    estimated_similarity,
    near_duplicates,
    compute_signatures,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    connected_components,
    random_words,
)
from tests.support import assert_same_rows, make_df, to_sorted_tuples


def shingles(text):
    words = re.findall(rb"\S+", (text or "").encode().lower())
    return {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, bool(words)))}


def brute_force(rows, threshold_pct):
    doc_shingles = [(id_, shingles(text)) for id_, text in rows]
    valid_docs = [
        (id_, ngrams) for id_, ngrams in doc_shingles if id_ is not None and ngrams
    ]
    edges = [
        (a, b)
        for (a, left), (b, right) in combinations(valid_docs, 2)
        if 100 * (overlap := len(left & right))
        >= threshold_pct * (len(left) + len(right) - overlap)
    ]
    component_ids = connected_components((id_ for id_, _ in rows), edges)
    return [
        (id_, len(ngrams), component_ids[id_], component_ids[id_] == id_)
        for id_, ngrams in doc_shingles
    ]


def apply_random_edits(words, rng, num_edits):
    words = list(words)
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def make_near_duplicate_rows():
    """Build a loose cluster, exact duplicates, a transitive chain, borderline pairs and edge cases."""
    rng = random.Random(1)
    base = random_words(1, 150)
    long_words = random_words(2, 60_000)
    borderline = random_words(3, 104)
    texts = [apply_random_edits(base, rng, rng.randrange(4)) for _ in range(150)]
    texts += [" ".join(random_words(4, 30))] * 80 + [
        "\n".join(random_words(4, 30)).upper()
    ]
    texts += [" ".join(long_words[start : start + 100]) for start in range(0, 200, 5)]
    texts += [
        " ".join(long_words),
        apply_random_edits(long_words, rng, 300),
        " ".join(borderline),
        " ".join(borderline[:89]),
    ]
    texts += [" ".join(borderline[16:]), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "É", "é"]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    return [*rows, *rows[::40], (None, texts[0]), (None, None), (2**62, texts[0])]


@pytest.mark.parametrize(
    "slices", [{}, {"sketches_per_slice": 16, "texts_per_slice": 20}]
)
def test_clusters_match_brute_force_regardless_of_slice_size(spark, slices):
    rows = make_near_duplicate_rows()
    result_df = near_duplicates(
        make_documents_df(spark, rows), MinHashConfig(threshold=0.85, **slices)
    )
    assert_same_rows(result_df, brute_force(rows, 85))


def test_query_matches_reference_sql(spark, data_dir, corpus):
    expected = corpus.select(sql.get_query_sql("near_duplicate_documents"))
    result_df = queries.near_duplicate_documents(spark, data_dir)
    assert result_df.columns == expected.column_names
    assert_same_rows(result_df, expected)


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (2, "A B"),
        (3, None),
        (4, None),
        (None, "a b"),
        (5, "c"),
    ]
    deduplicated_df = drop_near_duplicates(make_documents_df(spark, rows))
    assert_same_rows(deduplicated_df, make_documents_df(spark, [rows[0], *rows[3:]]))


def test_odd_sketches_accurately_estimate_high_jaccard_similarity():
    config = MinHashConfig()
    rng = random.Random(2)
    errors = []
    for seed in range(60):
        words = random_words(seed, 400)
        texts = [" ".join(words), apply_random_edits(words, rng, 1 + seed % 6)]
        left, right = map(shingles, texts)
        sketches = compute_signatures(pa.array(texts), config)["sketch"].to_pylist()
        hamming_distance = (
            int.from_bytes(sketches[0]) ^ int.from_bytes(sketches[1])
        ).bit_count()
        errors.append(
            estimated_similarity(hamming_distance, config)
            - len(left & right) / len(left | right)
        )
    assert abs(np.mean(errors)) < 0.01 and np.std(errors) < 0.025


def test_components_are_correct_when_edges_exceed_task_row_limit(spark):
    session = spark.newSession()
    session.conf.set(Limit.ROWS_PER_TASK.setting, 40)
    edges = [(n, n + 1) for n in range(8)] + [(200, n) for n in range(100, 140)]
    result_df = linking.assign_component_ids(
        make_df(session, "a bigint, b bigint", edges)
    )
    assert dict(to_sorted_tuples(result_df)) == connected_components(
        sum(edges, ()), edges
    )
