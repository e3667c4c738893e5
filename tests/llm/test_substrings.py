"""Tests for substring deduplication against a sequential sliding-window scan."""

from __future__ import annotations

import random
import re

import pytest

from firmweave.llm import queries, sql
from firmweave.llm.substrings import (
    SubstringConfig,
    cut_repeated_passages,
    find_repeated_passages,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, random_words
from tests.support import assert_same_rows


def brute_force(rows, window_size):
    seen = set()
    for id_, text in sorted(
        rows, key=lambda row: (row[0] or 0, (row[1] or "").encode())
    ):
        leading_space, *parts = re.split(r"(\S+)", text or "", flags=re.ASCII)
        words, removed_indices = parts[::2], set()
        for start in range(len(words) - window_size + 1 if id_ is not None else 0):
            if (passage := tuple(words[start : start + window_size])) in seen:
                removed_indices.update(range(start, start + window_size))
            seen.add(passage)
        cleaned_text = leading_space + "".join(
            part for n, part in enumerate(parts) if n // 2 not in removed_indices
        )
        boundaries = sorted(removed_indices ^ {n + 1 for n in removed_indices})
        spans = [
            {"start": start, "end": end}
            for start, end in zip(boundaries[::2], boundaries[1::2])
        ]
        yield id_, text and cleaned_text, len(words), len(removed_indices), spans


def make_repetitive_rows():
    rng = random.Random(1)
    shared_words = random_words(0, 120)

    def make_text(seed):
        start = rng.randrange(60)
        length = rng.choice([4, 9, 19, 20, 21, 60])
        words = (
            random_words(seed, rng.randrange(30))
            + shared_words[start : start + length]
            + random_words(seed, 3, 9)
        )
        return "".join(rng.choice([" ", " ", "\n", " \t"]) + word for word in words)

    texts = [make_text(seed) for seed in range(1, 150)] + EDGE_CASE_TEXTS
    texts += [
        "la " * 70,
        " ".join(random_words(7, 80_000, 3)),
        " ".join(random_words(8, 25) * 3),
    ]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    return [
        *rows,
        *rows[:20],
        (rows[0][0], texts[1]),
        (None, " ".join(shared_words * 2)),
    ]


@pytest.mark.parametrize("window", [2, 20, 51])
def test_removal_matches_brute_force_across_blocks_and_buckets(spark, window):
    rows = make_repetitive_rows()
    config = SubstringConfig(window, block_bytes=9_000, bucket_bytes=20_000)
    result_df = find_repeated_passages(make_documents_df(spark, rows), config)
    assert_same_rows(result_df, brute_force(rows, window))


def test_lengths_double_up_to_window_size():
    assert SubstringConfig(20).lengths == [5, 10, 20]
    assert SubstringConfig(50).lengths == [7, 13, 25, 50]


def test_query_matches_reference_sql_and_reuses_text_shuffle(
    spark, data_dir, corpus, capsys
):
    expected = corpus.select(sql.get_query_sql("repeated_passages"))
    result_df = queries.repeated_passages(spark, data_dir)
    assert result_df.columns == expected.column_names
    assert_same_rows(result_df, expected)
    result_df.explain()
    assert capsys.readouterr().out.count("ReusedExchange") == 3


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, "")], [(1, " ".join(random_words(1, 50)))]]
)
def test_input_without_repeated_passages_is_unchanged(spark, rows):
    docs_df = make_documents_df(spark, rows)
    result_df = cut_repeated_passages(docs_df)
    assert result_df.columns == docs_df.columns
    assert_same_rows(result_df, docs_df)
