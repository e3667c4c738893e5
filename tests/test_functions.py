"""Test column expressions on edge-case values."""

from __future__ import annotations

from datetime import date

import pytest

from firmweave.config import Limit, MatchConfig
from firmweave.functions.dates import utc_day, utc_month
from firmweave.functions.similarity import bigram_distance, edit_similarity
from firmweave.functions.text import fold_accents, normalized_key, standardized
from firmweave.operators.names import NameCleaner, english_stop_words
from firmweave.operators.scoring import with_scores
from firmweave.schemas import COPIED_FIELDS
from tests.support import make_df, utc


def evaluate_expression(spark, expression, values):
    df = make_df(spark, "value string", [(value,) for value in values])
    return dict(df.select("value", expression("value")).collect())


def test_normalized_key_only_removes_ascii_whitespace_and_lowercases(spark):
    expected = {
        None: None,
        "": None,
        "  ": None,
        " null ": None,
        "NULL": "null",
        "\t": "",
        " 00 12\x0bAb\n": "0012ab",
        "1\u00a02-É": "1\u00a02-é",
    }
    assert evaluate_expression(spark, normalized_key, expected) == expected


def test_standardizing_trims_plain_spaces_only(spark):
    expected = {" Été  A ": "été  a", "\tA\u00a0": "\ta\u00a0", "": "", None: None}
    assert evaluate_expression(spark, standardized, expected) == expected


def test_fold_accents_with_default_and_legacy_mappings(spark):
    name = "àěìòùúÿçđñšž ø é"
    assert evaluate_expression(spark, fold_accents, [name])[name] == "aeiouuycdnsz ø é"
    legacy_result = evaluate_expression(
        spark, lambda value: fold_accents(value, legacy=True), [name]
    )
    assert legacy_result[name] == "aeeioouycdns ø é"


@pytest.mark.parametrize("inline_words", [1000, 1])
def test_name_cleaning_with_inlined_and_joined_stop_words(spark, inline_words):
    session = spark.newSession()
    session.conf.set(Limit.INLINE_WORDS.setting, inline_words)
    expected = {
        "The Café of\tParis": "cafeparis",
        "the, them": "thethem",
        "the\u00a0cafe": "thecafe",
        "it's a.b axb": "axb",
        "zz yy zz": "zzyyzz",
        "the of": None,
        "x": None,
        "شركة": None,
        None: None,
    }
    stop_words_df = make_df(
        session, "word string", [("the",), ("of",), ("it's",), ("a.b",), ("zz yy",)]
    )
    names_df = make_df(session, "raison_sociale string", [(name,) for name in expected])
    assert dict(NameCleaner(stop_words_df).add_cleaned(names_df).collect()) == expected


def test_default_stop_words_are_english(spark):
    assert {"the", "doesn't"} <= {
        row.word for row in english_stop_words(spark).collect()
    }


def test_similarities_count_code_points_and_handle_null_or_empty_strings(spark):
    pairs = [("abcd", "abce"), ("été", "ete"), ("", "ab"), ("", ""), (None, "ab")]
    pairs_df = make_df(spark, "a string, b string", pairs)
    metrics_df = pairs_df.select(edit_similarity("a", "b"), bigram_distance("a", "b"))
    similarities, distances = zip(*metrics_df.collect())
    assert similarities == pytest.approx([0.75, 1 / 3, 0, 0, 0])
    assert distances == (0.5, 1.0, 1.0, None, None)


def test_field_similarity_at_threshold_scores_zero(spark):
    schema = "jaccard_dist double, " + ", ".join(
        f"{column} string" for column in COPIED_FIELDS
    )
    row = (0.2, "a" * 20, "a" * 13 + "b" * 7, None, "x", "a" * 20, "a" * 14 + "b" * 6)
    scored = with_scores(make_df(spark, schema, [row]), MatchConfig()).first()
    assert (scored.score_rc, scored.score_sigle) == (0, 0)
    assert scored.score == pytest.approx(0.45 * 0.8 + 0.3 * 0.7)


def test_day_and_month_truncation_uses_utc(spark):
    timestamps_df = make_df(
        spark,
        "time timestamp",
        zip([utc(2024, 2, 1), utc(1969, 12, 31, 23, 59, 59, 5)]),
    )
    assert timestamps_df.select(utc_day("time"), utc_month("time")).collect() == [
        (date(2024, 2, 1), date(2024, 2, 1)),
        (date(1969, 12, 31), date(1969, 12, 1)),
    ]


@pytest.mark.parametrize(
    "wrong",
    [{"max_distance": 0}, {"max_candidates": 0}, {"band_width": 0}, {"ice_weight": -1}],
)
def test_match_config_rejects_invalid_values(wrong):
    with pytest.raises(ValueError):
        MatchConfig(**wrong)
