"""Tests for benchmark contamination detection. All benchmark questions are synthetic."""

from __future__ import annotations

import re

from firmweave.llm import queries
from firmweave.llm.decontamination import contamination_report, drop_contaminated
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_words,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_df, to_sorted_tuples

QUESTION_TEMPLATE = (
    "{0} walks {2} {4} to the market and then {1} walks {3} {4} back to the farm. "
    "How much further than {5} did {0} walk on that long morning?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format("Ada", "Bo", 12, 7, "miles", "Bo")
BENCHMARK_ITEMS = [
    *[(1, ORIGINAL_QUESTION)] * 2,
    (2, "name the longest river of Peru"),
    (3, "compute 17 * 23 + 5 - 11 / 2 + 9 - 4 + 8"),
    *[(4, "yes"), (5, None), (6, ""), (None, "an item that has lost its id")],
]


def make_benchmark_df(spark, items=BENCHMARK_ITEMS):
    return with_conflicting_columns(
        make_df(spark, "item_id bigint, text string", items)
    )


def test_detects_verbatim_items_and_only_consistent_substitutions(spark):
    filler = " ".join(random_words(1, 50_000))
    verbatim = [
        ORIGINAL_QUESTION,
        ORIGINAL_QUESTION.upper(),
        ORIGINAL_QUESTION.lower().replace(" ", " -\n"),
    ]
    verbatim += [
        f"{filler} {ORIGINAL_QUESTION} {ORIGINAL_QUESTION}",
        ORIGINAL_QUESTION.replace("farm.", "farm, happily."),
    ]
    substituted = [
        QUESTION_TEMPLATE.format("Émile", "Zoe", "1,200.5", "forty", "km", "Zoe"),
        QUESTION_TEMPLATE.format("Bo", "Ada", 3, 3, "miles", "Ada"),
    ]
    clean = [
        QUESTION_TEMPLATE.format("Cy", "Di", 3, 4, "km", "Ed"),
        QUESTION_TEMPLATE.format("Cy", "Cy", 3, 4, "km", "Cy"),
        "He walks 3 miles to the market and then rests.",
        "compute 1 * 2 + 3 - 4 / 5 + 6 - 7 + 9",
        *["yes", "an item that has lost its id", filler, *EDGE_CASE_TEXTS],
    ]
    cases = [(text, [1], False) for text in verbatim] + [
        (text, [1], True) for text in substituted
    ]
    cases += [(text, [], False) for text in clean]
    cases += [
        (f"{BENCHMARK_ITEMS[3][1]}, or name the longest river of Chad", [2, 3], True)
    ]
    rows = [(n, case[0]) for n, case in enumerate(cases)] + [
        (0, ORIGINAL_QUESTION),
        (None, ORIGINAL_QUESTION),
    ]
    expected = [(n, bool(case[1]), *case[1:]) for n, case in enumerate(cases)]
    report_df = contamination_report(
        make_documents_df(spark, rows), make_benchmark_df(spark)
    )
    assert_same_rows(
        report_df.drop("coverage"), [*expected, expected[0], (None, False, [], False)]
    )


def test_drop_contaminated_preserves_columns_and_handles_empty_inputs(spark):
    docs_df = make_documents_df(
        spark, [(1, ORIGINAL_QUESTION), (2, None), (None, ORIGINAL_QUESTION)]
    )
    assert_same_rows(
        drop_contaminated(docs_df, make_benchmark_df(spark)),
        docs_df.where("NOT doc_id <=> 1"),
    )
    assert_same_rows(drop_contaminated(docs_df, make_benchmark_df(spark, [])), docs_df)
    assert drop_contaminated(
        make_documents_df(spark, []), make_benchmark_df(spark)
    ).isEmpty()


def test_uses_shuffle_join_when_benchmark_exceeds_broadcast_limit(
    strained_spark, capsys
):
    docs_df = make_documents_df(strained_spark, [(1, ORIGINAL_QUESTION), (2, "clean")])
    report_df = contamination_report(docs_df, make_benchmark_df(strained_spark))
    assert to_sorted_tuples(report_df) == [
        (1, True, [1], 1.0, False),
        (2, False, [], 0.0, False),
    ]
    report_df.explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_query_detects_copied_items_without_python_udfs_or_cross_joins(
    spark, data_dir, corpus, capsys
):
    def extract_ngrams(text):
        words = re.findall(r"\w+", text.lower())
        return set(zip(*(words[n:] for n in range(8))))

    item_ngrams = {
        id_: extract_ngrams(text) for id_, text in corpus.rows("FROM benchmark")
    }
    report_df = queries.benchmark_contamination(spark, data_dir)
    texts = corpus.texts()
    rows = report_df.collect()
    assert len(rows) == len(texts) and any(row.contaminated for row in rows)
    for row in rows:
        doc_ngrams = extract_ngrams(texts[row.doc_id])
        full_matches = {
            id_ for id_, ngrams in item_ngrams.items() if ngrams <= doc_ngrams
        }
        assert (
            full_matches
            <= set(row.item_ids)
            <= {id_ for id_, ngrams in item_ngrams.items() if ngrams & doc_ngrams}
        )
    report_df.explain()
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", capsys.readouterr().out
    )
