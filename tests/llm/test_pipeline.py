"""End-to-end pipeline tests on a synthetic corpus seeded with one case per stage."""

from __future__ import annotations

import pyarrow.parquet as pq
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from firmweave.llm.queries import PIECE_MODEL
from firmweave.llm.tables import CORPUS_TABLES, read_corpus_table
from firmweave.llm.tokenizer_file import tokenizer_path
from firmweave.sources.scratch import materialize
from firmweave.sources.tables import table_path
from tests.llm.corpus import random_words, with_conflicting_columns
from tests.support import make_arrow_table, assert_same_rows


def store(output_dir, **tables):
    for name in ("documents", "labels", "benchmark"):
        table = make_arrow_table(CORPUS_TABLES[name], tables.get(name, []))
        pq.write_table(table, table_path(str(output_dir), name))
    return str(output_dir)


def text(seed, num_words=100):
    return " ".join(random_words(seed, num_words))


def test_each_stage_changes_only_expected_rows(spark, tmp_path):
    toxic_texts = {
        n: f"{text(n, 30)} grubl {text(n + 500, 20)} grubl" for n in range(20)
    }
    texts = {n: text(n) for n in range(20, 100)} | {100: None, 101: "", None: text(20)}
    texts |= {102: text(102, 50_000), 103: f"{text(103)}\n{text(21, 60)}"}
    texts |= {104: text(22) + " more", 105: f"{text(105)} {text(999, 15)}"}
    rows = [
        (id_, body, "en", None, body and len(body) or 0)
        for id_, body in (toxic_texts | texts).items()
    ]
    corpus_dir = store(
        tmp_path,
        documents=[*rows, rows[50]],
        labels=[(n, 1, int(n in toxic_texts)) for n in range(100)],
        benchmark=[(1, text(999, 15))],
    )

    docs_df = with_conflicting_columns(
        read_corpus_table(spark, corpus_dir, "documents")
    )
    columns, expected = docs_df.columns, [*texts.items(), rows[50][:2]]
    changes_by_stage = {
        "near_duplicates": ([rows[50][:2], (104, texts[104])], []),
        "repeated_passages": ([(103, texts[103])], [(103, text(103) + "\n")]),
        "decontamination": ([(105, texts[105])], []),
    }
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, corpus_dir), name)
        removed_rows, added_rows = changes_by_stage.get(name, ([], []))
        for row in removed_rows:
            expected.remove(row)
        expected += added_rows
        assert docs_df.columns == columns
        assert_same_rows(docs_df.select("doc_id", "text"), expected)
    assert docs_df.filter("NOT n_chars <=> length(text)").isEmpty()

    tokenizer = SentencePieceProcessor(model_file=tokenizer_path(PIECE_MODEL))
    encoded_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, corpus_dir).drop(
        "n_tokens"
    )
    assert_same_rows(
        encoded_df,
        [(id_, tokenizer.encode(body or ""), True, True) for id_, body in expected],
    )


def test_empty_tables_pass_through_all_stages(spark, tmp_path):
    assert corpus_pipeline.run(spark, store(tmp_path)).isEmpty()
