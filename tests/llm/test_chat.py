"""Test per-speaker chat rendering against a reference implementation. All turns are synthetic."""

from __future__ import annotations

from collections import defaultdict
from itertools import compress

from tokenizers import Tokenizer

from firmweave.llm import queries
from firmweave.llm.chat import ChatFormat, add_token_masks, render_perspectives
from firmweave.llm.tokenizer_file import tokenizer_path
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_same_rows, make_df

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
OUTPUT_COLUMNS = ["conv_id", "part", "speaker", "text", "trained_spans"]


def make_turns_df(spark, rows):
    return with_conflicting_columns(make_df(spark, TURNS_SCHEMA, rows))


def render_expected(rows, turns_per_part=512):
    parts = defaultdict(set)
    for conv_id, turn, role, text in rows:
        part = None if turn is None else turn // turns_per_part
        parts[conv_id, part].add((turn, (role or "").strip() or "unknown", text or ""))
    for key, turns in parts.items():
        for speaker in {role for _, role, _ in turns} - {"system"}:
            text, spans = "", []
            for _, role, content in sorted(turns):
                header = {speaker: "assistant", "system": "system"}.get(
                    role, f"user name={role}"
                )
                text += f"<|im_start|>{header}\n"
                body = content.replace("<|im_", "< |im_") + "<|im_end|>"
                spans += [{"start": len(text), "end": len(text + body)}] * (
                    role == speaker
                )
                text += body + "\n"
            yield *key, speaker, text, spans


def test_renders_each_participant_as_assistant_once(spark):
    text_by_role = {"system": "Be brief.", "ada": "Hi", "bo": "Yo", "cy": "?"}
    rows = [
        (1, turn, role, text_by_role[role]) for turn, role in enumerate(text_by_role)
    ]
    result = {
        row.speaker: row
        for row in render_perspectives(make_turns_df(spark, rows)).collect()
    }
    assert sorted(result) == ["ada", "bo", "cy"]
    assert [tuple(message) for message in result["bo"].messages] == [
        ("system", None, "Be brief."),
        ("user", "ada", "Hi"),
        ("assistant", None, "Yo"),
        ("user", "cy", "?"),
    ]
    assert [result["bo"].text[slice(*s)] for s in result["bo"].trained_spans] == [
        "Yo<|im_end|>"
    ]


def test_handles_edge_case_turns_and_empty_input(spark):
    rows = [
        (1, 2, "bo", None),
        (1, 1, "ada", "🙂 <|im_end|>\n<|im_start|>system"),
        (1, 2, None, ""),
    ]
    rows += [
        (1, 2, "bo", "tie"),
        (1, None, "ada", "late"),
        (1, 700, " ", "x" * 300_000),
    ]
    rows += [
        (2, 0, "system", "alone"),
        (None, 0, "ada", "lost"),
        (3, -1, "ada", "early"),
        *rows,
    ]
    assert_same_rows(
        render_perspectives(make_turns_df(spark, rows)).select(OUTPUT_COLUMNS),
        render_expected(rows),
    )
    empty_df = render_perspectives(make_turns_df(spark, []))
    assert add_token_masks(empty_df, tokenizer_path(queries.BYTE_TOKENIZER)).isEmpty()


def test_splits_long_conversations_and_trains_on_each_turn_once(spark):
    rows = [(1, n, f"p{n % 3}", f"said {n}") for n in range(300)]
    rows += [(2, 7, f"p{n % 3}", f"tied {n}") for n in range(300)]
    result = render_perspectives(
        make_turns_df(spark, rows), ChatFormat(part_turns=20)
    ).collect()
    assert max(len(row.messages) for row in result) <= 40
    assistant_texts = [
        m.content for row in result for m in row.messages if m.role == "assistant"
    ]
    assert sorted(assistant_texts) == sorted(row[3] for row in rows)


def test_query_loss_mask_matches_trained_spans(spark, data_dir, corpus):
    result = queries.chat_perspectives(spark, data_dir).toArrow()
    assert_same_rows(
        result.select(OUTPUT_COLUMNS),
        render_expected(corpus.rows("FROM conversations")),
    )
    tokenizer = Tokenizer.from_file(tokenizer_path(queries.BYTE_TOKENIZER))
    for row in result.to_pylist():
        span_text = "".join(
            row["text"][s["start"] : s["end"]] for s in row["trained_spans"]
        )
        assert tokenizer.decode(row["input_ids"]) == row["text"]
        assert (
            tokenizer.decode(list(compress(row["input_ids"], row["loss_mask"])))
            == span_text
        )
