"""Tests for token ids against full-text encoding by the reference libraries, and token file I/O."""

from __future__ import annotations

import random
import struct
import tracemalloc
import zlib
from itertools import accumulate, chain
from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from firmweave.llm import arrays, piece_model, pieces, queries, word_cache
from firmweave.llm.piece_model import PieceModel
from firmweave.llm.pieces import decode_pieces, encode_pieces
from firmweave.llm.token_files import (
    TokenLayout,
    TokenSequences,
    read_token_documents,
    write_token_files,
)
from firmweave.llm.tokenizer_file import TokenizerFile, tokenizer_path
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, random_words
from tests.support import assert_same_rows, to_sorted_tuples

FRAGMENTS = [*" \n\t.,'é  ▁日0\0", "  ", "the", "s", "ll", "<|endoftext|>", "<s>"]


def random_texts(count):
    rng = random.Random(0)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randrange(14))) for _ in range(count)]


TEXTS = [
    *EDGE_CASE_TEXTS,
    *random_texts(1500),
    *(" " * n for n in range(70)),
    " ".join(random_words(0, 30_000)),
]


@pytest.fixture(scope="module")
def byte_path():
    return tokenizer_path(queries.BYTE_TOKENIZER)


@pytest.fixture(scope="module")
def piece_path():
    return tokenizer_path(queries.PIECE_MODEL)


@pytest.fixture(scope="module", params=[queries.BYTE_TOKENIZER, "word_bpe_49k.json"])
def encoders(request):
    path = tokenizer_path(request.param)
    return TokenizerFile.load(path).encoder(), Tokenizer.from_file(path)


def encode_full_text(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def assert_cache_matches_tokenizer(cache, tokenizer, texts):
    ids, offsets = cache.ids(pa.array(texts, pa.string()))
    actual = [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
    assert actual == [encode_full_text(tokenizer, text) for text in texts]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2)).map("".join))
)
def test_word_cache_matches_full_text_encoding(encoders, texts):
    assert_cache_matches_tokenizer(*encoders, texts)


def test_word_cache_is_correct_after_eviction(encoders, monkeypatch):
    monkeypatch.setattr(word_cache, "_MAX_WORDS", 50)
    for start in range(0, len(TEXTS), 200):
        assert_cache_matches_tokenizer(*encoders, TEXTS[start : start + 200])


def test_releases_unused_memory_before_and_after_each_batch(monkeypatch):
    pool = Mock()
    monkeypatch.setattr(pa, "default_memory_pool", lambda: pool)
    batches = arrays.split_text_batches([pa.record_batch({"text": ["a", "b"]})], 1)
    assert [pool.release_unused.call_count for _ in batches] == [1, 2]
    assert pool.release_unused.call_count == 3


def test_encode_pieces_bounds_peak_memory_on_large_batch(monkeypatch, piece_path):
    monkeypatch.setattr(
        pieces, "texts_of", lambda _: Mock(mapInArrow=lambda func, _: func)
    )
    encode_batches = encode_pieces(None, piece_path)
    text = " ".join(random_words(0, 300))
    num_docs = (8 << 20) // len(text)
    batch = pa.record_batch({"doc_id": np.arange(num_docs), "text": [text] * num_docs})
    tracemalloc.start()
    try:
        num_round_trips = sum(
            encoded["round_trip"].true_count for encoded in encode_batches([batch])
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert num_round_trips == num_docs
    assert peak_bytes < 32 << 20


def expected_summaries(ids_by_document):
    offsets = accumulate((len(ids) for _, ids in ids_by_document), initial=0)
    return [
        (id_, offset, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)), ids)
        for (id_, ids), offset in zip(ids_by_document, offsets)
    ]


@pytest.mark.parametrize("end_id", [2, 70_000])
def test_token_files_contain_all_documents_in_id_order(
    spark, tmp_path, byte_path, end_id
):
    rows = [(None, "no id"), (-9, "twice"), (-9, "twice"), *enumerate(TEXTS[::-1])]
    output_dir = str(tmp_path / "with space")
    tokenizer = Tokenizer.from_file(byte_path)
    layout = TokenLayout(end_id, sequence_length=16, batch_rows=5)
    write_token_files(
        make_documents_df(spark, rows[::-1]), output_dir, byte_path, layout
    )
    expected = [
        (id_, [*encode_full_text(tokenizer, text), end_id]) for id_, text in rows
    ]
    # Simulate an orphaned file left by a failed task attempt.
    Path(output_dir, "part-000000-0000-lost.arrows").write_text("made-up debris")
    assert_same_rows(
        read_token_documents(spark, output_dir), expected_summaries(expected)
    )

    sequences = TokenSequences(output_dir)
    token_stream = chain.from_iterable(ids[np.array(mask)] for ids, mask in sequences)
    assert list(token_stream) == [id_ for _, ids in expected for id_ in ids]
    allocated_before = pa.total_allocated_bytes()
    ids, mask = sequences[len(sequences) // 2]
    assert len(ids) == len(mask) == 16 and not ids.flags.owndata
    assert pa.total_allocated_bytes() <= allocated_before
    with pytest.raises(FileExistsError):
        write_token_files(make_documents_df(spark, rows), output_dir, byte_path, layout)


def test_empty_input_writes_empty_dataset(spark, tmp_path, byte_path):
    write_token_files(
        make_documents_df(spark, []), str(tmp_path), byte_path, TokenLayout(2)
    )
    assert read_token_documents(spark, str(tmp_path)).isEmpty()
    assert len(TokenSequences(str(tmp_path))) == 0


def test_token_file_index_matches_reference_tokenizer(
    spark, data_dir, corpus, byte_path
):
    tokenizer = Tokenizer.from_file(byte_path)
    expected = [
        (id_, [*encode_full_text(tokenizer, text), 2])
        for id_, text in corpus.texts().items()
    ]
    result_df = queries.token_file_index(spark, data_dir)
    assert_same_rows(result_df, [row[:4] for row in expected_summaries(expected)])


def test_encode_and_decode_match_sentencepiece(spark, piece_path):
    reference = SentencePieceProcessor(model_file=piece_path)
    rows = [(None, "no id"), (3, "twice"), *enumerate(TEXTS)]
    expected = [(id_, reference.encode(text or ""), text or "") for id_, text in rows]
    encoded_df = encode_pieces(make_documents_df(spark, rows), piece_path)
    assert_same_rows(
        encoded_df,
        [
            (id_, ids, len(ids), True, reference.decode(ids) == t)
            for id_, ids, t in expected
        ],
    )
    expected_decoded = [(id_, reference.decode(ids)) for id_, ids, _ in expected]
    assert_same_rows(decode_pieces(encoded_df, piece_path), expected_decoded)
    assert decode_pieces(
        encode_pieces(make_documents_df(spark, []), piece_path), piece_path
    ).isEmpty()


def test_decode_handles_null_control_and_invalid_ids(spark, piece_path):
    rows = [(1, None), (2, [1, 272, 2]), (3, [272, None, -1, 10**6])]
    rows += [(4, [272, 3 + 0xE6, 3 + 0x97])]
    decoded_df = decode_pieces(
        spark.createDataFrame(rows, "doc_id long, ids array<long>"), piece_path
    )
    assert to_sorted_tuples(decoded_df) == [
        (1, ""),
        (2, "the"),
        (3, "the" + " ⁇ " * 3),
        (4, "the��"),
    ]


def build_unigram_model(byte_fallback, remove_extra_spaces):
    """Serialize a minimal SentencePiece unigram model with synthetic scores."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    rng = random.Random(0)
    vocab = [("<unk>", piece_model.UNKNOWN), ("<s>", piece_model.CONTROL)]
    vocab += [
        (f"<0x{byte:02X}>", piece_model.BYTE) for byte in range(256 * byte_fallback)
    ]
    normal_pieces = [*"▁thesl.<>0x41", "▁the", "th", "he", "es", "ll", "▁s", "▁t"]
    vocab += [(piece, piece_model.NORMAL) for piece in normal_pieces]
    entries = (
        encode_field(1, piece.encode())
        + struct.pack("<BfBB", 0x15, rng.uniform(-9, -2), 0x18, piece_type)
        for piece, piece_type in vocab
    )
    trainer = bytes([0x98, 2, byte_fallback])
    normalizer = bytes([0x20, remove_extra_spaces])
    return (
        b"".join(encode_field(1, entry) for entry in entries)
        + encode_field(2, trainer)
        + encode_field(3, normalizer)
    )


@pytest.mark.parametrize("byte_fallback", [0, 1])
@pytest.mark.parametrize("remove_extra_spaces", [0, 1])
def test_rebuilt_unigram_tokenizer_matches_sentencepiece(
    byte_fallback, remove_extra_spaces
):
    proto = build_unigram_model(byte_fallback, remove_extra_spaces)
    tokenizer = PieceModel.parse(proto).tokenizer()
    reference = SentencePieceProcessor(model_proto=proto)
    for text in TEXTS[1:-1]:
        assert encode_full_text(tokenizer, text) == reference.encode(text), repr(text)


def test_rebuilt_tokenizer_round_trips_and_truncated_model_raises(piece_path):
    proto = Path(piece_path).read_bytes()
    tokenizer = PieceModel.parse(proto).tokenizer()
    text = " two  words\n🙂\U0010fffd"
    assert tokenizer.decode(encode_full_text(tokenizer, text)) == text
    with pytest.raises(ValueError, match="cut off"):
        PieceModel.parse(proto[:-3])
