"""SentencePiece encoding and decoding with the tokenizers library, verified against sentencepiece."""

from __future__ import annotations

import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from firmweave.llm import arrays
from firmweave.llm.frames import texts_of
from firmweave.llm.piece_model import SPACE_MARKER, UNKNOWN, PieceModel
from firmweave.llm.word_cache import (
    ANY_BYTE,
    SplitRules,
    WordCache,
    encode_plain,
    set_tokenizer_threads,
)

# An encode/decode round trip needs about 20x the batch's text size in memory.
_BATCH_BYTES = 2 << 20
_ENCODED_SCHEMA = (
    "doc_id long, ids array<int>, n_tokens long, parity boolean, round_trip boolean"
)
_ESCAPED_BYTE = re.compile("[\udc80-\udcff]")


def encode_pieces(docs: DataFrame, model_path: str, threads: int = 2) -> DataFrame:
    """Tokenize each (``doc_id``, ``text``) row into ``ids``, ``n_tokens`` and two validation flags.

    ``parity`` is true if the sentencepiece library produces the same ids for every word, or for
    the whole text when the model's pieces can span words. ``round_trip`` is true if the ids decode
    back to the input, which is not guaranteed for models that normalise text. Each task encodes
    with ``threads`` threads; set ``spark.task.cpus`` to reserve cores for them.

    Null text is treated as empty and produces no tokens. ``doc_id`` is passed through, so rows
    with null or duplicate ids are encoded normally. Text is never truncated, and empty input
    returns an empty DataFrame.
    """
    proto = Path(model_path).read_bytes()
    model = PieceModel.parse(proto)
    tokenizer_json = model.tokenizer().to_str()
    by_word = model.encodes_words_apart()
    decoder = _Decoder(model)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        set_tokenizer_threads(threads)
        cache = None
        for batch in arrays.split_text_batches(batches, _BATCH_BYTES):
            cache = cache or _make_parity_encoder(tokenizer_json, proto, by_word)
            texts = batch["text"].cast(pa.binary())
            words, offsets = cache.look_up(_add_prefix_space(texts))
            ids, word_offsets = arrays.to_ragged(words["ids"])
            mismatches = arrays.row_sums(
                words["differs"].to_numpy(zero_copy_only=False), offsets
            )
            offsets = word_offsets[offsets]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "ids": arrays.to_list_array(ids, offsets),
                    "n_tokens": np.diff(offsets),
                    "parity": mismatches == 0,
                    "round_trip": pc.equal(decoder.to_bytes(ids, offsets), texts),
                }
            )

    return texts_of(docs).mapInArrow(encode_batches, _ENCODED_SCHEMA)


def decode_pieces(encoded_df: DataFrame, model_path: str) -> DataFrame:
    """Decode each (``doc_id``, ``ids``) row into ``text``.

    Null lists and control pieces decode to the empty string. Null or out-of-vocabulary ids decode
    as the unknown piece, and each invalid UTF-8 byte is replaced with U+FFFD.
    """
    model = PieceModel.parse(Path(model_path).read_bytes())
    decoder = _Decoder(model)
    vocab_size = len(model.pieces)
    unk_id = model.kinds.index(UNKNOWN)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, offsets = arrays.to_ragged(batch["ids"])
            ids = np.where((ids >= 0) & (ids < vocab_size), ids, unk_id).astype(
                np.int32
            )
            texts = [
                _ESCAPED_BYTE.sub("�", text.decode(errors="surrogateescape"))
                for text in decoder.to_bytes(ids, offsets).to_pylist()
            ]
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "text": pa.array(texts, pa.string())}
            )

    ids_df = encoded_df.selectExpr(
        "bigint(doc_id) AS doc_id", "try_cast(ids AS array<int>) AS ids"
    )
    return ids_df.mapInArrow(decode_batches, "doc_id long, text string")


class _Decoder:
    """Decodes a batch with a single vectorised lookup of the pieces' surface forms."""

    def __init__(self, model: PieceModel) -> None:
        self._surfaces = pa.array(model.surfaces(), pa.binary())
        self._drops_first_space = model.dummy_prefix or model.remove_extra_spaces

    def to_bytes(self, ids: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
        data, piece_offsets = arrays.text_bytes(self._surfaces.take(ids))
        texts = arrays.to_binary_array(data, piece_offsets[offsets])
        if not self._drops_first_space:
            return texts
        stripped = pc.binary_replace_slice(texts, 0, 1, "")
        return pc.if_else(pc.starts_with(texts, " "), stripped, texts)


def _add_prefix_space(texts: pa.BinaryArray) -> pa.BinaryArray:
    """Prepend a space to non-empty texts so the first word is handled like the others."""
    return pc.if_else(
        pc.equal(texts, b""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
    )


def _make_parity_encoder(tokenizer_json: str, proto: bytes, by_word: bool) -> WordCache:
    """Build an encoder for space-prefixed text that checks uncached words against sentencepiece."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    reference = SentencePieceProcessor(model_proto=proto)
    # Disable the tokenizer's internal cache: it only sees new words, so it never hits. It also
    # outlives the tokenizer, which would leak worker memory with every task.
    tokenizer.model._resize_cache(0)
    # Derive the ids of a trailing space, which prefixes no word and would encode as empty text.
    base_ids, ids_with_space = encode_plain(tokenizer, ["a", "a "])
    trailing_space_ids = ids_with_space[len(base_ids) :]

    def encode_words(prefixed_words: list[str]) -> pa.RecordBatch:
        words = [word[1:] for word in prefixed_words]
        actual = encode_plain(tokenizer, words)
        expected = reference.encode(words, num_threads=1)
        ids = [
            word_ids if word else trailing_space_ids
            for word, word_ids in zip(words, actual)
        ]
        differs = [
            word_ids != expected_ids for word_ids, expected_ids in zip(actual, expected)
        ]
        return pa.record_batch(
            {
                "ids": pa.array(ids, pa.list_(pa.int32())),
                "differs": pa.array(differs, pa.bool_()),
            }
        )

    return WordCache(
        encode_words,
        (
            SplitRules((ANY_BYTE, b" "), spaces=f" {SPACE_MARKER}")
            if by_word
            else SplitRules()
        ),
    )
