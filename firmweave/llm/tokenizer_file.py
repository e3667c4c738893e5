"""Load a Hugging Face ``tokenizers`` file once on the driver and serialize it with each task."""

from __future__ import annotations

import json
import os
import string
from dataclasses import dataclass
from pathlib import Path

import pyarrow as pa
from tokenizers import Tokenizer

from firmweave.llm.word_cache import (
    ANY_BYTE,
    SplitRules,
    WordCache,
    encode_plain,
    set_tokenizer_threads,
)

TOKENIZER_FOLDER_VARIABLE = "TOKENIZER_DIR"

_LAST_WHITE_SPACE = 0x3000
_GAPS, _PUNCTUATION = b" \n", b".,!?;:"


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ[TOKENIZER_FOLDER_VARIABLE], name)


@dataclass(frozen=True)
class TokenizerFile:
    """A serialized tokenizer definition and the rules for safely splitting its input."""

    definition: str
    size: int
    cuts: SplitRules

    @classmethod
    def load(cls, path: str) -> TokenizerFile:
        """Load a ``tokenizer.json`` with truncation and padding disabled."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        definition = json.dumps({**config, "truncation": None, "padding": None})
        vocab_size = max(Tokenizer.from_str(definition).get_vocab().values()) + 1
        return cls(definition, vocab_size, _infer_split_rules(config))

    def encoder(self, threads: int = 1) -> WordCache:
        """Create a caching encoder for use by a single task."""
        set_tokenizer_threads(threads)
        tokenizer = Tokenizer.from_str(self.definition)

        def encode(words: list[str]) -> pa.RecordBatch:
            ids = pa.array(encode_plain(tokenizer, words), pa.list_(pa.int32()))
            return pa.record_batch({"ids": ids})

        return WordCache(encode, self.cuts)


def _infer_split_rules(config: dict) -> SplitRules:
    """Return safe split rules for a plain byte-level tokenizer. Others receive unsplit texts."""

    def prevents_splitting(token: dict) -> bool:
        has_delimiter = not set(token["content"].encode()).isdisjoint(
            _GAPS + _PUNCTUATION
        )
        return has_delimiter or token["rstrip"] or token["single_word"]

    pre_tokenizer = config["pre_tokenizer"] or {}
    is_plain_byte_level = (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not config["model"].get("dropout")
        and not any(map(prevents_splitting, config["added_tokens"]))
    )
    if not is_plain_byte_level:
        return SplitRules()
    spaces = "".join(filter(str.isspace, map(chr, range(_LAST_WHITE_SPACE + 1))))
    return SplitRules(
        (ANY_BYTE, _GAPS), (string.ascii_letters.encode(), _PUNCTUATION), spaces=spaces
    )
