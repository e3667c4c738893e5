"""Column expressions that normalize keys and names."""

from __future__ import annotations

import re
import string
from collections.abc import Iterable, Mapping
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps each base letter to the accented letters that fold to it.
ACCENTS = {
    "a": "àáâãäåāăą",
    "c": "çćč",
    "d": "đ",
    "e": "èéêëēĕėęě",
    "i": "ìíîïĩīĭ",
    "n": "ñń",
    "o": "òóôõöōŏő",
    "s": "š",
    "u": "ùúûüũūŭů",
    "y": "ÿý",
    "z": "ž",
}

# Incorrect accent mappings used by earlier runs.
LEGACY_ACCENT_MAP = {
    "ì": "e",
    "ò": "i",
    "ù": "o",
    "ú": "o",
    "ÿ": "u",
    "ç": "y",
    "đ": "c",
    "ñ": "d",
    "š": "n",
    "ž": "s",
}

_NOT_ALPHANUMERIC = "[^a-z0-9]"
_ALPHABET = string.digits + string.ascii_lowercase

ALL_BIGRAMS = [first + second for first in _ALPHABET for second in _ALPHABET]


def standardized(*parts: Column | str) -> Column:
    """Trim, concatenate and lowercase the parts; null if any part is null."""
    return F.lower(F.concat(*(F.trim(part) for part in parts)))


def is_usable_key(value: Column | str) -> Column:
    """Return false for nulls, blanks and the string ``null``, which exports use for no value."""
    return F.coalesce(~F.trim(value).isin("", "null"), F.lit(False))


def normalized_key(value: Column | str) -> Column:
    """Lowercase a join key and remove ASCII whitespace; null if the key is unusable."""
    return F.when(is_usable_key(value), F.lower(F.regexp_replace(value, r"\s+", "")))


def fold_accents(name: Column | str, legacy: bool = False) -> Column:
    """Map accented lowercase letters to base letters; ``legacy`` uses the misaligned mapping."""
    mapping = {letter: base for base, letters in ACCENTS.items() for letter in letters}
    if legacy:
        mapping |= LEGACY_ACCENT_MAP
    return F.translate(name, "".join(mapping), "".join(mapping.values()))


def words(text: Column | str) -> Column:
    """Split text on ASCII whitespace. Non-breaking spaces are not delimiters."""
    return F.split(text, r"\s+")


def to_alphanumeric(text: Column | str, stop_words: Iterable[str] = ()) -> Column:
    """Remove stop words (whole-word matches only) and all characters outside a-z and 0-9."""
    valid_words = sorted(
        word for word in stop_words if re.fullmatch(r"\S+", word, re.ASCII)
    )
    # Group by first letter so the regex tests each word against only a few stop words.
    alternation = "|".join(
        f"{re.escape(initial)}(?:{'|'.join(re.escape(word[1:]) for word in group)})"
        for initial, group in groupby(valid_words, itemgetter(0))
    )
    stop_word_pattern = rf"(?<!\S)(?:{alternation})(?!\S)|" if valid_words else ""
    return F.regexp_replace(text, stop_word_pattern + _NOT_ALPHANUMERIC, "")


def bigrams(cleaned_name: Column | str) -> Column:
    """Return the distinct character bigrams of a cleaned name, in order of appearance."""
    return F.array_distinct(F.regexp_extract_all(cleaned_name, F.lit("(?=(..))"), 1))


def bigram_code(bigram: Column) -> Column:
    """Parse a bigram as a base-36 number, giving its index in a :func:`bigram_lookup` array."""
    return F.conv(bigram, len(_ALPHABET), 10).cast("int")


def bigram_lookup(values: Mapping[str, float], element_type: str) -> Column:
    """Build a literal array with one value for each of the 1,296 possible bigrams."""
    serialized = ",".join(repr(values.get(bigram, 0)) for bigram in ALL_BIGRAMS)
    return F.split(F.lit(serialized), ",").cast(f"array<{element_type}>")
