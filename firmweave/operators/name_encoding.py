"""Encode distinct names as ranked bigrams and a bit sketch for similarity search."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmweave.config import MatchConfig
from firmweave.functions.minhash import signature
from firmweave.functions.text import ALL_BIGRAMS, bigram_code, bigram_lookup, bigrams
from firmweave.operators.ranking import top_per_key
from firmweave.operators.skew import repartition_if_small
from firmweave.sources.scratch import materialize, materialize_partitioned

# The sketch consists of four 64-bit words. Each bigram sets the bit at its rank modulo 256.
SKETCH_WORDS = [f"word_{index}" for index in range(4)]


@dataclass(frozen=True)
class EncodedNames:
    """Encoded left and right names, compared using the ``within`` columns as the blocking key.

    Attributes:
        rows: One row per side, block and distinct ``name``, with its sorted bigram ``ranks``, the
            bigram count ``size`` and the sketch words. Approximate search adds a ``name_id`` that
            is unique within its side, and the MinHash ``signature``.
        config: The match configuration used to encode the names.
        rank_of: The frequency rank of each bigram, rarest first.
        left_counts, right_counts: The number of input rows on that side containing each bigram.
    """

    rows: DataFrame
    within: list[str]
    config: MatchConfig
    rank_of: Mapping[str, int]
    left_counts: Counter[str]
    right_counts: Counter[str]

    @classmethod
    def of(
        cls,
        left: DataFrame,
        right: DataFrame,
        config: MatchConfig,
        blocking_columns: Sequence[str] = (),
    ) -> EncodedNames:
        """Encode both inputs' ``cleaned`` column. Values must match ``[a-z0-9]{2,}``."""
        names = _tag_side(left, True, blocking_columns).union(
            _tag_side(right, False, blocking_columns)
        )
        left_counts, right_counts = _count_bigrams(names)
        sorted_bigrams = sorted(
            ALL_BIGRAMS, key=lambda b: (left_counts[b] + 1) * (right_counts[b] + 1)
        )
        bigram_ranks = {bigram: rank for rank, bigram in enumerate(sorted_bigrams)}
        encoded = _encode(names, bigram_ranks, config)
        return cls(
            encoded,
            list(blocking_columns),
            config,
            bigram_ranks,
            left_counts,
            right_counts,
        )

    def with_left(self, left: DataFrame) -> EncodedNames:
        """Return a copy with new left names, reusing the encoded right side."""
        names = _tag_side(left, True, self.within)
        encoded = _encode(names, self.rank_of, self.config).union(
            self.rows.filter("NOT is_left")
        )
        return replace(self, rows=encoded, left_counts=_count_bigrams(names)[0])

    def with_right(self, right: DataFrame) -> EncodedNames:
        """Return a copy with new right names, reusing the encoded left side."""
        names = _tag_side(right, False, self.within)
        encoded = self.rows.filter("is_left").union(
            _encode(names, self.rank_of, self.config)
        )
        return replace(self, rows=encoded, right_counts=_count_bigrams(names)[1])


def _tag_side(
    df: DataFrame, is_left: bool, blocking_columns: Sequence[str]
) -> DataFrame:
    return df.selectExpr(f"{is_left} AS is_left", "cleaned AS name", *blocking_columns)


def _count_bigrams(names: DataFrame) -> tuple[Counter[str], Counter[str]]:
    counts = {True: Counter(), False: Counter()}
    exploded = names.select("is_left", F.explode(bigrams("name")).alias("bigram"))
    # Safe to collect: at most 1,296 rows per side, regardless of the number of names.
    for is_left, bigram, count in (
        exploded.groupBy("is_left", "bigram").count().collect()
    ):
        counts[is_left][bigram] = count
    return counts[True], counts[False]


def _encode(
    names: DataFrame, bigram_ranks: Mapping[str, int], config: MatchConfig
) -> DataFrame:
    lookup = bigram_lookup(bigram_ranks, "smallint")
    ranks = F.transform(bigrams("name"), lambda bigram: lookup[bigram_code(bigram)])
    sketch = [
        f"aggregate(ranks, 0L, (bits, rank) -> "
        f"if(rank & 192S = {64 * index}S, bits | shiftleft(1L, rank & 63S), bits)) AS {word}"
        for index, word in enumerate(SKETCH_WORDS)
    ]
    # Sort-based deduplication leaves rows ordered by side, ready for partitioned writes and reads.
    encoded = (
        top_per_key(repartition_if_small(names, "name"), names.columns, ["name"])
        .withColumn("ranks", F.sort_array(ranks))
        .selectExpr("*", "size(ranks) AS size", *sketch)
    )
    if config.approximate:
        minhash_signature = signature(
            "name", config.hash_tables * config.band_width, config.seed
        )
        encoded = encoded.withColumn("signature", minhash_signature)
        encoded = encoded.withColumn("name_id", F.monotonically_increasing_id())
        return materialize(encoded, "names")
    return materialize_partitioned(encoded, "names", "is_left")
