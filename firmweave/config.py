"""Matching settings, which affect results, and tuning limits, which only affect execution."""

from __future__ import annotations

from dataclasses import dataclass
from enum import Enum

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds and weights for the name-matching stage.

    Attributes:
        max_distance: Two names are candidates if their bigram distance is strictly below this.
        max_candidates: Maximum number of nearest registry entries to score per client.
        field_threshold: A supporting field counts only if its similarity is strictly above this.
        name_weight, rc_weight, sigle_weight, ice_weight: Field weights in the total score.
        approximate: Generate candidates with MinHash LSH, which may miss some.
        hash_tables, band_width: The approximate search compares two names if all ``band_width``
            MinHash values match in at least one table. For similarity ``s``, the probability is
            ``1 - (1 - s ** band_width) ** hash_tables``. Wider bands give smaller buckets.
        seed: Seed for the MinHash functions.
        legacy_accents: Fold accents with the misaligned legacy mapping, to reproduce earlier runs.
        exclude_test_accounts: Exclude client rows with a missing or test account name from
            matching.
    """

    max_distance: float = 0.5
    max_candidates: int = 10
    field_threshold: float = 0.65
    name_weight: float = 0.45
    rc_weight: float = 0.2
    sigle_weight: float = 0.05
    ice_weight: float = 0.3
    approximate: bool = False
    hash_tables: int = 16
    band_width: int = 3
    seed: int = 42
    legacy_accents: bool = False
    exclude_test_accounts: bool = False

    def __post_init__(self) -> None:
        if not 0 < self.max_distance <= 1:
            raise ValueError("max_distance must be above 0 and at most 1")
        if self.approximate and self.max_distance == 1:
            raise ValueError("the approximate search needs a max_distance below 1")
        if self.max_candidates < 1:
            raise ValueError("max_candidates must be at least 1")
        if min(self.hash_tables, self.band_width) < 1 or self.seed < 0:
            raise ValueError(
                "hash_tables and band_width must be positive, and seed not negative"
            )
        if (
            min(self.name_weight, self.rc_weight, self.sigle_weight, self.ice_weight)
            < 0
        ):
            raise ValueError("weights must not be negative")


class Limit(Enum):
    """Size limits for tasks and broadcasts, each configurable through a Spark setting."""

    # Maximum input or output rows for one key in a single task.
    ROWS_PER_TASK = ("spark.firmweave.rowsPerTask", 1_000_000)
    # Maximum name comparisons in a block before sub-blocking is attempted.
    COMPARISONS_UNCHECKED = ("spark.firmweave.comparisonsUnchecked", 8_000_000)
    # Cost of shuffling one extra row, measured in name comparisons.
    COMPARISONS_PER_ROW = ("spark.firmweave.comparisonsPerRow", 1_500)
    # Maximum names per side in one tile of a block.
    NAMES_PER_TILE = ("spark.firmweave.namesPerTile", 25_000)
    # Maximum prepared rows per id for which its names and fields are cross-joined directly.
    ROWS_PER_ID = ("spark.firmweave.rowsPerId", 16)
    # Maximum pairs per key for which a single task computes name distances pair by pair.
    PAIRS_MEASURED = ("spark.firmweave.pairsMeasured", 200_000)
    # Maximum rows in a broadcast list of fixed-width keys.
    BROADCAST_ROWS = ("spark.firmweave.broadcastRows", 2_000_000)
    # Maximum left-side postings to broadcast. A name has at most one per bigram.
    BROADCAST_POSTINGS = ("spark.firmweave.broadcastPostings", 250_000)
    # Maximum row count and file size of a broadcast lookup table with variable-width values.
    LOOKUP_ROWS = ("spark.firmweave.lookupRows", 100_000)
    BROADCAST_BYTES = ("spark.firmweave.broadcastBytes", 4 << 20)
    # Below this file size a scan has too few tasks, so repartition before expensive work.
    SMALL_INPUT_BYTES = ("spark.firmweave.smallInputBytes", 32 << 20)
    # Maximum stop words to inline in an expression instead of using a join.
    INLINE_WORDS = ("spark.firmweave.inlineWords", 1_000)

    def __init__(self, setting: str, default: int) -> None:
        self.setting = setting
        self.default = default

    def of(self, spark: SparkSession) -> int:
        """Return the limit configured in the session, or its default."""
        return int(spark.conf.get(self.setting, str(self.default)))
