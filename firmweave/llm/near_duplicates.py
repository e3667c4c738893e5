"""Near-duplicate detection with MinHash LSH, odd sketch filtering and exact Jaccard verification.

1. One pass computes each document's band keys and odd sketch (Mitzenmacher, Pagh and Pham
   2014): every MinHash sample flips one bit of a bitmap. Samples that two documents share cancel
   in the XOR of their bitmaps, so its population count measures how many differ.
2. Documents with identical shingle sets are deduplicated to one representative.
3. Documents that share a band key are compared by sketch, and matches form candidate clusters.
4. Only the texts of clustered documents are shuffled, to verify the links on the full shingle sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmweave.llm import arrays
from firmweave.llm.frames import (
    materialize_lookup,
    texts_of,
    sanitize_text,
    exclude_documents,
)
from firmweave.llm.linking import (
    PairPredicate,
    assign_component_ids,
    find_spanning_links,
)
from firmweave.llm.words import Words, window_hashes
from firmweave.operators.skew import broadcast_if_small
from firmweave.sources.scratch import materialize

_SIGNATURES_SCHEMA = (
    "id long, n_shingles long, digest binary, bands array<long>, sketch binary"
)

# Small enough for a batch's shingles to stay in the CPU cache across all samples.
_BATCH_BYTES = 512 << 10
# A slice of a cluster holds fewer documents when they have more shingles than this.
_TYPICAL_SHINGLE_COUNT = 1_000


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and MinHash LSH parameters.

    Attributes:
        threshold: Minimum Jaccard similarity for two shingle sets to be linked.
        shingle_words: Number of words per shingle.
        band_width: Number of samples per band, all of which must match for a collision.
        miss_rate: Probability that the bands, or the sketches, miss a pair exactly at the
            threshold. Determines the number of bands and the sketch tolerance.
        min_samples: Number of samples per sketch, unless the bands need more.
        sketch_bits: Size of an odd sketch in bits. Must be a multiple of 64.
        sketches_per_slice, texts_per_slice: Slice sizes per task. They do not affect results.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    band_width: int = 6
    miss_rate: float = 1e-6
    min_samples: int = 256
    sketch_bits: int = 512
    seed: int = 42
    sketches_per_slice: int = 1024
    texts_per_slice: int = 256

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.miss_rate < 1):
            raise ValueError("threshold must lie in (0, 1] and miss_rate in (0, 1)")
        if (
            self.sketch_bits % 64
            or min(self.sketch_bits, self.shingle_words, self.band_width) < 1
        ):
            raise ValueError("sizes must be positive, and sketch_bits a multiple of 64")

    @property
    def bands(self) -> int:
        band_miss_rate = 1 - self.threshold**self.band_width
        return (
            math.ceil(math.log(self.miss_rate) / math.log(band_miss_rate))
            if band_miss_rate
            else 1
        )

    @property
    def samples(self) -> int:
        return max(self.min_samples, self.bands * self.band_width)

    @property
    def least_estimate(self) -> float:
        """Sketch cutoff that rejects a pair at the threshold with probability ``miss_rate``."""
        num_bits = self.sketch_bits
        expected_mismatches = self.samples * (1 - self.threshold)
        load = 4 * expected_mismatches / num_bits
        sampling_variance = expected_mismatches * self.threshold
        sketch_variance = num_bits / 16 * (math.exp(2 * load) - 1 - 2 * load)
        std_error = math.sqrt(sampling_variance + sketch_variance) / self.samples
        return self.threshold + NormalDist().inv_cdf(self.miss_rate) * std_error


def near_duplicates(
    docs_df: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` and ``kept`` for each row of (``doc_id``, ``text``).

    Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than a shingle counts as
    one shingle. ``component_id`` is the minimum id in the connected component, and only that
    document is kept.

    A null or blank text has no shingles and no links. A row with a null id has no links and a null
    component, and is kept. Rows that share an id count as one document with the links of all its
    texts, and all of them are returned. Texts are never truncated, and empty input produces an
    empty result.
    """
    texts_df = texts_of(docs_df).withColumnRenamed("doc_id", "id")

    def compute_batch_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_text_batches(batches, _BATCH_BYTES):
            yield pa.record_batch(
                {"id": batch["id"], **compute_signatures(batch["text"], config)}
            )

    signatures_df = materialize(
        texts_df.mapInArrow(compute_batch_signatures, _SIGNATURES_SCHEMA), "signatures"
    )
    valid_df = signatures_df.filter("id IS NOT NULL AND n_shingles > 0")
    first_aggs = [
        F.first(name).alias(name) for name in ("n_shingles", "bands", "sketch")
    ]
    distinct_df = materialize(
        valid_df.groupBy("digest").agg(F.min("id").alias("id"), *first_aggs), "sets"
    )
    duplicate_links_df = distinct_df.selectExpr("digest", "id AS a").join(
        valid_df.selectExpr("digest", "id AS b"), "digest"
    )

    clusters_df = assign_component_ids(_find_candidate_links(distinct_df, config))
    links_df = _verify_links(docs_df, distinct_df, clusters_df, config)
    components_df = assign_component_ids(
        links_df.union(duplicate_links_df.filter("a != b").select("a", "b"))
    )
    return signatures_df.join(components_df, "id", "left").selectExpr(
        "id AS doc_id",
        "n_shingles",
        "coalesce(component_id, id) AS component_id",
        "coalesce(component_id = id, true) AS kept",
    )


def drop_near_duplicates(
    docs_df: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Keep the row with the minimum id in each component, breaking ties by minimum text."""
    id_counts_df = (
        near_duplicates(docs_df, config).groupBy("doc_id", "kept").count().dropna()
    )
    affected_df = materialize(id_counts_df.filter("NOT kept OR count > 1"), "affected")
    unaffected_df = exclude_documents(docs_df, affected_df)
    if affected_df.filter("kept").isEmpty():
        return unaffected_df
    duplicate_ids_df = materialize_lookup(
        affected_df.filter("kept").select("doc_id"), "repeated"
    )
    duplicates_by_id = docs_df.join(
        duplicate_ids_df, docs_df["doc_id"] == duplicate_ids_df["doc_id"], "semi"
    ).groupBy("doc_id")
    sort_key = F.struct(F.col("text"), F.to_json(F.struct("*")))
    return unaffected_df.union(
        duplicates_by_id.agg(F.min_by(F.struct("*"), sort_key).alias("row")).select(
            "row.*"
        )
    )


def shingle_sets(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct 64-bit shingle hashes of each text as a ragged array."""
    words = Words.split(pc.ascii_lower(texts))
    # Zero padding keeps shingles from crossing text boundaries and completes a short text's shingle.
    starts = words.offsets[:-1] + np.arange(len(texts)) * shingle_size
    padded_hashes = np.zeros(len(words.starts) + len(texts) * shingle_size, np.uint64)
    padded_hashes[arrays.concat_ranges(starts, words.counts)] = words.hashes()
    counts = np.maximum(words.counts - shingle_size + 1, words.counts > 0)
    shingles = window_hashes(padded_hashes, shingle_size)[
        arrays.concat_ranges(starts, counts)
    ]
    offsets = arrays.lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    distinct_indices = arrays.run_offsets(arrays.parent_indices(offsets), shingles)[:-1]
    return shingles[distinct_indices], np.searchsorted(distinct_indices, offsets)


def compute_signatures(texts: pa.Array, config: MinHashConfig) -> dict[str, pa.Array]:
    """Compute each text's shingle count, 128-bit shingle set digest, band keys and odd sketch."""
    shingles, offsets = shingle_sets(texts, config.shingle_words)
    samples = _minhash_samples(shingles, offsets, config)
    row_offsets = np.arange(len(texts) + 1)

    band_samples = samples[:, : config.bands * config.band_width].reshape(
        -1, config.band_width
    )
    bit_positions = row_offsets[:-1, None] * config.sketch_bits + (
        samples % config.sketch_bits
    ).view(np.int64)
    flip_counts = np.bincount(
        bit_positions.ravel(), minlength=len(texts) * config.sketch_bits
    )
    digest_halves = [
        arrays.row_sums(values, offsets)
        for values in (shingles, arrays.mix64(shingles))
    ]
    return {
        "n_shingles": pa.array(np.diff(offsets)),
        "digest": arrays.to_binary_array(
            np.column_stack(digest_halves).tobytes(), row_offsets * 16
        ),
        "bands": arrays.to_list_array(
            band_samples.sum(axis=1).view(np.int64), row_offsets * config.bands
        ),
        "sketch": arrays.to_binary_array(
            np.packbits(flip_counts & 1), row_offsets * config.sketch_bits // 8
        ),
    }


def estimated_similarity(
    hamming_distances: np.ndarray, config: MinHashConfig
) -> np.ndarray:
    """Estimate Jaccard similarity from the Hamming distance between two odd sketches."""
    parity_bias = np.maximum(
        1 - 2 * hamming_distances / config.sketch_bits, 1 / config.sketch_bits
    )
    return 1 + config.sketch_bits / (4 * config.samples) * np.log(parity_bias)


def _minhash_samples(
    shingles: np.ndarray, offsets: np.ndarray, config: MinHashConfig
) -> np.ndarray:
    """Hash each set's minimum shingle under each permutation, salted by the permutation index."""
    salts = arrays.mix64(
        np.arange(1, config.samples + 1, dtype=np.uint64) * arrays.GOLDEN_GAMMA
    )
    salts = arrays.mix64(salts + config.seed)
    values = (shingles >> 32).astype(np.uint32)
    non_empty_rows = np.flatnonzero(np.diff(offsets))
    starts = offsets[non_empty_rows]
    permuted = np.empty_like(values)
    min_hashes = np.zeros((len(offsets) - 1, config.samples), np.uint64)
    for sample_index, multiplier in enumerate(salts.astype(np.uint32) | 1):
        np.multiply(values, multiplier, out=permuted)
        min_hashes[non_empty_rows, sample_index] = np.minimum.reduceat(permuted, starts)
    return arrays.mix64(min_hashes + salts)


def _make_sketch_predicate(
    batch: pa.RecordBatch, config: MinHashConfig
) -> PairPredicate:
    """Build a predicate that accepts pairs whose set sizes and sketches may meet the threshold."""
    sizes = batch["n_shingles"].to_numpy()
    sketches = np.frombuffer(arrays.text_bytes(batch["sketch"])[0], np.uint64)
    sketches = sketches.reshape(batch.num_rows, -1)
    estimates = estimated_similarity(np.arange(config.sketch_bits + 1), config)
    meets_cutoff = estimates >= config.least_estimate
    threshold = _as_fraction(config.threshold)

    def predicate(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        hamming_distances = np.bitwise_count(sketches[left] ^ sketches[right]).sum(
            axis=1, dtype=np.intp
        )
        min_sizes = np.minimum(sizes[left], sizes[right])
        max_sizes = np.maximum(sizes[left], sizes[right])
        return meets_cutoff[hamming_distances] & (
            min_sizes * threshold.denominator >= max_sizes * threshold.numerator
        )

    return predicate


def _make_exact_jaccard_predicate(
    batch: pa.RecordBatch, config: MinHashConfig
) -> PairPredicate:
    """Build a predicate that checks the Jaccard threshold using exact integer arithmetic."""
    shingles, offsets = shingle_sets(batch["text"], config.shingle_words)
    shingles_by_row = np.split(shingles, offsets[1:-1])
    is_candidate = _make_sketch_predicate(batch, config)
    threshold = _as_fraction(config.threshold)

    def is_similar(left_shingles: np.ndarray, right_shingles: np.ndarray) -> bool:
        merged = np.concatenate([left_shingles, right_shingles])
        merged.sort()
        overlap = np.count_nonzero(merged[1:] == merged[:-1])
        return (
            overlap > 0
            and overlap * threshold.denominator
            >= (len(merged) - overlap) * threshold.numerator
        )

    def predicate(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        mask = is_candidate(left, right)
        pairs = zip(left[mask].tolist(), right[mask].tolist())
        mask[mask] = [
            is_similar(shingles_by_row[i], shingles_by_row[j]) for i, j in pairs
        ]
        return mask

    return predicate


def _as_fraction(threshold: float) -> Fraction:
    return Fraction(threshold).limit_denominator(1_000_000)


def _find_candidate_links(signatures_df: DataFrame, config: MinHashConfig) -> DataFrame:
    return find_spanning_links(
        signatures_df.selectExpr("explode(bands) AS group", "id", "1L AS weight"),
        signatures_df.select("id", "n_shingles", "sketch"),
        lambda batch: _make_sketch_predicate(batch, config),
        config.sketches_per_slice,
    )


def _verify_links(
    docs_df: DataFrame,
    signatures_df: DataFrame,
    clusters_df: DataFrame,
    config: MinHashConfig,
) -> DataFrame:
    ids_df = broadcast_if_small(
        clusters_df.selectExpr("id", "component_id AS group"), clusters_df.count()
    )
    texts_df = docs_df.select(
        F.col("doc_id").cast("long").alias("id"), sanitize_text("text")
    )
    candidates_df = texts_df.join(ids_df, "id").join(
        signatures_df.select("id", "n_shingles", "sketch"), "id"
    )
    candidates_df = materialize(candidates_df, "clustered")
    weight = F.greatest("n_shingles", F.lit(_TYPICAL_SHINGLE_COUNT)).alias("weight")
    return find_spanning_links(
        candidates_df.select("group", "id", weight),
        candidates_df.drop("group"),
        lambda batch: _make_exact_jaccard_predicate(batch, config),
        config.texts_per_slice * _TYPICAL_SHINGLE_COUNT,
    )
