"""Deduplicate substrings across a corpus using prefix doubling over word windows.

A window can be a duplicate only if both of its halves are. The search counts all short windows
first, then builds and counts windows of twice the length only where two duplicates are adjacent.
A 20-word window uses levels of 5, 10 and 20 words. If a level leaves no candidates, no more
fingerprints are shuffled. Doubling stops at the window size, as longer duplicates cover no
additional words.

Documents are shuffled once, into blocks. At each level, a block sends its candidate fingerprints
to their hash buckets and receives a one-bit flag for each. To limit skew, a block sends each
fingerprint at most twice, even for a passage that makes up a third of the corpus.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from firmweave.llm import arrays
from firmweave.llm.frames import total_text_bytes
from firmweave.llm.parcels import (
    pack_buckets,
    pack_flags,
    partition_count,
    unpack_buckets,
    unpack_flags,
)
from firmweave.llm.words import Words, shift_left, window_hashes
from firmweave.operators.skew import task_count

_PROBES_SCHEMA = "bucket long, prints binary, block long, memo binary"
_CANDIDATES_SCHEMA = (
    "bucket long, prints binary, hashes binary, doc_ids binary, block long, memo binary"
)
_RESPONSES_SCHEMA = "bucket long, block long, memo binary, flags binary"
_RESULTS_SCHEMA = "text string, n_words long, n_removed long, removed array<struct<start:long,end:long>>"

_BUCKETS_PER_TASK = 8


@dataclass(frozen=True)
class SubstringConfig:
    """Matching and partitioning settings for substring deduplication.

    Attributes:
        window: Minimum length of a duplicate passage, in consecutive words.
        first_level: Maximum window length at the first level, reached by halving ``window``.
        block_bytes: Bytes of text a task processes at once. Does not affect results.
        bucket_bytes: Bytes of text per fingerprint bucket. Does not affect results.
    """

    window: int = 20
    first_level: int = 8
    block_bytes: int = 2 << 20
    bucket_bytes: int = 12 << 20

    def __post_init__(self) -> None:
        if self.window < 2 or self.first_level < 1:
            raise ValueError("window must be at least 2 and first_level at least 1")

    @property
    def lengths(self) -> list[int]:
        """The window length at each level. Halves of an odd-length window overlap by one word."""
        lengths = [self.window]
        while len(lengths) == 1 or lengths[0] > self.first_level:
            lengths.insert(0, (lengths[0] + 1) // 2)
        return lengths


def find_repeated_passages(
    docs: DataFrame, config: SubstringConfig = SubstringConfig()
) -> DataFrame:
    """Remove duplicate word windows from (``doc_id``, ``text``) rows, keeping first occurrences.

    Words are split on ASCII whitespace and compared without normalisation. Occurrences are ordered
    by ``doc_id``, then by position. Windows come from the original text and are matched by 96-bit
    fingerprints within a bucket. Each word is removed with its trailing whitespace; all other
    formatting is preserved. Output rows contain the deduplicated ``text``, ``n_words``,
    ``n_removed`` and ``removed``, the half-open index ranges of the removed words.

    Null and empty texts are unchanged. Rows with a null id are unchanged and excluded from
    matching. Rows that share an id are ordered by text, so passages are removed from duplicate
    rows too. Text is never truncated, and empty input returns an empty DataFrame.
    """
    return _search(docs.selectExpr("doc_id AS doc_id", "string(text) AS text"), config)


def cut_repeated_passages(
    docs: DataFrame, config: SubstringConfig = SubstringConfig()
) -> DataFrame:
    """Deduplicate ``text`` as in :func:`find_repeated_passages`, preserving all other columns."""
    # Temporarily alias passthrough columns to avoid name collisions with internal columns.
    names = [name.lower() for name in docs.columns]
    aliases = [
        name if name in ("doc_id", "text") else f"c{n}" for n, name in enumerate(names)
    ]
    aliased_df = docs.toDF(*aliases).withColumn("text", F.col("text").cast("string"))
    return _search(aliased_df, config).select(aliases).toDF(*docs.columns)


def _search(rows: DataFrame, config: SubstringConfig) -> DataFrame:
    spark = rows.sparkSession
    total_bytes = total_text_bytes(rows)
    passthrough_schema = rows.drop("text").schema
    num_blocks = partition_count(spark, total_bytes, config.block_bytes)
    processor = _BlockProcessor(
        config.lengths, partition_count(spark, total_bytes, config.bucket_bytes)
    )
    num_tasks = min(
        max(task_count(spark), processor.buckets // _BUCKETS_PER_TASK), num_blocks
    )

    doc_hash = F.xxhash64("doc_id", F.when(F.isnull("doc_id"), F.col("text")))
    # This shuffle is reused at every level.
    blocks = rows.withColumn("block", F.pmod(doc_hash, F.lit(num_blocks))).repartition(
        num_tasks, "block"
    )

    def apply_per_block(
        func: Callable, responses: DataFrame, schema: StructType | str
    ) -> DataFrame:
        responses = responses.repartition(num_tasks, "block").groupBy("block")
        return blocks.groupBy("block").cogroup(responses).applyInArrow(func, schema)

    def apply_per_bucket(func: Callable, requests: DataFrame) -> DataFrame:
        return (
            requests.repartition(num_tasks, "bucket")
            .groupBy("bucket")
            .applyInArrow(func, _RESPONSES_SCHEMA)
        )

    def deduplicate_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        block, results = processor.cut(block, responses)
        return pa.table(
            {**{name: block[name] for name in passthrough_schema.names}, **results}
        )

    requests = blocks.groupBy("block").applyInArrow(
        lambda block: processor.begin(block), _PROBES_SCHEMA
    )
    for level in range(1, processor.last + 1):
        schema = _CANDIDATES_SCHEMA if level == processor.last else _PROBES_SCHEMA
        requests = apply_per_block(
            processor.doubling_to(level),
            apply_per_bucket(_flag_duplicate_fingerprints, requests),
            schema,
        )
    output_schema = StructType(
        [*passthrough_schema, *StructType.fromDDL(_RESULTS_SCHEMA)]
    )
    return apply_per_block(
        deduplicate_block,
        apply_per_bucket(_flag_later_occurrences, requests),
        output_schema,
    )


class _DocumentBlock:
    """A block of documents, sorted by (``doc_id``, ``text``) to determine first occurrences."""

    def __init__(self, rows: pa.Table) -> None:
        self.rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.words = Words.split(self.rows["text"].combine_chunks())
        has_id = self.rows["doc_id"].is_valid().to_numpy()
        self.remaining = self.words.remaining() * np.repeat(has_id, self.words.counts)

    def windows(self, lengths: list[int]) -> list[np.ndarray]:
        """Return the hash of the window starting at each word, for each window length."""
        level_hashes = [window_hashes(self.words.hashes(), lengths[0])]
        for half_len, full_len in pairwise(lengths):
            suffix_hashes = shift_left(level_hashes[-1], full_len - half_len)
            level_hashes.append(
                arrays.mix64(level_hashes[-1] * arrays.GOLDEN_GAMMA + suffix_hashes)
            )
        return level_hashes

    def signed(self, requests: pa.RecordBatch, is_candidate: np.ndarray) -> pa.Table:
        """Tag requests with the block id and chunks of the candidate bitmap, echoed in responses."""
        bitmap = np.packbits(is_candidate)
        count = requests.num_rows
        chunks = arrays.to_binary_array(
            bitmap, np.arange(count + 1) * len(bitmap) // max(count, 1)
        )
        block_ids = pa.repeat(self.rows["block"][0], count)
        return pa.table(
            requests.append_column("block", block_ids).append_column("memo", chunks)
        )


@dataclass(frozen=True)
class _BlockProcessor:
    """Per-block processing for each level. All steps are stateless, so tasks are safe to retry."""

    lengths: list[int]
    buckets: int

    @property
    def last(self) -> int:
        return len(self.lengths) - 1

    def begin(self, rows: pa.Table) -> pa.Table:
        """Build probe requests for all first-level windows."""
        block = _DocumentBlock(rows)
        (hashes,), in_bounds = (
            block.windows(self.lengths[:1]),
            block.remaining >= self.lengths[0],
        )
        return block.signed(self._questions(hashes[in_bounds]), in_bounds)

    def doubling_to(self, level: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
        """Return a function that builds requests for ``level`` windows whose halves both repeat."""
        half_len, full_len = self.lengths[level - 1 : level + 1]

        def double_windows(rows: pa.Table, responses: pa.Table) -> pa.Table:
            block = _DocumentBlock(rows)
            level_hashes, (positions, flags) = block.windows(
                self.lengths[: level + 1]
            ), _unpack_responses(responses)
            keys = self._keys(level_hashes[-2][positions])
            probe_keys = _keep_at_most_two(keys)
            is_duplicate = np.zeros(len(block.remaining), bool)
            is_duplicate[positions] = (
                arrays.index_in(keys, probe_keys[unpack_flags(flags, probe_keys >> 32)])
                >= 0
            )
            is_candidate = (
                is_duplicate
                & shift_left(is_duplicate, full_len - half_len)
                & (block.remaining >= full_len)
            )
            if level < self.last:
                return block.signed(
                    self._questions(level_hashes[-1][is_candidate]), is_candidate
                )
            return block.signed(
                self._claims(block, level_hashes, np.flatnonzero(is_candidate)),
                is_candidate,
            )

        return double_windows

    def cut(
        self, rows: pa.Table, responses: pa.Table
    ) -> tuple[pa.Table, dict[str, pa.Array]]:
        """Remove all candidates except global first occurrences; return rows and result columns."""
        block, (positions, flags) = _DocumentBlock(rows), _unpack_responses(responses)
        first_positions, keys = self._first_occurrences(
            block.windows(self.lengths), positions
        )
        is_duplicate = np.zeros(len(block.remaining), bool)
        is_duplicate[positions] = True
        is_duplicate[first_positions] = unpack_flags(flags, keys >> 32)
        num_started = np.cumsum(is_duplicate)
        num_ended = np.concatenate([np.zeros(self.lengths[-1], int), num_started])[
            : len(num_started)
        ]
        return block.rows, _remove_words(block, num_started > num_ended)

    def _keys(self, hashes: np.ndarray) -> np.ndarray:
        """Pack the bucket id into the upper 32 bits and a short fingerprint into the lower 32."""
        return (hashes >> 32) * self.buckets & 0xFFFFFFFF00000000 | hashes & 0xFFFFFFFF

    def _questions(self, hashes: np.ndarray) -> pa.RecordBatch:
        """Build 32-bit fingerprint probes. Before the last level, collisions only add candidates."""
        keys = _keep_at_most_two(self._keys(hashes))
        return pack_buckets(keys >> 32, prints=keys.astype(np.uint32))

    def _claims(
        self,
        block: _DocumentBlock,
        level_hashes: list[np.ndarray],
        positions: np.ndarray,
    ) -> pa.RecordBatch:
        first_positions, keys = self._first_occurrences(level_hashes, positions)
        ids = block.rows["doc_id"].cast(pa.int64()).fill_null(0).to_numpy()
        doc_ids = np.repeat(ids, block.words.counts)[first_positions]
        fingerprints = keys.astype(np.uint32)
        return pack_buckets(
            keys >> 32,
            prints=fingerprints,
            hashes=level_hashes[-1][first_positions],
            doc_ids=doc_ids,
        )

    def _first_occurrences(
        self, level_hashes: list[np.ndarray], positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each full window's first position and secondary hash key, sorted by bucket."""
        half_hashes, full_hashes = level_hashes[-2:]
        suffix_hashes = half_hashes[positions + self.lengths[-1] - self.lengths[-2]]
        keys = self._keys(arrays.mix64(suffix_hashes) + half_hashes[positions])
        first_indices = np.flatnonzero(
            ~_has_earlier_occurrence(full_hashes[positions], keys)
        )
        first_indices = first_indices[
            np.argsort(keys[first_indices] >> 32, kind="stable")
        ]
        return positions[first_indices], keys[first_indices]


def _unpack_responses(responses: pa.Table) -> tuple[np.ndarray, pa.ChunkedArray]:
    """Return a block's candidate positions, and its response flags in bucket order."""
    responses = responses.sort_by("bucket")
    return (
        np.flatnonzero(np.unpackbits(unpack_buckets(responses["memo"], np.uint8)[0])),
        responses["flags"],
    )


def _keep_at_most_two(keys: np.ndarray) -> np.ndarray:
    sorted_keys = np.sort(keys)
    return np.delete(sorted_keys, np.flatnonzero(sorted_keys[2:] == sorted_keys[:-2]))


def _is_duplicated(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return (
        arrays.index_in(
            values, sorted_values[1:][sorted_values[1:] == sorted_values[:-1]]
        )
        >= 0
    )


def _has_earlier_occurrence(
    hashes: np.ndarray, fingerprints: np.ndarray, *order_by: np.ndarray
) -> np.ndarray:
    """Flag all but the first of each (hash, fingerprint), ordered by ``order_by``, then position."""
    candidates = np.flatnonzero(_is_duplicated(hashes))
    candidates = candidates[
        np.lexsort([column[candidates] for column in (*order_by, fingerprints, hashes)])
    ]
    seen = np.zeros(len(hashes), bool)
    seen[
        np.delete(
            candidates,
            arrays.run_offsets(hashes[candidates], fingerprints[candidates])[:-1],
        )
    ] = True
    return seen


def _build_responses(
    requests: pa.Table, flags: np.ndarray, offsets: np.ndarray
) -> pa.Table:
    responses = requests.select(["bucket", "block", "memo"])
    return responses.append_column("flags", pack_flags(flags, offsets))


def _flag_duplicate_fingerprints(questions: pa.Table) -> pa.Table:
    fingerprints, offsets = unpack_buckets(questions["prints"], np.uint32)
    return _build_responses(questions, _is_duplicated(fingerprints), offsets)


def _flag_later_occurrences(claims: pa.Table) -> pa.Table:
    fingerprints, offsets = unpack_buckets(claims["prints"], np.uint32)
    hashes = unpack_buckets(claims["hashes"], np.uint64)[0]
    doc_ids = unpack_buckets(claims["doc_ids"], np.int64)[0]
    return _build_responses(
        claims, _has_earlier_occurrence(hashes, fingerprints, doc_ids), offsets
    )


def _remove_words(block: _DocumentBlock, is_removed: np.ndarray) -> dict[str, pa.Array]:
    """Remove the flagged words from a block and return the result columns."""
    words = block.words
    removed_indices = np.flatnonzero(is_removed)
    rows = arrays.parent_indices(words.offsets)[removed_indices]
    runs = arrays.run_offsets(removed_indices - np.arange(len(removed_indices)), rows)
    start = removed_indices[runs[:-1]]
    end = removed_indices[runs[1:] - 1] + 1
    rows = rows[runs[:-1]]
    spans = pa.StructArray.from_arrays(
        [start - words.offsets[rows], end - words.offsets[rows]], ["start", "end"]
    )
    span_offsets = np.searchsorted(rows, np.arange(len(words.offsets)))

    text_ends = words.text_offsets[1:] - 1
    byte_starts = words.starts[start]
    byte_ends = np.minimum(
        np.append(words.starts, len(words.data))[end], text_ends[rows]
    )
    keep_mask = np.ones(len(words.data), bool)
    keep_mask[arrays.concat_ranges(byte_starts, byte_ends - byte_starts)] = keep_mask[
        text_ends
    ] = False
    lengths = (
        np.diff(words.text_offsets)
        - 1
        - arrays.row_sums(byte_ends - byte_starts, span_offsets)
    )
    output_bytes = np.frombuffer(words.data, np.uint8)[keep_mask]
    texts = arrays.to_binary_array(output_bytes, arrays.lengths_to_offsets(lengths))
    nullable_indices = pa.array(
        np.arange(len(texts)), mask=block.rows["text"].is_null().to_numpy()
    )
    return {
        "text": texts.view(pa.string()).take(nullable_indices),
        "n_words": pa.array(words.counts),
        "n_removed": pa.array(arrays.row_sums(end - start, span_offsets)),
        "removed": arrays.to_list_array(spans, span_offsets),
    }
