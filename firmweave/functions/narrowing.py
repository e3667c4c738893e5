"""Find similar names in a skewed block by recursive sub-blocking within a single task.

Each level of sub-blocking multiplies the number of postings. Here they take a few integers each,
are generated in batches and are discarded after comparison, so they are never shuffled or stored.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A name is encoded as tokens: a start sentinel of 0, its 1-based bigram ranks, and ``_END``.
_RANK_BITS = 11
_END = (1 << _RANK_BITS) - 1
# Batch size, in array elements.
_PORTION = 1 << 16
# Cost of generating and sorting one extra posting, measured in sketch comparisons.
_COMPARISONS_PER_POSTING = 24
_WINDOW_SIZES = np.array([8, 32, 128])

Pairs = tuple[np.ndarray, np.ndarray, np.ndarray]


class _PostingBlocks(NamedTuple):
    """Postings grouped by block, left side first. ``lefts`` and ``rights`` are counts per block."""

    lefts: np.ndarray
    rights: np.ndarray
    name: np.ndarray
    cell: np.ndarray
    slack: np.ndarray
    last_skipped: np.ndarray

    def starts(self) -> np.ndarray:
        return _start_offsets(self.lefts + self.rights)


def build_rank_table(rank_of: Mapping[str, int]) -> np.ndarray:
    """Build a lookup table from a bigram's two bytes to its 1-based rank."""
    table = np.zeros(1 << 16, np.int16)
    table[np.frombuffer("".join(rank_of).encode(), "<u2")] = (
        np.array([*rank_of.values()]) + 1
    )
    return table


class SkewedBlock:
    """In-memory similarity join over the postings of one block.

    ``postings`` has the columns ``name``, ``is_left``, ``is_guest``, ``position``, ``slack`` and
    ``skips``. For two similar names, the symmetric difference of their bigram sets is at most
    ``ratio`` times the sum of the set sizes.
    """

    def __init__(self, postings: pa.Table, ranks: np.ndarray, ratio: float) -> None:
        postings = postings.sort_by([("is_left", "descending")])
        self._names = postings["name"].combine_chunks()
        self._share = ratio
        is_left, self._is_guest, position, slack, skips = (
            postings[column].to_numpy()
            for column in ("is_left", "is_guest", "position", "slack", "skips")
        )
        lengths = pc.binary_length(self._names).to_numpy()
        encoded = (
            _encode(self._names[batch], ranks)
            for batch in _iter_weighted_slices(lengths)
        )
        self._sizes, self._words, self._ranks, self._rests = map(
            np.hstack, zip(*encoded)
        )
        self._firsts = _start_offsets(self._sizes + 2)
        self._ends = self._firsts + self._sizes + 1
        self._full_slack = slack + skips
        self._left_count = is_left.sum()
        max_diff = np.where(
            is_left, np.ceil(self._sizes * ratio), np.floor(self._sizes * ratio)
        )
        self._allowed_past_slack = (max_diff - self._full_slack).astype(np.int16)
        self._root = _PostingBlocks(
            lefts=np.array([self._left_count]),
            rights=np.array([len(postings) - self._left_count]),
            name=np.arange(len(postings)),
            cell=self._firsts + position,
            slack=slack.astype(np.int16),
            last_skipped=np.where(is_left, -1, -2).astype(np.int16),
        )

    def pairs(self, max_distance: float) -> Iterator[dict[str, pa.Array]]:
        """Yield distinct pairs below ``max_distance`` whose first shared bigrams key this block."""
        if not 0 < self._left_count < len(self._names):
            return
        for left, right, distance in self._search(self._root, np.array([0])):
            if (is_match := distance < max_distance).any():
                yield {
                    "left_name": self._names.take(left[is_match]),
                    "right_name": self._names.take(right[is_match]),
                    "jaccard_dist": pa.array(distance[is_match]),
                }

    def _search(self, blocks: _PostingBlocks, block_ids: np.ndarray) -> Iterator[Pairs]:
        """Recursively split the given blocks where that is cheaper; compare the rest directly."""
        choices = np.minimum(blocks.slack + 1, self._ends[blocks.name] - blocks.cell)
        posting_counts = np.add.reduceat(choices, blocks.starts())
        max_savings = (
            blocks.lefts * blocks.rights - _COMPARISONS_PER_POSTING * posting_counts
        )
        try_split = ((max_savings > 0) & (posting_counts > 0))[block_ids]
        candidate_ids = block_ids[try_split]
        unsplit_ids = [block_ids[~try_split]]
        for batch in _iter_weighted_slices(posting_counts[candidate_ids]):
            parents = candidate_ids[batch]
            children, parent_idx = self._children(blocks, parents, choices)
            child_cost = np.bincount(
                parent_idx, children.lefts * children.rights, len(parents)
            )
            should_split = child_cost < max_savings[parents]
            unsplit_ids.append(parents[~should_split])
            yield from self._search(children, np.flatnonzero(should_split[parent_idx]))
        for a, b in self._close_sketches(blocks, np.concatenate(unsplit_ids)):
            yield from self._measure(blocks, a, b)

    def _children(
        self, blocks: _PostingBlocks, parents: np.ndarray, choices: np.ndarray
    ) -> tuple[_PostingBlocks, np.ndarray]:
        """Split each parent into one sub-block per next bigram present on both sides.

        Return the sub-blocks and, for each, the index of its parent in ``parents``.
        """
        counts = (blocks.lefts + blocks.rights)[parents]
        rows = _concat_ranges(blocks.starts()[parents], counts)
        key = np.repeat(np.arange(len(parents)) << _RANK_BITS + 1, counts)
        key |= blocks.name[rows] >= self._left_count
        choices = choices[rows]
        offset = _concat_ranges(blocks.cell[rows] + 1, choices)
        key = np.repeat(key, choices) | self._ranks[offset] << 1
        # Packing indices into the keys' low bits and sorting is several times faster than argsort.
        packed = np.sort(key << 32 | np.arange(len(key)))
        key = packed >> 32
        runs = _run_bounds(key)
        run_keys = key[runs[:-1]] >> 1
        lengths = np.diff(runs)
        matched_runs = np.flatnonzero(run_keys[:-1] == run_keys[1:])
        n_left = lengths[matched_runs]
        n_right = lengths[matched_runs + 1]

        order = (
            packed[_concat_ranges(runs[matched_runs], n_left + n_right)] & 0xFFFFFFFF
        )
        rows = np.repeat(rows, choices)[order]
        offset = offset[order]
        skips = (offset - blocks.cell[rows]).astype(np.int16) - 1
        last_skipped = np.where(
            skips > 0, self._ranks[offset - 1], blocks.last_skipped[rows]
        )
        slack = blocks.slack[rows] - skips
        children = _PostingBlocks(
            n_left, n_right, blocks.name[rows], offset, slack, last_skipped
        )
        return children, run_keys[matched_runs] >> _RANK_BITS

    def _close_sketches(
        self, blocks: _PostingBlocks, block_ids: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield posting pairs whose skips plus sketch Hamming distance fit the mismatch budget.

        Each left posting is compared with its block's right postings in fixed-width windows.
        """
        padding = (0, _WINDOW_SIZES[-1])
        suffixes = np.pad(self._rests[blocks.cell], padding)
        budgets = np.pad(self._allowed_past_slack[blocks.name] + blocks.slack, padding)
        widths = _WINDOW_SIZES[
            np.searchsorted(_WINDOW_SIZES[1:] * 2, blocks.rights[block_ids] * 3)
        ]
        for width in np.unique(widths):
            right_suffixes, right_budgets = (
                np.lib.stride_tricks.sliding_window_view(arr, width)
                for arr in (suffixes, budgets)
            )
            for a, first, end in _iter_windows(
                blocks, block_ids[widths == width], width
            ):
                is_candidate = np.empty((len(a), width), bool)
                for start in range(0, len(a), _PORTION // width):
                    batch = slice(start, start + _PORTION // width)
                    diff_bits = right_suffixes[first[batch]]
                    bound = right_budgets[first[batch]]
                    diff_bits ^= suffixes[a[batch], None]
                    bound += budgets[a[batch], None]
                    is_candidate[batch] = np.bitwise_count(diff_bits) <= bound
                window, offset = np.divmod(np.flatnonzero(is_candidate), width)
                b = first[window] + offset
                in_bounds = b < end[window]
                yield a[window[in_bounds]], b[in_bounds]

    def _measure(
        self, blocks: _PostingBlocks, a: np.ndarray, b: np.ndarray
    ) -> Iterator[Pairs]:
        """Yield name indices and Jaccard distances for pairs that skipped no shared bigram."""
        mask = blocks.last_skipped[a] != blocks.last_skipped[b]
        a, left, right = a[mask], blocks.name[a[mask]], blocks.name[b[mask]]
        sizes = self._sizes[left] + self._sizes[right]
        bits = (
            np.bitwise_count(word[left] ^ word[right]).astype(np.int16)
            for word in self._words
        )
        indices = np.flatnonzero(sum(bits) <= sizes * self._share)
        indices = indices[
            ~(self._is_guest[left[indices]] & self._is_guest[right[indices]])
        ]
        for batch in _iter_weighted_slices(sizes[indices]):
            rows = indices[batch]
            names, offset = left[rows], blocks.cell[a[rows]]
            merged = np.sort(
                np.concatenate([self._bigrams(names), self._bigrams(right[rows])])
            )
            shared = merged[1:][merged[1:] == merged[:-1]]
            pair = shared >> _RANK_BITS
            overlap = np.bincount(pair, minlength=len(rows))
            prefix_hits = np.bincount(
                pair, shared & _END <= self._ranks[offset][pair], len(rows)
            )
            position = np.minimum(offset - self._firsts[names], self._sizes[names])
            valid = prefix_hits == position - (
                self._full_slack[names] - blocks.slack[a[rows]]
            )
            yield names[valid], right[rows][valid], (
                1 - overlap / (sizes[rows] - overlap)
            )[valid]

    def _bigrams(self, names: np.ndarray) -> np.ndarray:
        """Return bigram ranks, each with its name's index in ``names`` packed in the high bits."""
        sizes = self._sizes[names]
        index_bits = np.repeat(
            np.arange(len(names), dtype=np.int32) << _RANK_BITS, sizes
        )
        return index_bits | self._ranks[_concat_ranges(self._firsts[names] + 1, sizes)]


def _encode(names: pa.Array, ranks: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return each name's set size and 256-bit sketch, and each token's rank and suffix sketch."""
    lengths = pc.binary_length(names).to_numpy() + 1
    text = f" {' '.join(names.to_pylist())} ".encode()
    tokens = ranks[np.ndarray(len(text) - 1, "<u2", text, strides=1)]
    tokens[np.cumsum(lengths) - 1] = _END
    tokens = np.sort(np.repeat(np.arange(len(names)) << _RANK_BITS, lengths) | tokens)
    tokens = tokens.astype(np.int16)[_run_bounds(tokens)[:-1]] & _END
    starts = np.flatnonzero(tokens == 0)
    ends = np.flatnonzero(tokens == _END)
    bits = np.uint64(1) << (tokens & 63).astype(np.uint64)
    bits[starts] = bits[ends] = 0
    words = [
        np.bitwise_xor.reduceat(bits * (tokens >> 6 & 3 == i), starts) for i in range(4)
    ]
    suffix_sketches = np.bitwise_xor.accumulate(bits)
    suffix_sketches ^= np.repeat(suffix_sketches[ends], ends - starts + 1)
    return ends - starts - 1, np.array(words), tokens, suffix_sketches


def _iter_windows(
    blocks: _PostingBlocks, ids: np.ndarray, width: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the left posting, first right posting and block end of each window, in batches."""
    starts = blocks.starts()[ids]
    lefts = blocks.lefts[ids]
    rights = blocks.rights[ids]
    a = _concat_ranges(starts, lefts)
    right_starts = np.repeat(starts + lefts, lefts)
    ends = np.repeat(starts + lefts + rights, lefts)
    counts = np.repeat(-(-rights // width), lefts)
    for batch in _iter_weighted_slices(counts * (width // _WINDOW_SIZES[0])):
        repeats = counts[batch]
        window_starts = np.repeat(
            right_starts[batch] - _start_offsets(repeats) * width, repeats
        )
        window_starts += np.arange(len(window_starts)) * width
        yield np.repeat(a[batch], repeats), window_starts, np.repeat(
            ends[batch], repeats
        )


def _start_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.cumsum(lengths) - lengths


def _concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    shifts = np.repeat(starts - _start_offsets(lengths), lengths)
    return shifts + np.arange(len(shifts))


def _run_bounds(values: np.ndarray) -> np.ndarray:
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def _iter_weighted_slices(weights: np.ndarray) -> Iterator[slice]:
    """Return consecutive slices whose total weight exceeds ``_PORTION`` by at most one element."""
    bounds = _run_bounds(_start_offsets(weights) // _PORTION).tolist()
    return map(slice, bounds, bounds[1:])
