"""Suffix sorting with hash-based comparisons, used to find duplicate windows of text.

Only suffixes that start at anchors are sorted. A window's anchor is its minimizer, the substring
with the smallest hash, so equal windows have their anchors at the same offset. Two windows are
therefore equal if and only if the texts match far enough on both sides of their anchors.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd

from forgepulse.llm.arrays import Ragged, mix64, run_start_mask

# Polynomial hashes are computed modulo 2 ** 64, where any odd base has an inverse.
HASH_BASE = 0x9E3779B97F4A7C15
# The low bits of a minimizer key store its position, which limits the total text size per call.
POSITION_BITS = 26


@dataclass(frozen=True)
class Anchors:
    """Anchor positions in a buffer, with how many bytes their windows cover `before` and `after`.

    Only anchors in the same `bucket` can have equal windows.
    """

    bucket: np.ndarray
    place: np.ndarray
    before: np.ndarray
    after: np.ndarray

    def __getitem__(self, selection: np.ndarray) -> "Anchors":
        return Anchors(*(column[selection] for column in vars(self).values()))


class HashedText:
    """A byte buffer with precomputed polynomial hashes of all its prefixes."""

    def __init__(self, data: np.ndarray, base: int = HASH_BASE):
        self.data, self.base = data, base
        self.powers = _powers(base, len(data) + 1)
        self.prefixes = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.powers[:-1] * data, out=self.prefixes[1:])

    def substring_hashes(self, size: int) -> np.ndarray:
        hashes = self.prefixes[size:] - self.prefixes[:-size]
        hashes *= _powers(pow(self.base, -1, 2**64), len(hashes))
        return hashes

    def hashed_extension(
        self, a: np.ndarray, b: np.ndarray, limit: np.ndarray
    ) -> np.ndarray:
        """Return the longest common prefix (LCP) lengths at offsets `a` and `b`, up to `limit`.

        Uses binary search on the prefix hashes.
        """

        def hashes_match(a: np.ndarray, b: np.ndarray, size: np.ndarray) -> np.ndarray:
            hash_a, hash_b = (
                self.prefixes[pos + size] - self.prefixes[pos] for pos in (a, b)
            )
            return hash_a * self.powers[b] == hash_b * self.powers[a]

        lcp = limit.copy()
        mismatched = np.flatnonzero(~hashes_match(a, b, limit))
        a, b, low, high = (
            a[mismatched],
            b[mismatched],
            np.zeros_like(mismatched),
            limit[mismatched],
        )
        while (high - low > 1).any():
            mid = (low + high) // 2
            is_match = hashes_match(a, b, mid)
            low = np.where(is_match, mid, low)
            high = np.where(is_match, high, mid)
        lcp[mismatched] = low
        return lcp

    def exact_extension(
        self, a: np.ndarray, b: np.ndarray, limit: np.ndarray
    ) -> np.ndarray:
        """Like `hashed_extension`, but compare the raw bytes, eight at a time."""
        padded = np.append(self.data, np.zeros(8, np.uint8))
        words = np.ndarray(len(self.data) + 1, "<u8", padded, strides=1)
        lcp = np.zeros_like(limit)
        active = np.flatnonzero(limit)
        while len(active):
            diff_bits = words[a[active] + lcp[active]] ^ words[b[active] + lcp[active]]
            lcp[active] += (
                np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) // 8
            )
            active = active[(diff_bits == 0) & (lcp[active] < limit[active])]
        return np.minimum(lcp, limit)


def find_anchors(texts: Ragged, window_size: int) -> tuple[Anchors, np.ndarray]:
    """Return the anchors of all windows, in order, and the index of each anchor's text.

    Windows that cross a text boundary are excluded.
    """
    minimizer_size = max(window_size // 3, 1)
    num_windows = len(texts.values) - window_size + 1
    if num_windows <= 0:
        return Anchors(*np.zeros((4, 0), np.int64)), np.zeros(0, np.int64)
    hashes = HashedText(texts.values).substring_hashes(minimizer_size)
    keys = (
        (hashes * np.uint64(HASH_BASE)).view(np.int64) >> POSITION_BITS << POSITION_BITS
    )
    keys |= np.arange(len(keys))
    covered = 1
    num_candidates = window_size - minimizer_size + 1
    while step := min(covered, num_candidates - covered):
        keys = np.minimum(keys[:-step], keys[step:])
        covered += step

    stops = texts.offsets[1:] - window_size + 1
    is_run_start = run_start_mask(keys)
    for boundaries in (texts.offsets, stops):
        is_run_start[boundaries[(boundaries >= 0) & (boundaries < num_windows)]] = True
    first = np.flatnonzero(is_run_start)
    last = np.append(first[1:], num_windows) - 1
    pos = keys[first] & (2**POSITION_BITS - 1)
    text_index = np.searchsorted(texts.offsets, first, side="right") - 1
    in_bounds = first < stops[text_index]
    anchors = Anchors(
        mix64(hashes[pos]).view(np.int64), pos, pos - first, last + window_size - pos
    )
    return anchors[in_bounds], text_index[in_bounds]


def repeated_windows(
    data: np.ndarray, anchors: Anchors, window_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the span of each anchor's windows that duplicate those of an earlier entry in `anchors`.

    Returns `(start, end, is_new)`. The span is empty if none of the anchor's windows is a
    duplicate; `is_new` is true if at least one is not.
    """
    start = anchors.place.copy()
    end = anchors.place.copy()
    is_new = np.ones(len(start), bool)
    order = np.argsort(anchors.bucket, kind="stable")
    is_run_start = np.append(run_start_mask(anchors.bucket[order]), True)
    order = order[~(is_run_start[:-1] & is_run_start[1:])]
    if not len(order):
        return start, end, is_new

    shared = anchors[order]
    forward = sort_suffixes(HashedText(data), shared.bucket, shared.place, shared.after)
    reversed_pos = len(data) - shared.place
    backward = sort_suffixes(
        HashedText(data[::-1]), shared.bucket, reversed_pos, shared.before
    )
    min_offset = np.full(len(order), window_size)
    max_offset = np.zeros(len(order), np.int64)
    repeat_counts = np.zeros(len(order), np.int64)
    for offset in range(shared.before.max() + 1):
        active = np.flatnonzero(
            (shared.before >= offset) & (shared.after >= window_size - offset)
        )
        keys = forward.classes(active, window_size - offset) << 32 | backward.classes(
            active, offset
        )
        repeated = active[pd.Index(keys, copy=False).duplicated()]
        repeat_counts[repeated] += 1
        min_offset[repeated], max_offset[repeated] = (
            np.minimum(min_offset[repeated], offset),
            offset,
        )
    start[order] -= max_offset
    end[order] += window_size - min_offset
    is_new[order] = repeat_counts <= shared.before + shared.after - window_size
    return start, end, is_new


@dataclass(frozen=True)
class SuffixArray:
    """The `rank` of each suffix and the longest common prefix (LCP) array, `common`.

    `common` is indexed by rank and is -1 for the first suffix of each bucket.
    """

    rank: np.ndarray
    common: np.ndarray

    def classes(self, suffixes: np.ndarray, size: int) -> np.ndarray:
        """Return ids that group the suffixes by bucket and by their first `size` bytes."""
        return np.cumsum(self.common < size)[self.rank[suffixes]]


def sort_suffixes(
    text: HashedText, bucket: np.ndarray, start: np.ndarray, length: np.ndarray
) -> SuffixArray:
    """Sort the suffixes, truncated to `length`, within each run of equal `bucket`.

    The result is verified by comparing the bytes of adjacent suffixes. If a hash collision left
    any out of order, the sort is repeated with exact comparisons.
    """

    def compare(
        lcp_fn: Callable, i: np.ndarray, j: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        a = start[i]
        b = start[j]
        limit = np.minimum(length[i], length[j])
        lcp = lcp_fn(a, b, limit)
        byte_a, byte_b = (
            text.data[np.minimum(pos + lcp, len(text.data) - 1)] for pos in (a, b)
        )
        return lcp, np.where(lcp == limit, length[i] <= length[j], byte_a < byte_b)

    is_run_start = run_start_mask(bucket)
    non_first = np.flatnonzero(~is_run_start)
    lcp = np.full(len(start), -1)
    for lcp_fn in (text.hashed_extension, text.exact_extension):
        order = _mergesort(is_run_start, lambda i, j, fn=lcp_fn: compare(fn, i, j)[1])
        lcp[non_first], in_order = compare(
            text.exact_extension, order[non_first - 1], order[non_first]
        )
        if in_order.all():
            break
    return SuffixArray(np.argsort(order), lcp)


def _mergesort(is_run_start: np.ndarray, less_equal: Callable) -> np.ndarray:
    """Sort all runs at once with a bottom-up mergesort. Each right-half element is positioned by
    binary search in the left half, and the left-half elements fill the remaining slots.
    """
    order = np.arange(len(is_run_start))
    run_offset = order - np.maximum.accumulate(np.where(is_run_start, order, 0))
    width = 1
    while len(right := np.flatnonzero(run_offset & width)):
        right_offset = run_offset[right] % width
        left_start = right - right_offset - width
        # Runs of duplicates are already sorted, so check the end of the left half first.
        low = np.zeros_like(right)
        high = np.full_like(right, width)
        active, mid = np.arange(len(right)), high - 1
        while len(active):
            in_order = less_equal(order[left_start[active] + mid], order[right[active]])
            low[active[in_order]], high[active[~in_order]] = (
                mid[in_order] + 1,
                mid[~in_order],
            )
            active = active[low[active] < high[active]]
            mid = (low[active] + high[active]) // 2
        # The running maximum keeps this a permutation even if a hash collision corrupted a search.
        from_right = np.zeros(len(order), bool)
        from_right[np.maximum.accumulate(left_start + low) + right_offset] = True
        merged = np.empty_like(order)
        merged[from_right], merged[~from_right] = (
            order[right],
            order[run_offset & width == 0],
        )
        order, width = merged, 2 * width
    return order


def _powers(base: int, count: int) -> np.ndarray:
    low = np.cumprod(np.full(1024, base, np.uint64))
    high = np.cumprod(np.append(np.uint64(1), np.full(count // 1024, low[-1])))
    return np.outer(high, low).ravel()[:count]
