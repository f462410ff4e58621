"""Suffix sorting with mergesort, using prefix hashes for logarithmic-time comparisons."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from shelfcast.llm.arrays import find_equal_runs, concat_ranges

# Odd bases for the polynomial hashes. Later bases are fallbacks, used only after a collision.
BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93)


class PrefixHashes:
    """Polynomial prefix hashes (modulo 2**64) for hashing any substring of a byte array."""

    def __init__(self, data: np.ndarray, base: int = BASES[0]):
        self.data = data
        self._inverse_powers = _compute_powers(pow(base, -1, 2**64), len(data) + 1)
        self._prefixes = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(
            data * _compute_powers(base, len(data) + 1)[1:], out=self._prefixes[1:]
        )

    def of(self, starts: np.ndarray, length: int) -> np.ndarray:
        """Return the hashes of the `length`-byte substrings at `starts`."""
        sums = self._prefixes[starts + length] - self._prefixes[starts]
        return sums * self._inverse_powers[starts]

    def of_all(self, length: int) -> np.ndarray:
        """Return the rolling hash of every `length`-byte substring, from left to right."""
        return (
            self._prefixes[length:] - self._prefixes[:-length]
        ) * self._inverse_powers[:-length]

    def common_extension(
        self, left: np.ndarray, right: np.ndarray, limit: int
    ) -> np.ndarray:
        """Binary search for each suffix pair's longest common prefix (LCP) length, up to `limit`."""
        prefixes = self._prefixes
        left_base = prefixes[left]
        left_scale = self._inverse_powers[left]
        right_base = prefixes[right]
        right_scale = self._inverse_powers[right]
        lcp = np.zeros(len(left), np.int64)
        while limit:
            step = (limit + 1) // 2
            mid = lcp + step
            left_hash = (prefixes[left + mid] - left_base) * left_scale
            lcp += step * (
                left_hash == (prefixes[right + mid] - right_base) * right_scale
            )
            limit -= step
        return lcp

    def in_order(self, left: np.ndarray, right: np.ndarray, depth: int) -> np.ndarray:
        """Return whether the `depth` bytes at `left` are lexicographically <= those at `right`."""
        is_ordered = self.of(left, depth) == self.of(right, depth)
        unequal = np.flatnonzero(~is_ordered)
        left, right = left[unequal], right[unequal]
        lcp = self.common_extension(left, right, depth - 1)
        is_ordered[unequal] = self.data[left + lcp] <= self.data[right + lcp]
        return is_ordered


def sort_suffixes(
    data: np.ndarray,
    suffixes: np.ndarray,
    group_keys: np.ndarray,
    depth: int,
    bases: Sequence[int] = BASES,
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes within each run of equal `group_keys` by their first `depth` bytes.

    Returns the sort permutation and a mask of sorted suffixes that equal their predecessor.
    Adjacent suffixes are verified byte by byte, so hash collisions cannot corrupt the result. A
    failed check retries with the next base, falling back to a bytewise sort if none remain.
    """
    prefixes = sliding_window_view(data, depth)[suffixes].view(f"S{depth}").ravel()
    same_group = group_keys[1:] == group_keys[:-1]
    starts, sizes = find_equal_runs(group_keys)
    for base in bases:
        order = _mergesort(PrefixHashes(data, base), suffixes, starts, sizes, depth)
        ordered = prefixes[order]
        if not (same_group & (ordered[1:] < ordered[:-1])).any():
            break
    else:
        order = np.lexsort((prefixes, np.repeat(starts, sizes)))
        ordered = prefixes[order]
    return order, np.concatenate(([False], same_group & (ordered[1:] == ordered[:-1])))


def _mergesort(
    hashes: PrefixHashes,
    suffixes: np.ndarray,
    starts: np.ndarray,
    sizes: np.ndarray,
    depth: int,
) -> np.ndarray:
    """Run a bottom-up mergesort, vectorized across all groups.

    Each merge binary searches the left half for the insertion point of every right-half suffix,
    then fills the remaining positions with the left-half suffixes in order.
    """
    order = np.arange(len(suffixes))
    width = 1
    while (unsorted := sizes > width).any():
        starts, sizes = starts[unsorted], sizes[unsorted]
        positions = concat_ranges(starts, sizes)
        pair_offset = (positions - np.repeat(starts, sizes)) & (2 * width - 1)
        is_right = pair_offset >= width
        right = order[positions[is_right]]
        left = order[positions[~is_right]]
        right_suffixes = suffixes[right]
        current = suffixes[order]
        pair_start = (positions - pair_offset)[is_right]
        ranks = np.zeros(len(right), np.int64)
        remaining = width
        while remaining:
            step = (remaining + 1) // 2
            ranks += step * hashes.in_order(
                current[pair_start + ranks + step - 1], right_suffixes, depth
            )
            remaining -= step
        occupied = np.zeros(len(positions), bool)
        occupied[np.flatnonzero(is_right) - width + ranks] = True
        if np.count_nonzero(occupied) == len(
            right
        ):  # Positions conflict only on a hash collision.
            order[positions[occupied]], order[positions[~occupied]] = right, left
        width *= 2
    return order


def _compute_powers(base: int, count: int) -> np.ndarray:
    powers = np.ones(count, np.uint64)
    filled = 1
    while filled < count:
        step = min(filled, count - filled)
        np.multiply(
            powers[:step],
            np.uint64(pow(base, filled, 2**64)),
            out=powers[filled:][:step],
        )
        filled += step
    return powers
