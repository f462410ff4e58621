"""An FM-index (Ferragina and Manzini 2000) over integer symbols, with batched phrase queries."""

from __future__ import annotations

import numpy as np

from shelfcast.llm.arrays import find_equal_runs, lengths_to_offsets

SAMPLE_RATE = 16


class BitVector:
    """A packed bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.zeros(len(bits) // 64 * 8 + 8, np.uint8)
        packed[: (len(bits) + 7) // 8] = np.packbits(bits, bitorder="little")
        self._words = packed.view("<u8")
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._words))

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1
        ) == 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        word_indices = positions >> 6
        mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - 1
        return self._ones_before[word_indices] + np.bitwise_count(
            self._words[word_indices] & mask
        )


class WaveletTree:
    """A wavelet tree that answers symbol rank queries with one bit-vector rank per level.

    Each level is stored as a single bit vector, with all left children before all right children,
    so the tree needs no pointers.
    """

    def __init__(self, symbols: np.ndarray, alphabet: int):
        self._levels = []
        for bit in reversed(range(max(1, (alphabet - 1).bit_length()))):
            is_right = symbols & (1 << bit) != 0
            left_children = symbols.compress(~is_right)
            self._levels.append((bit, BitVector(is_right), len(left_children)))
            symbols = np.concatenate((left_children, symbols.compress(is_right)))
        self._leaf_starts = self._descend(
            np.arange(alphabet), np.zeros(alphabet, np.int64)
        )

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of each symbol before the corresponding position."""
        return self._descend(symbols, positions) - self._leaf_starts[symbols]

    def symbols_and_ranks(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol at each position and its number of earlier occurrences."""
        symbols = np.zeros(len(positions), np.int64)
        for _, bits, n_left in self._levels:
            is_right = bits[positions]
            n_ones = bits.rank(positions)
            symbols = symbols << 1 | is_right
            positions = np.where(is_right, n_left + n_ones, positions - n_ones)
        return symbols, positions - self._leaf_starts[symbols]

    def _descend(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        for bit, bits, n_left in self._levels:
            n_ones = bits.rank(positions)
            positions = np.where(
                symbols >> bit & 1, n_left + n_ones, positions - n_ones
            )
        return positions


class FmIndex:
    """A full-text index of `text`, whose symbols must be in `range(1, alphabet)`.

    Only the Burrows-Wheeler transform and every `sample_rate`-th suffix position are stored.
    """

    def __init__(self, text: np.ndarray, alphabet: int, sample_rate: int = SAMPLE_RATE):
        text = np.append(text, 0).astype(np.int32)
        suffix_array = build_suffix_array(text)
        self._size = len(text)
        self._smaller = lengths_to_offsets(np.bincount(text, minlength=alphabet))
        self._transform = WaveletTree(text[suffix_array - 1], alphabet)
        is_sampled = suffix_array % sample_rate == 0
        self._is_sampled = BitVector(is_sampled)
        self._samples = suffix_array[is_sampled]

    def search(
        self, symbols: np.ndarray, ends: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a backward search for each phrase `symbols[end - length : end]`.

        Returns each phrase's first matching suffix array row and its number of matches.
        """
        low = np.zeros(len(ends), np.int64)
        high = np.full(len(ends), self._size)
        active = np.arange(len(ends))
        for n_matched in range(lengths.max(initial=0)):
            active = active[
                (lengths[active] > n_matched) & (low[active] < high[active])
            ]
            next_symbols = symbols[ends[active] - 1 - n_matched]
            for bound in (low, high):
                bound[active] = self._smaller[next_symbols] + self._transform.rank(
                    next_symbols, bound[active]
                )
        return low, high - low

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each row's suffix by LF-mapping back to the nearest sample."""
        positions = np.zeros(len(rows), np.int64)
        pending, steps = np.arange(len(rows)), 0
        while len(pending):
            is_sampled = self._is_sampled[rows]
            samples = self._samples[self._is_sampled.rank(rows[is_sampled])]
            positions[pending[is_sampled]] = samples + steps
            symbols, ranks = self._transform.symbols_and_ranks(rows[~is_sampled])
            pending = pending[~is_sampled]
            rows = self._smaller[symbols] + ranks
            steps = steps + 1
        return positions


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. `text` must end with a unique 0 sentinel."""
    suffix_array = np.arange(len(text))
    ranks = text.astype(np.int64)
    tied_rows, prefix_length = np.arange(len(text)), 1
    while len(tied_rows):
        suffixes = suffix_array[tied_rows]
        keys = ranks[suffixes] << 32 | ranks.take(suffixes + prefix_length, mode="clip")
        sort_order = np.argsort(keys)
        suffix_array[tied_rows] = suffixes = suffixes[sort_order]
        run_starts, run_lengths = find_equal_runs(keys[sort_order])
        ranks[suffixes] = np.repeat(tied_rows[run_starts], run_lengths)
        tied_rows = tied_rows[np.repeat(run_lengths > 1, run_lengths)]
        prefix_length = 2 * prefix_length
    return suffix_array
