"""Streaming Viterbi segmentation of characters into the pieces of a SentencePiece vocabulary.

Each boundary stores a backpointer: the last piece of the best path that ends there. Piece length is
bounded, so only the most recent boundaries can still be extended. Once their paths converge on one
boundary, the pieces before it are final and are emitted.

The best path depends on the model type. Unigram scores are log-probabilities, so the path with the
highest sum is chosen. BPE scores only rank merges, so they determine the valid transitions instead:
the BPE segmentation is the unique path on which no two adjacent pieces would have merged across
their boundary (Berglund and van der Merwe 2023).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence

UNKNOWN = -1

# Unigram penalty for an out-of-vocabulary character, subtracted from the lowest piece score.
_UNKNOWN_PENALTY = 10.0
_CACHE_SIZE = 2**19


class ViterbiEncoder:
    """Streaming encoder for the piece-to-id mapping `ids`, with `scores` indexed by piece id."""

    def __init__(self, ids: Mapping[str, int], scores: Sequence[float], is_bpe: bool):
        self._ids = ids
        self._scores = scores
        self._is_bpe = is_bpe
        self._texts = {piece_id: piece for piece, piece_id in ids.items()}
        self._longest = max(map(len, ids))
        self._unknown_score = (
            min(scores[piece_id] for piece_id in ids.values()) - _UNKNOWN_PENALTY
        )
        self._prefixes = {piece[:end] for piece in ids for end in range(len(piece) + 1)}
        self._states: dict[str, tuple[str, dict, list[tuple[int, int]]]] = {}
        self._edges: dict[int, tuple[list, list]] = {}
        self._transitions: dict[int, bool] = {}

    def segment(self, characters: Iterable[str]) -> Iterator[list[tuple[int, int]]]:
        """Yield the best path's pieces as lists of (id, length) pairs as they become final.

        Characters not covered by any piece get the id `UNKNOWN`.
        """
        # Backpointers and path scores for each boundary from the last committed one, inclusive.
        backpointers, path_scores = [(UNKNOWN, 0)], [0.0]
        transitions = self._transitions
        is_bpe = self._is_bpe
        vocab_size = len(self._scores)
        window, next_states, _ = self._state("")
        next_check = self._longest
        for character in characters:
            state = next_states.get(character) or self._advance(
                window, next_states, character
            )
            window, next_states, matches = state
            if is_bpe:
                for backpointer in matches:
                    prev_id = backpointers[-backpointer[1]][0]
                    if prev_id == UNKNOWN:
                        break
                    allowed = transitions.get(prev_id * vocab_size + backpointer[0])
                    if allowed or (
                        allowed is None and self._may_follow(prev_id, backpointer[0])
                    ):
                        break
                else:
                    backpointer = (UNKNOWN, 1)
            else:
                backpointer = self._likeliest(matches, path_scores)
            backpointers.append(backpointer)

            if len(backpointers) > next_check:
                if convergence_point := _find_convergence_point(
                    backpointers, len(window)
                ):
                    yield _path(backpointers, convergence_point)
                    del (
                        backpointers[:convergence_point],
                        path_scores[:convergence_point],
                    )
                # Paths through periodic text can be slow to converge, so back off between checks.
                next_check = len(backpointers) + max(
                    self._longest, len(backpointers) // 2
                )
        yield _path(backpointers, len(backpointers) - 1)

    def _state(self, window: str) -> tuple[str, dict, list[tuple[int, int]]]:
        """Return the cached state: the window, its next states and its suffix pieces, longest first."""
        if window not in self._states:
            suffixes = (window[start:] for start in range(len(window)))
            matches = [
                (self._ids[piece], len(piece))
                for piece in suffixes
                if piece in self._ids
            ]
            self._states[window] = (window, {}, matches)
        return self._states[window]

    def _advance(self, window: str, next_states: dict, character: str) -> tuple:
        """Return the next state, whose window is the longest input suffix that is a piece prefix."""
        window += character
        while window not in self._prefixes:
            window = window[1:]
        state = self._state(window)
        if len(next_states) < 256:
            next_states[character] = state
        return state

    def _likeliest(
        self, matches: list[tuple[int, int]], path_scores: list[float]
    ) -> tuple[int, int]:
        scores = self._scores
        candidates = [
            (path_scores[-length] + scores[piece_id], length, piece_id)
            for piece_id, length in matches
        ]
        if not matches or matches[-1][1] > 1:
            candidates.append((path_scores[-1] + self._unknown_score, 1, UNKNOWN))
        best_score, length, piece_id = max(candidates)
        path_scores.append(best_score)
        return piece_id, length

    def _may_follow(self, left_id: int, right_id: int) -> bool:
        """Check whether applying BPE merges to the concatenated pieces yields the same two pieces.

        Each side merges independently unless a cross-boundary merge outranks both sides' next merges.
        """
        left_history = iter(self._history(left_id)[1])
        right_history = iter(self._history(right_id)[0])
        (left_symbol, left_score), (right_symbol, right_score) = next(
            left_history
        ), next(right_history)
        while True:
            merged_id = self._ids.get(left_symbol + right_symbol)
            if (
                merged_id is not None
                and left_score < self._scores[merged_id] >= right_score
            ):
                allowed = False
                break
            if left_score == right_score == float("-inf"):
                allowed = True
                break
            if left_score >= right_score:
                left_symbol, left_score = next(left_history)
            else:
                right_symbol, right_score = next(right_history)
        if len(self._transitions) >= _CACHE_SIZE:
            self._transitions.clear()
        self._transitions[left_id * len(self._scores) + right_id] = allowed
        return allowed

    def _history(self, piece_id: int) -> tuple[list, list]:
        """Return a piece's first and last symbols before each merge, with that merge's score."""
        if piece_id not in self._edges:
            symbols = list(self._texts[piece_id])
            first_symbols = []
            last_symbols = []
            while True:
                pairs = enumerate(
                    map(self._ids.get, map(str.__add__, symbols, symbols[1:]))
                )
                merges = [
                    (self._scores[pair_id], -index)
                    for index, pair_id in pairs
                    if pair_id is not None
                ]
                score, negated_index = max(merges, default=(float("-inf"), 0))
                first_symbols.append((symbols[0], score))
                last_symbols.append((symbols[-1], score))
                if not merges:
                    break
                symbols[-negated_index] += symbols.pop(1 - negated_index)
            self._edges[piece_id] = first_symbols, last_symbols
        return self._edges[piece_id]


def _find_convergence_point(
    backpointers: list[tuple[int, int]], window_size: int
) -> int:
    """Return the latest boundary shared by all paths that can still be extended."""
    last_boundary = len(backpointers) - 1
    active_boundaries = set(range(last_boundary - window_size, last_boundary + 1))
    while len(active_boundaries) > 1:
        boundary = max(active_boundaries)
        active_boundaries.remove(boundary)
        active_boundaries.add(boundary - backpointers[boundary][1])
    return active_boundaries.pop()


def _path(backpointers: list[tuple[int, int]], boundary: int) -> list[tuple[int, int]]:
    path = []
    while boundary:
        path.append(backpointer := backpointers[boundary])
        boundary -= backpointer[1]
    path.reverse()
    return path
