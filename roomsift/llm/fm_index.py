"""A bidirectional FM-index over a word list (Lam et al., 2009), with vectorized batch search.

The words are concatenated into a circular text, each prefixed with a delimiter. A match is a pair
of equal-sized suffix array intervals, one for the text and one for its reverse. It is extended left
using the forward Burrows-Wheeler transform and right using the reverse one. The count of smaller
characters in one interval then determines the start of the other.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from roomsift.llm.arrays import sizes_to_offsets, runs
from roomsift.llm.words import code_points

DELIMITER = 0
LEFT, RIGHT = -1, 1

# Row indices of the match matrix, which has one column per match: the two interval starts, the
# interval size, the text position of the next character to match, and the query index.
FORWARD, REVERSE, SIZE, PLACE, SEARCH = range(5)


class _BurrowsWheelerTransform:
    """The BWT for one search ``direction``, stored as a wavelet matrix (Claude and Navarro, 2012)."""

    def __init__(self, letters: np.ndarray, direction: int) -> None:
        self._own, self._other = (
            (FORWARD, REVERSE) if direction == LEFT else (REVERSE, FORWARD)
        )
        self._levels = []
        for bit in reversed(range(int(letters.max()).bit_length())):
            is_clear = letters >> bit & 1 == 0
            self._levels.append((bit, sizes_to_offsets(is_clear).astype(np.int32)))
            letters = np.concatenate([letters[is_clear], letters[~is_clear]])
        # Equal characters are now contiguous, but still need a shift to reach their suffix array ranks.
        self._letters = letters
        self._shifts = sizes_to_offsets(np.bincount(letters)).astype(np.int32)
        starts = runs(letters)[0]
        self._shifts[letters[starts]] -= starts

    def extend(self, matches: np.ndarray, letters: np.ndarray) -> None:
        """Extend each match by one character, in place. Matches that cannot be extended get size 0."""
        start = matches[self._own]
        other_start = matches[self._other]
        size = matches[SIZE]
        for bit, zero_ranks in self._levels:
            is_set = letters >> bit & 1
            zeros_before = zero_ranks.take(start)
            zero_count = zero_ranks.take(start + size) - zeros_before
            other_start += is_set * zero_count
            start[:] = zeros_before + is_set * (
                zero_ranks[-1] + start - 2 * zeros_before
            )
            size[:] = zero_count + is_set * (size - 2 * zero_count)
        start += self._shifts.take(letters)

    def branch(self, matches: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all one-character extensions of the matches and the character each one adds."""
        for _, zero_ranks in self._levels:
            start, low, high = matches[self._own], matches.copy(), matches.copy()
            low[self._own] = zero_ranks.take(start)
            low[SIZE] = zero_ranks.take(start + matches[SIZE]) - low[self._own]
            high[self._own] += zero_ranks[-1] - low[self._own]
            high[self._other] += low[SIZE]
            high[SIZE] -= low[SIZE]
            matches = np.hstack(
                [child.compress(child[SIZE] > 0, axis=1) for child in (low, high)]
            )
        letters = self._letters.take(matches[self._own])
        matches[self._own] += self._shifts.take(letters)
        return matches, letters


class WordIndex:
    """An FM-index of distinct words, each identified by its position in the input list."""

    def __init__(self, words: pa.Array) -> None:
        codes, offsets = code_points(words)
        code_to_rank = np.cumsum(np.bincount(codes) > 0, dtype=np.int32)
        self._text = np.insert(code_to_rank[codes], offsets[:-1], DELIMITER)
        self._starts = offsets[:-1] + np.arange(1, len(offsets))
        self._lengths = np.diff(offsets)
        depth = int(self._lengths.max()) + 2
        reversed_text = self._text[::-1]
        suffix_array = _build_suffix_array(self._text, depth)
        self._word_at_rank = self._starts.searchsorted(suffix_array[: len(words)] + 1)
        self._sides = {
            LEFT: _BurrowsWheelerTransform(self._text[suffix_array - 1], LEFT),
            RIGHT: _BurrowsWheelerTransform(
                reversed_text[_build_suffix_array(reversed_text, depth) - 1], RIGHT
            ),
        }

    def near(
        self, words: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield (query ids, match ids) for words one edit from ``words`` at a position in ``[low, high)``.

        An edit substitutes a larger character or deletes the first of a run of equal characters.
        Two words at edit distance 1 are therefore linked by exactly one edit at one position.
        """
        first = self._starts[words] + low
        last = self._starts[words] + high - 1
        search_right = low >= self._lengths[words] - high
        for direction, mask, start, end in (
            (RIGHT, search_right, first, last),
            (LEFT, ~search_right, last, first),
        ):
            query_ids = words[mask]
            for matches in self._scheme(start[mask], end[mask], direction):
                yield query_ids[matches[SEARCH]], self._word_at_rank[matches[FORWARD]]

    def _scheme(
        self, start: np.ndarray, end: np.ndarray, direction: int
    ) -> Iterator[np.ndarray]:
        """Match exactly behind ``start``, then search in ``direction`` with one edit at or before ``end``."""
        exact = np.zeros((SEARCH + 1, len(start)), np.int32)
        exact[SIZE], exact[PLACE], exact[SEARCH] = (
            len(self._text),
            start - direction,
            np.arange(len(start)),
        )
        # Require two occurrences, since an exact match always includes the query word itself.
        exact = self._to_delimiter(exact, -direction, occurrences=2)
        exact[PLACE] = start[exact[SEARCH]]
        while exact.size:
            deletions = exact[
                :, self._text[exact[PLACE]] != self._text[exact[PLACE] - 1]
            ]
            branches, letters = self._sides[direction].branch(exact)
            expected = self._text[branches[PLACE]]
            edited = np.hstack([deletions, branches[:, letters > expected]])
            is_active = (
                (letters == expected)
                & (branches[SIZE] > 1)
                & (branches[PLACE] != end[branches[SEARCH]])
            )
            exact = branches.compress(is_active, axis=1)
            exact[PLACE] += direction
            edited[PLACE] += direction
            yield self._to_delimiter(edited, direction, occurrences=1)

    def _to_delimiter(
        self, matches: np.ndarray, direction: int, occurrences: int
    ) -> np.ndarray:
        """Extend matches through the word delimiter, keeping those with at least ``occurrences`` hits."""
        completed = [matches[:, :0]]
        while matches.size:
            letters = self._text.take(matches[PLACE], mode="wrap")
            self._sides[direction].extend(matches, letters)
            matches[PLACE] += direction
            has_enough_hits = matches[SIZE] >= occurrences
            completed.append(
                matches.compress(has_enough_hits & (letters == DELIMITER), axis=1)
            )
            matches = matches.compress(has_enough_hits & (letters != DELIMITER), axis=1)
        return np.hstack(completed)


def _build_suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Build a circular suffix array by prefix doubling, sorted on at least ``depth`` characters."""
    keys, prefix_length = text.astype(np.int64), 1
    while True:
        while prefix_length < depth and (bits := int(keys.max()).bit_length()) < 32:
            keys = keys << bits | np.roll(keys, -prefix_length)
            prefix_length = 2 * prefix_length
        order = np.argsort(keys)
        if prefix_length >= depth:
            return order
        keys[order] = sizes_to_offsets(np.diff(keys[order]) != 0)
