"""Vectorised extraction of format and context-word features for candidate spans.

Counts and checksums are computed as differences of prefix sums over the texts, so overlapping
candidates cost only a few lookups each.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from typing import Self

import numpy as np

from roomsift.llm.arrays import sizes_to_offsets, row_hashes
from roomsift.llm.boosting import NUM_BINS
from roomsift.llm.candidates import (
    DIGIT,
    EDGE,
    PII_KINDS,
    LETTER,
    MAX_DIGIT_GROUPS,
    Candidates,
    TextBatch,
    find_runs,
)

# A candidate's context is the three words before it and the one after, within CONTEXT_WINDOW characters.
CONTEXT_WORD_OFFSETS = (-1, -2, -3, 0)
CONTEXT_WINDOW = 24

_TERM_BITS = 18

# Pseudocount that smooths each term towards the base rate, so that rare terms get little weight.
_PRIOR_COUNT = 10

# Each character is counted in its own byte of a single packed prefix sum.
_PUNCTUATION = " -./:+(["


@dataclass(frozen=True)
class ContextWeights:
    """Log-odds weights of hashed terms, scaled by 3, with a row per PII kind and a last row for any kind."""

    weights: np.ndarray

    @staticmethod
    def evidence(
        texts: TextBatch,
        candidates: Candidates,
        true_spans: Iterable[tuple[int, int, int]],
    ) -> dict:
        """Return each context term's weight index (``slot``) and label (``hit``), deduplicated per text."""
        char_labels = np.full(len(texts.codes), -1)
        for kind, start, end in sorted(true_spans):
            char_labels[start:end] = kind
        candidate_indices, _, terms = _hash_context_terms(texts, candidates)
        kind = candidates.kind[candidate_indices]
        start = candidates.start[candidate_indices]
        text_keys = texts.starts.searchsorted(start, "right") << 32
        targets = [
            (kind, char_labels[start] == kind),
            (len(PII_KINDS), char_labels[start] >= 0),
        ]
        observations = (
            np.unique(
                [
                    text_keys | (row << _TERM_BITS | terms) << 1 | hit
                    for row, hit in targets
                ]
            )
            & 0xFFFFFFFF
        )
        return {"slot": observations >> 1, "hit": observations & 1 == 1}

    @classmethod
    def from_counts(
        cls, slots: np.ndarray, hit_counts: np.ndarray, total_counts: np.ndarray
    ) -> Self:
        """Compute smoothed weights from aggregated ``evidence`` counts."""
        row = slots >> _TERM_BITS
        base_rate = (
            (np.bincount(row, hit_counts) + 1) / (np.bincount(row, total_counts) + 2)
        )[row]
        odds = (hit_counts + _PRIOR_COUNT * base_rate) / (
            total_counts - hit_counts + _PRIOR_COUNT * (1 - base_rate)
        )
        weights = np.zeros((len(PII_KINDS) + 1, 1 << _TERM_BITS), np.int8)
        weights.put(slots, np.rint(3 * np.log(odds * (1 - base_rate) / base_rate)))
        return cls(weights)

    def features(self, texts: TextBatch, candidates: Candidates) -> list[np.ndarray]:
        """Return context scores for each candidate's own kind and for any kind.

        Each set holds the nearest, maximum and minimum preceding-word score, and the following word's score.
        """
        candidate_indices, positions, terms = _hash_context_terms(texts, candidates)
        columns = []
        for row in (candidates.kind[candidate_indices], len(PII_KINDS)):
            scores = np.full(
                (len(CONTEXT_WORD_OFFSETS), len(candidates.kind)),
                NUM_BINS // 2,
                np.int8,
            )
            scores[positions, candidate_indices] += np.rint(
                self.weights[row, terms].mean(axis=0)
            ).astype(np.int8)
            columns += [
                scores[0],
                scores[:-1].max(axis=0),
                scores[:-1].min(axis=0),
                scores[-1],
            ]
        return columns


def features(
    texts: TextBatch, candidates: Candidates, context_weights: ContextWeights
) -> np.ndarray:
    """Build a row of integer features below ``NUM_BINS`` per candidate, starting with its one-hot kind."""
    kind, start, end, _ = candidates
    punct_counts = texts.table(
        lambda char: 1 << 8 * _PUNCTUATION.index(char) if char in _PUNCTUATION else 0,
        np.uint64,
    )
    punct_counts = punct_counts.take(texts.codes).cumsum()
    group_starts, group_ends = find_runs(
        (texts.classes == LETTER) | (texts.classes == DIGIT)
    )
    first_group = group_ends.searchsorted(start, "right")
    last_group = group_starts.searchsorted(end) - 1
    sizes = np.append(group_ends - group_starts, 0).clip(max=NUM_BINS).astype(np.uint8)
    group_sizes = np.stack(
        [
            sizes[np.minimum(first_group + offset, last_group)]
            for offset in range(MAX_DIGIT_GROUPS)
        ]
    )
    columns = [
        *(kind == kind_index for kind_index in range(len(PII_KINDS))),
        *_digit_features(texts, candidates),
        *(
            end - start,
            last_group - first_group + 1,
            *group_sizes[:2],
            sizes[last_group],
            group_sizes.min(axis=0),
            group_sizes.max(axis=0),
        ),
        *(punct_counts[end - 1] - punct_counts[start - 1])
        .view(np.uint8)
        .reshape(-1, 8)
        .T,
        *(texts.classes[position] for position in (start - 2, start - 1, end, end + 1)),
        *context_weights.features(texts, candidates),
    ]
    return np.stack(
        [column.clip(0, NUM_BINS - 1).astype(np.uint8) for column in columns], axis=1
    )


def _digit_features(texts: TextBatch, candidates: Candidates) -> list[np.ndarray]:
    """Return each candidate's validity flag, digit count, first digit, and year-like prefix and suffix flags."""
    is_digit = texts.classes == DIGIT
    digits = texts.table(
        lambda char: int(char) if char.isdecimal() else 0, np.int64
    ).take(texts.codes[is_digit])
    digits, digit_offsets = np.pad(digits, (0, 2)), sizes_to_offsets(is_digit)
    start = digit_offsets[candidates.start]
    end = digit_offsets[candidates.end]
    positions = np.arange(len(digits))

    # The Luhn check doubles every second digit from the end, so keep a prefix sum for each parity.
    doubled = 2 * digits - 9 * (digits > 4)
    luhn_sums = np.stack(
        [
            sizes_to_offsets(np.where(positions & 1 == parity, doubled, digits)) % 10
            for parity in (0, 1)
        ]
    )
    is_card = (candidates.kind == PII_KINDS.index("card")) & (
        luhn_sums[end & 1, end] == luhn_sums[end & 1, start]
    )
    weighted_sums = np.convolve(digits, np.arange(2, 14))[11:]
    id_checksum_matches = (11 - weighted_sums % 11) % 10 == digits.take(
        positions + 12, mode="clip"
    )
    is_national_id = (
        (candidates.kind == PII_KINDS.index("national_id"))
        & (end - start == 13)
        & id_checksum_matches[start]
    )
    is_year_start = np.isin(10 * digits + np.roll(digits, -1), (19, 20))
    is_valid = (candidates.well_formed == 1) | is_card | is_national_id
    boundary_features = (
        digits[start],
        is_year_start[start],
        is_year_start[np.maximum(end - 4, 0)],
    )
    return [
        is_valid,
        end - start,
        *(column * (end - start > 3) for column in boundary_features),
    ]


def _hash_context_terms(
    texts: TextBatch, candidates: Candidates
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each context word's candidate index, index in ``CONTEXT_WORD_OFFSETS``, and column of terms.

    The three terms hash the word's first three, first five and last three letters, which also works for
    scripts without spaces. A word separated from the candidate by more digits than in "ISBN-13" is
    assumed to belong to another value.
    """
    starts, ends = find_runs(texts.classes == LETTER)
    barrier_counts = np.cumsum(
        (texts.classes == DIGIT) + np.uint8(3) * (texts.classes == EDGE), dtype=np.int32
    )
    context_words = []
    for position, offset in enumerate(CONTEXT_WORD_OFFSETS):
        span_edges, word_edges = (
            (candidates.start - 1, ends - 1)
            if offset < 0
            else (candidates.end - 1, starts)
        )
        word_indices = word_edges.searchsorted(span_edges, "right") + offset
        candidate_indices = np.flatnonzero(
            (word_indices >= 0) & (word_indices < len(starts))
        )
        word_indices = word_indices[candidate_indices]
        span_edges = span_edges[candidate_indices]
        in_context = (abs(word_edges[word_indices] - span_edges) <= CONTEXT_WINDOW) & (
            abs(barrier_counts[word_edges[word_indices]] - barrier_counts[span_edges])
            < 3
        )
        context_words.append(
            np.stack(
                [candidate_indices, np.full(len(word_indices), position), word_indices]
            )[:, in_context]
        )
    candidate_indices, position, word_indices = np.hstack(context_words)

    lowercase_table = texts.table(lambda char: ord(char.lower()[0]), np.int64)
    start = starts[word_indices]
    length = ends[word_indices] - starts[word_indices]
    prefix = [
        lowercase_table[texts.codes.take(start + n, mode="clip")] * (n < length)
        for n in range(5)
    ]
    suffix = [
        lowercase_table[texts.codes[start + length - 1 - n]] * (n < length)
        for n in range(3)
    ]
    salt = 3 * (position == len(CONTEXT_WORD_OFFSETS) - 1)
    hashes = np.stack(
        [
            row_hashes([salt + n, *letters])
            for n, letters in enumerate([prefix[:3], prefix, suffix])
        ]
    )
    return candidate_indices, position, (hashes >> 64 - _TERM_BITS).view(np.int64)
