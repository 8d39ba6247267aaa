"""Vectorized tokenization and code point extraction for batches of texts."""

import string
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from roomsift.llm.arrays import (
    GOLDEN_RATIO_64,
    to_binary_array,
    sizes_to_offsets,
    get_string_buffers,
    mix_bits,
    concat_ranges,
    runs,
    sliding_min,
)

SPACE = ord(" ")


def _build_translation_table(separators: str, lower_case: bool) -> bytes:
    table = bytes(SPACE if chr(byte) in separators else byte for byte in range(256))
    return table.lower() if lower_case else table


# Byte translation tables that define tokenization by mapping separators to spaces. Only A-Z is lowercased.
CASE_SENSITIVE = _build_translation_table(string.whitespace, lower_case=False)
LOWER_CASE = _build_translation_table(string.whitespace, lower_case=True)
ALPHANUMERIC = _build_translation_table(
    "".join(c for c in map(chr, range(128)) if not c.isalnum()), lower_case=True
)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of code points and the offsets of each text within it."""
    utf32_bytes = str(get_string_buffers(texts)[0], "utf-8").encode("utf-32-le")
    return np.frombuffer(utf32_bytes, "<u4"), sizes_to_offsets(
        pc.utf8_length(texts).to_numpy()
    )


@dataclass(frozen=True)
class Words:
    """A batch of tokenized texts, stored as UTF-8 ``data`` with one space after each word.

    ``edges`` holds the byte offsets of the words, and ``bounds`` holds the word offsets of the texts.
    """

    data: np.ndarray
    edges: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, translation_table: bytes) -> Self:
        """Tokenize texts on the separators defined by ``translation_table``."""
        raw, offsets = get_string_buffers(texts)
        data = np.frombuffer(
            np.insert(raw, offsets[1:], SPACE).tobytes().translate(translation_table),
            np.uint8,
        )
        is_space = data == SPACE
        is_extra_space = is_space.copy()
        is_extra_space[1:] &= is_space[:-1]
        dropped = np.flatnonzero(is_extra_space)
        offsets = offsets + np.arange(len(offsets))
        return cls._of_spaced(
            data[~is_extra_space] if len(dropped) else data,
            offsets - dropped.searchsorted(offsets),
        )

    @classmethod
    def of_phrases(cls, phrases: pa.Array) -> Self:
        """Build from normalized texts in which every word is already followed by one space."""
        return cls._of_spaced(*get_string_buffers(phrases))

    @classmethod
    def _of_spaced(cls, data: np.ndarray, text_offsets: np.ndarray) -> Self:
        word_offsets = np.concatenate([[0], np.flatnonzero(data == SPACE) + 1])
        return cls(data, word_offsets, word_offsets.searchsorted(text_offsets))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def strings(self) -> pa.Array:
        """Return every word, including its trailing space."""
        return to_binary_array(self.data, self.edges)

    def joined(self, indices: np.ndarray, row_offsets: np.ndarray) -> pa.Array:
        """Concatenate the words at ``indices``, with trailing spaces, into rows delimited by ``row_offsets``."""
        data, word_offsets = get_string_buffers(self.strings().take(indices))
        return to_binary_array(data, word_offsets[row_offsets])

    def phrases(self, starts: np.ndarray, sizes: np.ndarray) -> pa.Array:
        """Return spans of consecutive words, including trailing spaces."""
        return self.joined(concat_ranges(starts, sizes), sizes_to_offsets(sizes))

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of every word, processing eight bytes at a time."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        starts = self.edges[:-1]
        sizes = np.diff(self.edges)
        hashes = mix_bits(
            uint64_view[starts] & _LOW_BYTE_MASKS.take(sizes, mode="clip")
        )
        long_words = np.flatnonzero(sizes > 8)
        extra_lane_counts = (sizes[long_words] - 1) // 8
        word_indices = np.repeat(long_words, extra_lane_counts)
        lane_offsets = 8 * concat_ranges(1, extra_lane_counts)
        lanes = uint64_view[starts[word_indices] + lane_offsets] & _LOW_BYTE_MASKS.take(
            sizes[word_indices] - lane_offsets, mode="clip"
        )
        lanes = mix_bits(
            mix_bits(lanes) + lane_offsets.view(np.uint64) * GOLDEN_RATIO_64
        )
        hashes[long_words] = mix_bits(
            hashes[long_words]
            + np.add.reduceat(lanes, sizes_to_offsets(extra_lane_counts)[:-1])
        )
        return hashes

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of each sliding window of ``size`` words within a text."""
        counts = np.maximum(self.counts - size + 1, 0)
        return np.repeat(np.arange(len(counts)), counts), concat_ranges(
            self.bounds[:-1], counts
        )

    def minimiser_runs(
        self, ranks: np.ndarray, ngram_size: int, window_size: int
    ) -> tuple[np.ndarray, ...]:
        """Find runs of consecutive windows that share a minimiser (the lowest-ranked n-gram).

        ``ranks`` orders the n-grams of ``ngram_size`` words. For each run, return its text index,
        first word index, the number of words its windows cover, and the minimiser's rank.
        """
        text_indices, starts = self.windows(window_size)
        min_ranks = sliding_min(ranks, window_size - ngram_size + 1)[starts]
        run_starts, run_lengths = runs(text_indices, min_ranks)
        return (
            text_indices[run_starts],
            starts[run_starts],
            run_lengths + window_size - 1,
            min_ranks[run_starts],
        )
