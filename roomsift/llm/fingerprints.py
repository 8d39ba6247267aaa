"""Document fingerprints from closed syncmers (Edgar, "Syncmers are more sensitive than minimizers", 2021).

A k-mer (k code points) is an anchor if its first or last s-mer has the minimum hash. Selection
depends only on the k-mer, so a passage has the same anchors in any context. Any k - s consecutive
k-mers include an anchor, so the anchors overlap and cover all but the ends of a text.

A fingerprint is a binary string of ``ANCHOR`` records in text order. A text too short to have an
anchor gets one whole-text record at position -1. An empty or null text has an empty fingerprint.
All operations are shuffle-free column expressions, so results do not depend on other columns, ids
or duplicate rows.
"""

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from roomsift.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    get_string_buffers,
    gram_hashes,
    mix_bits,
    offsets_to_row_indices,
    concat_ranges,
    runs,
    sliding_min,
    stable_argsort,
    to_struct_list_array,
)
from roomsift.llm.tasks import apply_text_udf, iter_slices
from roomsift.llm.words import code_points

ANCHOR = np.dtype([("position", "<i4"), ("hash", "<u4")])

MATCH_FIELDS = """
    fingerprint binary, likeness double,
    shared array<struct<start: int, other_start: int, length: int>>"""

Anchors = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class SyncmerConfig:
    """The k-mer and s-mer lengths. About 2 / (k - s + 1) of all k-mers are selected as anchors."""

    k: int = 16
    s: int = 4

    def __post_init__(self) -> None:
        if not 0 < self.s < self.k:
            raise ValueError(
                f"s must be between 0 and k, not {self.s} with k = {self.k}"
            )

    def anchors(self, texts: pa.Array) -> Anchors:
        """Return a flat array of ``ANCHOR`` records and each text's offsets into it."""
        codes, offsets = code_points(texts)
        char_hashes = mix_bits(codes + 1)
        smer_hashes = gram_hashes(char_hashes, self.s)
        minima = sliding_min(smer_hashes, self.k - self.s + 1)
        positions = np.flatnonzero(
            (smer_hashes[: len(minima)] == minima)
            | (smer_hashes[self.k - self.s :] == minima)
        )
        row_ids = offsets_to_row_indices(positions.searchsorted(offsets))
        in_bounds = positions + self.k <= offsets[row_ids + 1]
        positions = positions[in_bounds]
        row_ids = row_ids[in_bounds]

        records = np.empty(len(positions), ANCHOR)
        records["position"], records["hash"] = (
            positions - offsets[row_ids],
            gram_hashes(char_hashes, self.k)[positions],
        )
        counts = np.diff(positions.searchsorted(offsets))
        is_short = (counts == 0) & (np.diff(offsets) > 0)
        fallbacks = [
            (-1, zlib.crc32(text.encode()))
            for text in texts.filter(is_short).to_pylist()
        ]
        insert_at = sizes_to_offsets(counts)[:-1][is_short]
        all_records = np.insert(
            records.view(np.uint64),
            insert_at,
            np.array(fallbacks, ANCHOR).view(np.uint64),
        )
        return all_records.view(ANCHOR), sizes_to_offsets(counts + is_short)


def compute_fingerprint(
    text: Column | str, config: SyncmerConfig = SyncmerConfig()
) -> Column:
    """Compute the fingerprint of a text. Identical texts have identical fingerprints."""
    return apply_text_udf(
        lambda texts: {"it": to_binary_array(*config.anchors(texts))}, "it binary", text
    )["it"]


def compare_texts(
    text: Column | str, config: SyncmerConfig = SyncmerConfig(), **others: Column | str
) -> Column:
    """Return a struct with the text's ``fingerprint`` and a ``MATCH_FIELDS`` struct per name in ``others``.

    The n-th anchor with a given hash is paired with the n-th such anchor in the other text. A pair
    is valid if it has the same position in both texts, or the same shift as an adjacent pair.
    ``likeness`` is the fraction of both texts' anchors in valid pairs, or 1 for two empty texts.
    ``shared`` lists the spans covered by these anchors, in code points.
    """

    def compare_batch(texts: pa.Array, *other_texts: pa.Array) -> dict:
        anchors = config.anchors(texts)
        matches = [
            _build_match_array(anchors, config.anchors(other), config.k)
            for other in other_texts
        ]
        return {"fingerprint": to_binary_array(*anchors), **dict(zip(names, matches))}

    names = list(others)
    schema = ", ".join(
        ["fingerprint binary", *(f"`{name}` struct<{MATCH_FIELDS}>" for name in names)]
    )
    return apply_text_udf(compare_batch, schema, text, *others.values())


def compare_fingerprints(
    left: Column | str, right: Column | str, config: SyncmerConfig = SyncmerConfig()
) -> Column:
    """Compute ``likeness`` and ``shared`` (see ``compare_texts``) from fingerprints, treating null as empty."""

    def decode_anchors(fingerprints: pa.Array) -> Anchors:
        data, offsets = get_string_buffers(fingerprints)
        return data.view(ANCHOR), offsets // ANCHOR.itemsize

    @F.arrow_udf(f"struct<{MATCH_FIELDS}>")
    def compare_batch(*columns: pa.Array) -> pa.Array:
        chunks = (
            [decode_anchors(column[chunk]) for column in columns]
            for chunk in iter_slices(*columns)
        )
        return pa.concat_arrays(
            [_build_match_array(*pair, config.k) for pair in chunks]
        )

    return compare_batch(
        *(F.coalesce(column, F.lit(b"")) for column in (left, right))
    ).dropFields("fingerprint")


def _build_match_array(left: Anchors, right: Anchors, k: int) -> pa.Array:
    (left_records, left_offsets), (right_records, right_offsets) = left, right
    left_indices, right_indices = _pair_anchors(left, right)
    row_ids, positions = (
        offsets_to_row_indices(left_offsets)[left_indices],
        left_records["position"][left_indices],
    )
    shifts = right_records["position"][right_indices] - positions
    run_starts, run_lengths = runs(row_ids, shifts)
    is_valid = np.repeat((run_lengths > 1) | (shifts[run_starts] == 0), run_lengths)

    anchor_counts = np.diff(left_offsets) + np.diff(right_offsets)
    pair_counts = np.bincount(row_ids[is_valid], minlength=len(anchor_counts))
    similarity = np.where(
        anchor_counts > 0, 2 * pair_counts / np.maximum(anchor_counts, 1), 1.0
    )

    row_ids, positions, shifts = (
        column[is_valid & (positions >= 0)] for column in (row_ids, positions, shifts)
    )
    run_starts, run_lengths = runs(
        row_ids, shifts, np.cumsum(np.diff(positions, prepend=0) > k)
    )
    shared_spans = to_struct_list_array(
        row_ids[run_starts].searchsorted(np.arange(len(left_offsets))),
        start=positions[run_starts],
        other_start=positions[run_starts] + shifts[run_starts],
        length=positions[run_starts + run_lengths - 1] - positions[run_starts] + k,
    )
    columns = [to_binary_array(*right), pa.array(similarity), shared_spans]
    return pa.StructArray.from_arrays(columns, ["fingerprint", "likeness", "shared"])


def _pair_anchors(left: Anchors, right: Anchors) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted indices of the matched left anchors and the corresponding right indices."""
    key_offsets = sizes_to_offsets(np.maximum(np.diff(left[1]), np.diff(right[1])))

    def build_sorted_keys(
        records: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        order = stable_argsort(records["hash"])
        keys = records["hash"][order].astype(np.uint64) << 32
        keys |= np.repeat(key_offsets[:-1], np.diff(offsets))[order].view(np.uint64)
        return keys + concat_ranges(0, runs(keys)[1]).view(np.uint64), order

    (left_keys, left_order), (right_keys, right_order) = build_sorted_keys(
        *left
    ), build_sorted_keys(*right)
    right_indices = np.full(len(left_keys), -1)
    if len(right_keys):
        candidates = np.minimum(right_keys.searchsorted(left_keys), len(right_keys) - 1)
        is_match = right_keys[candidates] == left_keys
        right_indices[left_order[is_match]] = right_order[candidates[is_match]]
    left_indices = np.flatnonzero(right_indices >= 0)
    return left_indices, right_indices[left_indices]
