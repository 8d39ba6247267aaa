"""Test closed syncmer fingerprints and their positional matching."""

from collections import defaultdict, deque
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest

from roomsift.llm.arrays import gram_hashes, mix_bits
from roomsift.llm.fingerprints import (
    ANCHOR,
    SyncmerConfig,
    compare_texts,
    compare_fingerprints,
    compute_fingerprint,
)
from roomsift.sources.scratch import materialize
from tests.llm.corpus import make_corpus, odd_documents, prose
from tests.support import evaluate

K, S = SyncmerConfig().k, SyncmerConfig().s


def anchors(text):
    return SyncmerConfig().anchors(pa.array([text]))[0].tolist()


def substring_hash(text):
    return gram_hashes(
        mix_bits(np.array(list(map(ord, text)), np.uint32) + 1), len(text)
    )[0]


def reference_similarity(left, right):
    """Compute the similarity of two fingerprints by matching one anchor at a time."""
    left, right = (
        np.frombuffer(fingerprint, ANCHOR).tolist() for fingerprint in (left, right)
    )
    unmatched = defaultdict(deque)
    for position, value in right:
        unmatched[value].append(position)
    shifts = [
        unmatched[value].popleft() - position
        for position, value in left
        if unmatched[value]
    ]
    num_matches = sum(
        size
        for shift, run in groupby(shifts)
        if (size := len(list(run))) > 1 or shift == 0
    )
    return 2 * num_matches / (len(left) + len(right)) if left or right else 1


def compare_pairs(spark, pairs):
    other_texts = pa.array([other for _, other in pairs], pa.string())
    pairs_df = make_corpus(
        spark, enumerate(text for text, _ in pairs), other=other_texts
    )
    return [
        row[1]
        for row in sorted(
            pairs_df.select("doc_id", compare_texts("text", it="other").it).collect()
        )
    ]


def test_anchors_are_kmers_with_minimum_smer_at_either_end():
    text = prose(1, 60, "bb") + " \U0001f600" + "a" * 30
    smer_hashes = [substring_hash(text[n : n + S]) for n in range(len(text) - S + 1)]
    assert anchors(text) == [
        (n, substring_hash(text[n : n + K]))
        for n in range(len(text) - K + 1)
        if min(smer_hashes[n : n + K - S + 1])
        in (smer_hashes[n], smer_hashes[n + K - S])
    ]


def test_anchors_are_context_independent_with_bounded_gaps():
    passage, prefix = prose(2, 300), prose(3, 7)
    passage_anchors = anchors(passage)
    assert {(pos + len(prefix), value) for pos, value in passage_anchors} <= set(
        anchors(prefix + passage + "zzz")
    )
    assert np.diff([pos for pos, _ in passage_anchors]).max() <= K - S


def test_fingerprints_depend_only_on_text(spark):
    actual = evaluate(
        spark, compute_fingerprint("text"), {text for _, text in odd_documents()}
    )
    assert all(
        np.frombuffer(value, ANCHOR).tolist() == anchors(text or "")
        for text, value in actual.items()
    )
    assert actual[None] == actual[""] == b"" and np.frombuffer(actual["One"], ANCHOR)[
        "position"
    ] == [-1]


def test_similarity_approximates_overlap_fraction(spark):
    text, other = prose(4, 400), prose(5, 400, "bb")
    quarter = len(text) // 4
    pairs = [
        (text, text[:-quarter] + other[:quarter]),
        (text, other),
        (text, None),
        ("short", "shirt"),
    ]
    assert [match.likeness for match in compare_pairs(spark, pairs)] == [
        pytest.approx(0.75, abs=0.04),
        0,
        0,
        0,
    ]


def test_identical_texts_have_similarity_one(spark):
    pairs = [(None, ""), *((text, text) for _, text in odd_documents())]
    assert {match.likeness for match in compare_pairs(spark, pairs)} == {1}


def test_moved_passages_are_located_in_both_texts(spark):
    first, second = prose(6, 50), prose(7, 50, "bb")
    text, other = f"{first}|{second}", f"0123456789{second}#{first}"
    (match,) = compare_pairs(spark, [(text, other)])
    passages = [text[start : start + length] for start, _, length in match.shared]
    assert passages == [
        other[start : start + length] for _, start, length in match.shared
    ]
    assert len(passages) == 2 and sum(map(len, passages)) >= len(first + second) - 4 * (
        K - S
    )


def test_stored_fingerprint_comparison_matches_text_comparison(spark):
    texts = [text for _, text in odd_documents()]
    pairs = [
        *zip(texts, texts[1:]),
        *((text, text and f"new {text[::-1][:90]} {text}") for text in texts),
    ]
    pairs_df = make_corpus(
        spark, enumerate(text for text, _ in pairs), other=[other for _, other in pairs]
    )
    stored_df = materialize(
        pairs_df.select(
            "doc_id",
            *(compute_fingerprint(name).alias(name) for name in ("text", "other")),
        )
    )
    actual = sorted(
        stored_df.withColumn("match", compare_fingerprints("text", "other")).collect()
    )
    assert [row.match for row in actual] == [
        match[1:] for match in compare_pairs(spark, pairs)
    ]
    assert [row.match.likeness for row in actual] == [
        reference_similarity(row.text, row.other) for row in actual
    ]


def test_handles_empty_table_and_rejects_invalid_sizes(spark):
    assert compare_pairs(spark, []) == []
    with pytest.raises(ValueError):
        SyncmerConfig(k=4, s=4)
