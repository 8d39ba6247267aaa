"""Test SimHash clustering against a bitwise reference implementation and all-pairs comparison."""

import re
from itertools import combinations
from random import Random

import numpy as np
import pytest
import xxhash

from roomsift.llm.near_copies import (
    drop_near_duplicates,
    cluster_near_duplicates,
    find_near_duplicate_pairs,
)
from tests.llm.corpus import make_corpus, given_documents, odd_documents, prose
from tests.support import assert_same_rows, physical_plan

ALL_BITS = 2**64 - 1


def signed(bits):
    return bits - (bits >> 63 << 64)


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle, seed=42).intdigest() for shingle in shingles], np.uint64
    )
    return signed(
        sum(
            1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
        )
    )


def near_pairs(fingerprints, max_distance):
    pairs = combinations(sorted(fingerprints), 2)
    return {
        (a, b) for a, b in pairs if ((a ^ b) & ALL_BITS).bit_count() <= max_distance
    }


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components.update(
                dict.fromkeys(
                    components[a] | components[b], components[a] | components[b]
                )
            )
    return components


def make_clustered_fingerprints():
    rng = Random(3)
    fingerprints = {0, ALL_BITS, 1 << 63}
    for size, bits in [(300, range(64)), (150, range(20, 44)), *[(6, range(64))] * 60]:
        cluster = [rng.getrandbits(64)]
        while len(cluster) < size:
            flip_mask = sum(1 << bit for bit in rng.sample(bits, rng.randint(1, 4)))
            cluster.append(rng.choice(cluster[:8]) ^ flip_mask)
        fingerprints.update(cluster)
    return set(map(signed, fingerprints))


@pytest.mark.parametrize("documents", [odd_documents, given_documents, list])
def test_clusters_match_brute_force(spark, documents):
    rows = [(doc_id, reference_simhash(text)) for doc_id, text in documents()]
    fingerprints = {fingerprint for _, fingerprint in rows}
    components = find_connected_components(fingerprints, near_pairs(fingerprints, 2))
    expected = [
        (
            doc_id,
            simhash,
            min(
                (
                    n
                    for n, other in rows
                    if other in components[simhash] and n is not None
                ),
                default=None,
            ),
        )
        for doc_id, simhash in rows
    ]
    assert_same_rows(
        cluster_near_duplicates(make_corpus(spark, documents())).collect(), expected
    )


@pytest.mark.parametrize(
    ("distance", "crowd"),
    [(2, 1000), (2, 3), (2, 0), (1, 3), (3, 3), (4, 1000), (0, 3)],
)
def test_pairs_yield_same_components_as_brute_force(crowded_spark, distance, crowd):
    fingerprints = make_clustered_fingerprints()
    df = crowded_spark.createDataFrame(list(zip(fingerprints)), "fingerprint long")
    pairs_df = find_near_duplicate_pairs(df, distance, crowd)
    actual = {tuple(sorted(pair)) for pair in pairs_df.collect()}
    expected = near_pairs(fingerprints, distance)
    assert actual == expected if crowd == 1000 else actual <= expected
    assert find_connected_components(fingerprints, actual) == find_connected_components(
        fingerprints, expected
    )
    assert "Cartesian" not in physical_plan(
        pairs_df
    ) and "NestedLoop" not in physical_plan(pairs_df)


def test_keeps_one_row_per_cluster(spark):
    text = prose(1, 3000)
    expected = [(2, text + " more"), (2, prose(2, 50)), (5, None), (None, prose(3, 50))]
    df = make_corpus(
        spark,
        [(7, text), (3, text.upper()), (None, text), (6, ""), *expected, *expected],
    )
    assert_same_rows(
        drop_near_duplicates(df).collect(), make_corpus(spark, expected).collect()
    )


def test_remaining_columns_break_ties_on_id_and_text(spark):
    df = make_corpus(
        spark, [(1, "same")] * 3 + [(2, "same")] * 2, lang=["zz", "aa", "mm", "a", "a"]
    )
    assert [(row.doc_id, row.lang) for row in drop_near_duplicates(df).collect()] == [
        (1, "aa")
    ]


def get_join_strategies(spark, join_key):
    """Return the join strategies used on ``join_key`` for a fingerprint table small enough to broadcast."""
    pairs_df = find_near_duplicate_pairs(
        spark.range(100, numPartitions=1).toDF("fingerprint")
    )
    pairs_df.collect()
    return re.findall(rf"(\w+Join) \[{join_key}#", physical_plan(pairs_df))


def test_variant_join_is_not_broadcast_for_small_input(spark):
    assert get_join_strategies(spark, "variant") == ["SortMergeJoin"]


def test_pattern_join_is_not_broadcast_for_small_input(spark):
    assert get_join_strategies(spark, "pattern") == ["SortMergeJoin"]
