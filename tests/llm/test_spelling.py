"""Tests for spelling variant grouping against a brute-force reference. All misspellings are synthetic."""

import re
from collections import Counter
from itertools import combinations
from os.path import commonprefix
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from roomsift.llm import spelling
from roomsift.llm.fm_index import WordIndex
from roomsift.llm.spelling import group_variants, extract_words
from tests.llm.corpus import make_corpus, odd_documents
from tests.support import assert_same_rows, values


def are_neighbors(word, other):
    prefix_length = len(commonprefix([word, other]))
    word = word[prefix_length:]
    other = other[prefix_length:]
    return word != other and (
        word[1:] == other[1:] or word[1:] == other or word == other[1:]
    )


def reference_groups(words, min_length=7, min_count=2, form_ratio=10):
    counts = Counter(word for word in words if word and len(word) >= min_length)
    counts = {word: n for word, n in counts.items() if n >= min_count}
    alphabet = set("".join(counts))
    forms = {}
    neighbors = {word: set() for word in counts}
    for word in counts:
        for candidate in (
            word[:i] + char + word[i + 1 :]
            for i in range(len(word))
            for char in ["", *alphabet]
        ):
            if candidate in counts and candidate != word:
                neighbors[word].add(candidate)
                neighbors[candidate].add(word)
    for word, n in counts.items():
        top_neighbor = min(
            neighbors[word],
            key=lambda neighbor: (-counts[neighbor], neighbor),
            default=None,
        )
        forms[word] = (
            top_neighbor
            if top_neighbor and counts[top_neighbor] >= form_ratio * n
            else None
        )

    def find_root(word):
        return find_root(forms[word]) if forms[word] else word

    return [
        (w, form, find_root(w), counts[w], len(neighbors[w]), counts.get(form))
        for w, form in forms.items()
    ]


def reference_words(text):
    return [
        token.encode().lower().decode()
        for token in re.findall("[A-Za-zÀ-ÿ]+", text or "")
    ]


def table(spark, words):
    return spark.createDataFrame(
        pa.table({"word": pa.array(words, pa.string())})
    ).selectExpr("*", "1 AS n")


def generate_random_words(seed, alphabet, count, max_length):
    rng = Random(seed)
    return sorted(
        {
            "".join(rng.choices(alphabet, k=rng.randint(1, max_length)))
            for _ in range(count)
        }
    )


@pytest.mark.parametrize(
    ("alphabet", "longest"), [("a", 9), ("ab", 12), ("abcé\0ห\U0001f600", 4)]
)
def test_index_finds_each_neighbor_pair_exactly_once(alphabet, longest):
    words = generate_random_words(1, alphabet, 900, longest)
    lengths = np.array(list(map(len, words)))
    indices = np.arange(len(words))
    queries = np.hstack(
        [[indices, 0 * lengths, lengths // 2], [indices, lengths // 2, lengths]]
    )
    matches = WordIndex(pa.array(words)).near(*queries[:, queries[1] < queries[2]])
    pairs = sorted(tuple(sorted(pair)) for columns in matches for pair in zip(*columns))
    assert pairs == [
        (a, b) for a, b in combinations(indices, 2) if are_neighbors(words[a], words[b])
    ]


@pytest.mark.parametrize(
    ("session", "shard_letters"), [("spark", 1 << 20), ("crowded_spark", 3000)]
)
def test_groups_match_brute_force_with_skewed_prefixes(request, session, shard_letters):
    rng = Random(2)
    vocabulary = generate_random_words(2, "ab￮\U0001f600", 2500, 6)
    vocabulary += ["samestart" + word for word in vocabulary[::2]]
    words = [None, ""] * 2 + [
        word for word in vocabulary for _ in range(rng.choice([1, 2, 2, 6, 18, 54]))
    ]
    variants_df = group_variants(
        table(request.getfixturevalue(session), words), 1, 2, 3, shard_letters
    )
    assert_same_rows(variants_df.collect(), reference_groups(words, 1, 2, 3))


def test_shard_size_is_bounded_when_all_words_share_a_prefix(spark):
    words = [
        "samestart" + word for word in generate_random_words(3, "abcdefgh", 1500, 4)
    ]
    shards_df = spelling._shard_vocabulary(
        table(spark, words), len("".join(words)), 2000
    )
    partition_sizes_df = shards_df.groupBy(F.spark_partition_id()).agg(
        F.sum(F.length("word")).alias("letters")
    )
    assert max(values(partition_sizes_df, "letters")) <= 4000


def test_forms_resolve_to_root_and_ties_break_lexicographically(spark):
    chain = {"spelling" + "s" * n: 2 ** (11 - n) for n in range(11)}
    counts = Counter({**chain, "tiedword": 2, "tiedwore": 4, "tiedwork": 4})
    rows = group_variants(table(spark, counts.elements()), form_ratio=2).collect()
    rows_by_word = {row.word: row[1:] for row in rows}
    assert {rows_by_word[word][1] for word in chain} == {"spelling"}
    assert rows_by_word["tiedword"] == ("tiedwore", "tiedwore", 2, 2, 4)
    assert rows_by_word["tiedwork"] == (None, "tiedwork", 4, 2, None)


def test_long_words_are_compared_without_truncation(spark):
    word = "".join(Random(4).choices("abc", k=3000))
    variants_df = group_variants(
        table(spark, [word] * 20 + [word[:-1], "x" + word[1:-1] + "x"] * 2)
    )
    assert values(variants_df, "n", "n_near", "form_n") == [
        (2, 0, None),
        (2, 1, 20),
        (20, 1, None),
    ]


def test_extracts_maximal_letter_runs_and_lowercases_only_ascii(spark):
    documents = [
        *odd_documents(),
        (20, "ÉLÉPHANTS,Seven×Up sixsix 1Numbered2 Āmacrons"),
    ]
    expected = [
        (doc_id, word)
        for doc_id, text in documents
        for word in reference_words(text)
        if len(word) >= 7
    ]
    assert_same_rows(extract_words(make_corpus(spark, documents)).collect(), expected)


def test_empty_corpus_returns_no_rows_with_expected_columns(spark):
    variants_df = group_variants(extract_words(make_corpus(spark, [])))
    assert variants_df.collect() == [] and variants_df.columns == [
        "word",
        "form",
        "root",
        "n",
        "n_near",
        "form_n",
    ]
