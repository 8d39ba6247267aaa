"""Test benchmark overlap detection against a brute-force n-gram lookup."""

import re
from collections import defaultdict
from random import Random

import pytest

from roomsift.llm import contamination
from roomsift.llm.contamination import compute_benchmark_overlap, drop_contaminated
from tests.llm.corpus import make_corpus, given_documents, odd_documents, prose
from tests.support import assert_same_rows, get_test_data_dir, records

EDGE_CASE_ITEMS = [
    *[(10, prose(2, 30).upper().replace(" ", ", "))] * 2,
    (9, prose(2, 13)),
    (None, prose(3, 5)),
    (3, "one"),
    (4, "again " * 40),
    (5, None),
    (6, " ?! "),
    (7, prose(1, 120_000)[-300:]),
]


def tokenize_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def reference_overlaps(documents, items, window=13):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = tokenize_words(text)
        for start in range(max(len(words) - window + 1, bool(words))):
            item_ids_by_ngram[tuple(words[start : start + window])].add(
                "" if item_id is None else str(item_id)
            )
    ngram_sizes = set(map(len, item_ids_by_ngram))
    for doc_id, text in documents:
        words, covered, matched_ids = tokenize_words(text), set(), set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + size])
                ):
                    covered.update(range(start, start + size))
                    matched_ids |= item_ids
        next_positions = {position + 1 for position in covered}
        spans = list(
            zip(sorted(covered - next_positions), sorted(next_positions - covered))
        )
        yield doc_id, len(words), len(covered), spans, sorted(matched_ids), bool(
            covered
        ) and 20 * len(covered) >= len(words)


def make_benchmark(spark, items):
    return make_corpus(spark, items).withColumnRenamed("doc_id", "item_id")


def assert_matches_reference(spark, documents, items, window=13, gram=7):
    overlap_df = compute_benchmark_overlap(
        make_corpus(spark, documents), make_benchmark(spark, items), window, gram
    )
    assert_same_rows(overlap_df.collect(), reference_overlaps(documents, items, window))


def test_overlap_matches_reference_on_shared_corpus(spark):
    items = [
        tuple(row.values()) for row in records(get_test_data_dir("sf0.01"), "benchmark")
    ]
    assert any(row[-1] for row in reference_overlaps(given_documents(), items))
    assert_matches_reference(spark, given_documents(), items)


@pytest.mark.parametrize(
    ("documents", "items"),
    [(odd_documents, EDGE_CASE_ITEMS), (odd_documents, []), (list, EDGE_CASE_ITEMS)],
)
def test_overlap_matches_reference_on_edge_cases_and_empty_tables(
    spark, documents, items
):
    assert_matches_reference(spark, documents(), items)


def test_finds_all_overlaps_with_ties_and_saturated_filter(crowded_spark, monkeypatch):
    monkeypatch.setattr(contamination, "MAX_FILTER_CELLS", 1)
    rng = Random(1)
    texts = [
        (n, " ".join(rng.choices("abc", k=rng.randrange(3, 30)))) for n in range(230)
    ]
    assert_matches_reference(crowded_spark, texts[30:], texts[:30], window=7, gram=2)


def test_drops_documents_with_at_least_five_percent_overlap(spark):
    item = prose(1, 13)
    clean_docs = [
        (2, f"{item} {prose(2, 248, 'bb')}"),
        (1, "same id"),
        (3, None),
        *[(None, "no id")] * 2,
    ]
    corpus_df = make_corpus(
        spark, [(1, f"{item} {prose(2, 247, 'bb')}"), (None, item), *clean_docs]
    )
    filtered_df = drop_contaminated(corpus_df, make_benchmark(spark, [(1, item)]))
    assert filtered_df.columns == corpus_df.columns
    assert_same_rows(filtered_df.collect(), make_corpus(spark, clean_docs).collect())
