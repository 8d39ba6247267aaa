"""Test duplicate span removal against a brute-force reference that tracks every sliding window."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from roomsift.llm import blocks, repeats
from roomsift.llm.repeats import remove_duplicate_spans
from tests.llm.corpus import make_corpus, given_documents, odd_documents, prose
from tests.support import (
    assert_same_rows,
    get_test_data_dir,
    records,
    create_session_with_options,
)


def reference_remove_repeats(documents, window=20):
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(documents), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        words, removed = (text or "").encode().split(), set()
        for start in range(len(words) - window + 1):
            if (ngram := tuple(words[start : start + window])) in seen:
                removed.update(range(start, start + window))
            seen.add(ngram)
        deduplicated = b" ".join(
            word for index, word in enumerate(words) if index not in removed
        )
        results[doc_id, text] = (
            doc_id,
            deduplicated.decode(),
            len(words),
            len(removed),
        )
    return [results[document] for document in documents]


def generate_small_vocab_documents(seed, count):
    rng = Random(seed)
    ids = rng.sample(range(999), count)
    return [
        (doc_id, " ".join(rng.choices("abc", k=rng.randrange(60)))) for doc_id in ids
    ]


@pytest.mark.parametrize("documents", [odd_documents, given_documents, list])
def test_matches_brute_force(spark, documents):
    assert_same_rows(
        remove_duplicate_spans(make_corpus(spark, documents())).collect(),
        reference_remove_repeats(documents()),
    )


@pytest.mark.parametrize(
    ("window", "minimiser", "fan_out"), [(1, 1, 512), (7, 2, 512), (8, 8, 2), (9, 3, 2)]
)
def test_small_tasks_and_two_level_shuffle_match_reference(
    crowded_spark, monkeypatch, window, minimiser, fan_out
):
    monkeypatch.setattr(blocks, "FAN_OUT", fan_out)
    documents = generate_small_vocab_documents(window, 300)
    result_df = remove_duplicate_spans(
        make_corpus(crowded_spark, documents), window, minimiser, task_bytes=4000
    )
    assert_same_rows(result_df.collect(), reference_remove_repeats(documents, window))


@pytest.mark.parametrize("task_bytes", [repeats.BYTES_PER_TASK, 2000])
def test_hash_collisions_preserve_results_and_memory_bound(
    spark, monkeypatch, task_bytes
):
    def constant_hashes(hashes, size):
        return np.zeros(max(len(hashes) - size + 1, 0), np.uint64)

    def settle_with_memory_limit(passages):
        if passages.size() > 4 * task_bytes:
            raise MemoryError
        return original_settle(passages)

    original_settle = repeats._Passages.settle
    documents = generate_small_vocab_documents(5, 600)
    monkeypatch.setattr(repeats, "gram_hashes", constant_hashes)
    monkeypatch.setattr(repeats._Passages, "settle", settle_with_memory_limit)
    small_batch_spark = create_session_with_options(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "5"}
    )
    result_df = remove_duplicate_spans(
        make_corpus(small_batch_spark, documents), 10, task_bytes=task_bytes
    )
    assert_same_rows(result_df.collect(), reference_remove_repeats(documents, 10))


def test_shuffle_size_is_stable_as_bucket_count_grows(spark):
    def shuffle_bytes(num_buckets):
        passages = repeats._build_super_kmers(
            batch, 20, 4, np.zeros(1 << repeats._MARK_BITS, bool), num_buckets
        )
        return passages.packed(
            blocks.BucketPartitioner.to(num_buckets, spark.range(0)).per_task
        )["block"].nbytes

    texts = [
        row["text"] for row in records(get_test_data_dir("sf0.1"), "documents")[:3000]
    ]
    batch = pa.record_batch(
        {"ordinal": range(len(texts)), "version": range(len(texts)), "text": texts}
    )
    assert shuffle_bytes(200_000) < 1.3 * shuffle_bytes(100)


def test_keeps_first_occurrence_and_requires_twenty_word_match(spark):
    passage = prose(1, 20)
    documents = [
        (3, f"x {passage} y"),
        (2, passage),
        (4, passage.rsplit(" ", 1)[0]),
        (5, passage.title()),
    ]
    rows = remove_duplicate_spans(make_corpus(spark, documents)).collect()
    actual = {row.doc_id: (row.text, row.n_removed) for row in rows}
    assert actual == {
        3: ("x y", 20),
        **{doc_id: (text, 0) for doc_id, text in documents[1:]},
    }
