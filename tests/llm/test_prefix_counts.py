"""Test prefix token counts against encoding each prefix separately."""

import os
import tracemalloc
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from roomsift.llm import prefix_counts
from roomsift.llm.prefix_counts import (
    DEFAULT_MODEL,
    count_prefix_tokens,
    prefix_token_count,
    truncated,
)
from roomsift.llm.queries import token_counts
from roomsift.sources.scratch import materialize
from tests.llm.corpus import make_corpus, given_documents, odd_documents
from tests.support import assert_same_rows, physical_plan, values


@pytest.fixture(scope="module")
def model():
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL).read_bytes()


@pytest.fixture(scope="module")
def processor(model):
    return SentencePieceProcessor(model_proto=model)


def reference_prefix_counts(processor, text):
    return [len(processor.encode(text[:length])) for length in range(len(text) + 1)]


def test_prefix_counts_match_reference(spark, processor):
    rng = Random(1)
    pieces = processor.id_to_piece(list(range(processor.vocab_size())))
    edge_cases = [
        *"  ▁\n\r\t\0aa.=-éﬁ�\U0001f600\U0010ffffห้",
        "<s>",
        "</s>",
        "<0x41>",
        " " * 9,
    ]
    texts = [
        "".join(rng.choices(parts, k=20))
        for parts in [pieces, pieces[:900], edge_cases] * 300
    ]
    texts += [unit * 150 for unit in (" ", "a", "ab", "-", "= ", "\\")]
    for row in count_prefix_tokens(make_corpus(spark, enumerate(texts))).collect():
        assert row.prefix_tokens == reference_prefix_counts(
            processor, texts[row.doc_id]
        ), row.text


@pytest.mark.parametrize("documents", [odd_documents, given_documents, list])
def test_full_text_counts_match_tokenizer(spark, processor, tmp_path, documents):
    make_corpus(spark, documents()).write.parquet(f"{tmp_path}/documents.parquet")
    reference_rows = [
        (doc_id, text or "", len(processor.encode(text or "")))
        for doc_id, text in documents()
    ]
    assert_same_rows(
        [row[:4] for row in token_counts(spark, str(tmp_path)).collect()],
        [
            (doc_id, len(text.encode()), num_tokens, num_tokens > 4096)
            for doc_id, text, num_tokens in reference_rows
        ],
    )


def test_stored_counts_support_truncation_without_tokenizer(spark, processor):
    text = "The international understanding of \U0001f9ed straightforward things"
    counts = reference_prefix_counts(processor, text)
    assert counts != sorted(counts)
    counts_df = materialize(
        count_prefix_tokens(
            make_corpus(spark, [(budget, text) for budget in [None, *range(-1, 15)]])
        )
    )
    truncated_df = truncated(counts_df, F.col("doc_id"))
    max_lengths = {
        budget: max(n for n, count in enumerate(counts) if count <= budget)
        for budget in range(15)
    }
    expected = [
        (budget, text[:length], counts[length])
        for budget, length in max_lengths.items()
    ]
    assert_same_rows(
        truncated_df.collect(), [(None, None, None), (-1, None, None), *expected]
    )
    assert "Arrow" not in physical_plan(truncated_df)
    lookup_df = counts_df.select(
        *(prefix_token_count(length) for length in (-3, 0, 9, 999))
    )
    assert tuple(lookup_df.first()) == (0, 0, counts[9], counts[-1])


def test_counter_does_not_cache_long_single_segment_texts(model, processor):
    counter = prefix_counts._PrefixTokenCounter(
        model, prefix_counts._get_bpe_pieces(processor)
    )
    rng = Random(1)
    # Synthetic DNA sequences have no guaranteed token boundary to split on.
    texts = ["".join(rng.choices("acgt", k=2000)) for _ in range(2)]
    counts_per_text = counter.count(pa.array(texts)).to_pylist()
    assert [counts[-1] for counts in counts_per_text] == list(
        map(len, processor.encode(texts))
    )
    tracemalloc.start()
    counter.count(pa.array(texts[0][:length] for length in range(1970, 2000)))
    retained_bytes = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert retained_bytes < 50_000


def test_counts_null_and_invalid_utf8_text_without_shuffle(spark, processor):
    df = spark.range(2).selectExpr(
        "id AS doc_id", "if(id = 0, NULL, string(X'61FF')) AS text"
    )
    counts_df = count_prefix_tokens(df)
    assert values(counts_df, "text", "prefix_tokens") == [
        ("", [0]),
        ("a�", reference_prefix_counts(processor, "a�")),
    ]
    assert "Exchange" not in physical_plan(counts_df)


@pytest.mark.parametrize(
    ("setting", "need"),
    # When appended to a model file, these bytes enable whitespace removal and the unigram algorithm, respectively.
    [
        (b"\x1a\x02\x20\x01", "leave texts as they are"),
        (b"\x12\x02\x18\x01", "merge pairs"),
    ],
)
def test_rejects_unsupported_tokenizer_model(spark, model, tmp_path, setting, need):
    (tmp_path / "other.model").write_bytes(model + setting)
    with pytest.raises(ValueError, match=need):
        count_prefix_tokens(make_corpus(spark, []), f"{tmp_path}/other.model")
