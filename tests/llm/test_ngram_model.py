"""Test the Kneser-Ney model against a recursive, dictionary-based reference implementation."""

import shutil
from collections import Counter, defaultdict
from math import log10

import numpy as np
import pytest
from pyspark import TaskContext

from roomsift.llm import blocks
from roomsift.llm.hash_tables import HashTable
from roomsift.llm.ngram_model import FALLBACK_DISCOUNTS, TOKENS_PER_TASK, load, train
from roomsift.llm.ngram_records import aggregate_and_pack
from roomsift.llm.queries import language_model_scores
from tests.llm.corpus import make_corpus, given_documents, odd_documents, prose
from tests.support import get_test_data_dir


class ReferenceModel:
    def __init__(self, texts, order):
        self.order = order
        self.tokens = Counter(ngram[-1] for text in texts for ngram in self.grams(text))
        self.counts = {
            order: Counter(ngram for text in texts for ngram in self.grams(text))
        }
        for size in range(order - 1, 0, -1):
            self.counts[size] = Counter(ngram[1:] for ngram in self.counts[size + 1])
        self.discounts = {
            n: self.estimate(Counter(counts.values()))
            for n, counts in self.counts.items()
        }
        self.total = defaultdict(int)
        self.spare = defaultdict(float)
        for size, counts in self.counts.items():
            for ngram, count in counts.items():
                self.total[ngram[:-1]] += count
                self.spare[ngram[:-1]] += self.discounts[size][min(count, 3)]

    @staticmethod
    def estimate(count_of_counts):
        if not all(count_of_counts[count] for count in (1, 2, 3, 4)):
            return FALLBACK_DISCOUNTS
        y = count_of_counts[1] / (count_of_counts[1] + 2 * count_of_counts[2])
        discounts = [
            k - (k + 1) * y * count_of_counts[k + 1] / count_of_counts[k]
            for k in (1, 2, 3)
        ]
        return [0, *discounts] if min(discounts) > 0 else FALLBACK_DISCOUNTS

    def grams(self, text):
        tokens = [
            *["<s>"] * (self.order - 1),
            *(text or "").encode().lower().split(),
            "</s>",
        ]
        return list(zip(*(tokens[offset:] for offset in range(self.order))))

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.tokens) + 1)
        count = self.counts[len(ngram)][ngram]
        context = ngram[:-1]
        lower_order_prob = self.probability(ngram[1:])
        if context not in self.total:
            return lower_order_prob
        discounted = count - self.discounts[len(ngram)][min(count, 3)]
        return (discounted + self.spare[context] * lower_order_prob) / self.total[
            context
        ]

    def score(self, text):
        ngrams = self.grams(text)
        smoothed_total = self.tokens.total() + 0.1 * (len(self.tokens) + 1)
        unigram_counts = [self.tokens[ngram[-1]] for ngram in ngrams]
        score = sum(log10(self.probability(ngram)) for ngram in ngrams)
        base_score = sum(
            log10((count + 0.1) / smoothed_total) for count in unigram_counts
        )
        return (
            len(ngrams),
            sum(map(bool, unigram_counts)),
            base_score,
            score,
            10 ** (-score / len(ngrams)),
        )


def scores(spark, model, texts, tokens_per_task=TOKENS_PER_TASK):
    rows = sorted(
        model.score(make_corpus(spark, enumerate(texts)), tokens_per_task).collect()
    )
    return {text: row[1:] for text, row in zip(texts, rows, strict=True)}


def assert_same_scores(
    spark, documents, held_out_texts, order=3, tokens_per_task=TOKENS_PER_TASK
):
    texts = [text for _, text in documents]
    model = train(make_corpus(spark, documents), None, order, tokens_per_task)
    reference = ReferenceModel(texts, order)
    assert model.train_tokens == reference.tokens.total()
    for text, actual in scores(
        spark, model, {*held_out_texts, *texts[:30]}, tokens_per_task
    ).items():
        assert actual == pytest.approx(reference.score(text), rel=1e-9, abs=1e-12)
    return model


def test_two_level_shuffle_matches_reference_and_maps_few_shards_per_task(
    spark, tmp_path, monkeypatch
):
    def map_shard_spy(table, shard):
        (tmp_path / f"{TaskContext.get().taskAttemptId()} {shard}").touch()
        return map_shard(table, shard)

    map_shard = HashTable._map
    documents = given_documents()
    monkeypatch.setattr(HashTable, "_map", map_shard_spy)
    monkeypatch.setattr(blocks, "FAN_OUT", 2)
    model = assert_same_scores(
        spark, documents[:400], [text for _, text in documents[400:600]], 3, 9000
    )
    shards_per_task = Counter(file.name.split()[0] for file in tmp_path.iterdir())
    assert 0 < max(shards_per_task.values()) <= model.orders[0].shards / 8


def test_shuffle_size_is_stable_as_shard_count_grows(spark):
    def shuffle_bytes(num_shards):
        return aggregate_and_pack(
            trigrams, 3, blocks.BucketPartitioner.to(num_shards, spark.range(0))
        )["block"].nbytes

    ids = (np.random.default_rng(1).zipf(1.1, TOKENS_PER_TASK + 2) % 3_000_000).astype(
        np.uint32
    )
    trigrams = [ids[:-2], ids[1:-1], ids[2:], np.ones(TOKENS_PER_TASK, np.uint8)]
    assert shuffle_bytes(200_000) < 1.3 * shuffle_bytes(100)


def test_edge_case_documents_match_reference(spark):
    assert_same_scores(spark, odd_documents(), ["never seen", "ONE again"])


@pytest.mark.parametrize("order", [1, 2, 4])
def test_other_ngram_orders_match_reference(spark, order):
    assert_same_scores(
        spark, [(n, prose(n % 70, n)) for n in range(90)], [prose(99, 50)], order
    )


def test_model_trained_on_empty_corpus_assigns_probability_one(spark):
    assert scores(spark, train(make_corpus(spark, [])), ["a b"]) == {
        "a b": (3, 0, 0, 0, 1)
    }


def test_loads_every_saved_version_from_copied_directory(spark, tmp_path):
    texts = [prose(1, 300), prose(2, 200)]
    copy_dir = f"{tmp_path}/a copy"
    for text in texts:
        train(make_corpus(spark, [(1, text)]), f"{tmp_path}/models", order=2)
    shutil.copytree(tmp_path / "models", copy_dir)
    for model, text in zip([load(spark, copy_dir, 0), load(spark, copy_dir)], texts):
        assert "copy" in model.vocabulary.folder
        for scored_text, actual in scores(spark, model, [*texts, None]).items():
            assert tuple(actual) == pytest.approx(
                ReferenceModel([text], 2).score(scored_text)
            )


def test_failed_training_saves_no_version(spark, tmp_path):
    with pytest.raises(Exception, match="stopped"):
        train(
            spark.range(1).selectExpr("string(raise_error('stopped')) AS text"),
            str(tmp_path),
        )
    with pytest.raises(FileNotFoundError):
        load(spark, str(tmp_path))


def test_reference_model_probabilities_sum_to_one():
    reference = ReferenceModel([text for _, text in given_documents()[:100]], 3)
    assert FALLBACK_DISCOUNTS not in reference.discounts.values()
    for context in [("<s>", "<s>"), (b"of", b"the"), (b"unseen", b"the")]:
        total = sum(
            reference.probability((*context, token))
            for token in [*reference.tokens, "<unk>"]
        )
        assert total == pytest.approx(1)


def test_model_outperforms_baseline_on_held_out_texts(spark):
    scores_df = language_model_scores(spark, get_test_data_dir("sf0.01")).filter(
        "held_out"
    )
    score, base_score = scores_df.groupBy().sum("score", "base_score").first()
    assert base_score < score < 0
