"""Tests for the positive-unlabelled (PU) toxicity classifier, evaluated on held-out texts."""

import string
import zlib
from math import exp
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from roomsift.llm.boosting import sigmoid
from roomsift.llm.queries import toxicity_scores
from roomsift.llm.toxicity import (
    EXAMPLE_FIELDS,
    train_toxicity_model,
    minimise_risk,
    risk_gradient,
    score_sums,
)
from roomsift.sources.scratch import materialize
from tests.llm.corpus import make_corpus, odd_documents, prose
from tests.support import assert_same_rows, evaluate, get_test_data_dir, records

# Nonsense words that stand in for real insults.
INSULTS = ["grobnik", "grobnak", "vexlor", "plurg"]


def rude(seed):
    return f"{prose(seed, 40)} {' '.join(Random(seed).choices(INSULTS, k=2))} {prose(-seed, 40)}"


def ids(spark, doc_ids):
    return spark.createDataFrame(list(zip(doc_ids)), "doc_id long")


@pytest.fixture(scope="module")
def model(spark):
    documents = [(n, rude(n) if n % 5 == 0 else prose(n, 82)) for n in range(100, 700)]
    positive_ids_df = ids(spark, [*range(100, 700, 15), 100, None, 9999])
    return train_toxicity_model(
        make_corpus(spark, documents + odd_documents()),
        positive_ids_df,
        prior=0.2,
        max_examples=400,
    )


def test_classifies_unseen_texts_without_negative_labels(spark, model):
    toxic = [*map(rude, range(1000, 1050)), f"{prose(1, 30)} GROBNUK, Grobnok!"]
    clean = [prose(n, 82) for n in range(1000, 1050)]
    scores = evaluate(spark, model.score(), toxic + clean)
    assert max(map(scores.get, clean)) < 0.3 <= min(map(scores.get, toxic))


def test_heavily_duplicated_toxic_text_does_not_change_scores(spark, tmp_path):
    def compute_scores(num_duplicates):
        rows = [
            (n, rude(n) if n % 5 == 0 else prose(n, 82), int(n % 5 == 0))
            for n in range(100, 700)
        ]
        rows += [(1000 + n, rude(1), 1) for n in range(num_duplicates)]
        table = pa.table(list(map(list, zip(*rows))), names=["doc_id", "text", "toxic"])
        (data_dir := tmp_path / str(num_duplicates)).mkdir()
        pq.write_table(table.drop_columns("toxic"), data_dir / "documents.parquet")
        pq.write_table(table.drop_columns("text")[::3], data_dir / "labels.parquet")
        predictions = sorted(toxicity_scores(spark, str(data_dir)).collect())
        assert (
            sum(
                row.predicted != label
                for row, (*_, label) in zip(predictions, rows, strict=True)
            )
            == 0
        )
        return [row.score for row in predictions]

    assert compute_scores(300)[:610] == compute_scores(10)


def test_learns_insults_with_balanced_classes(spark):
    documents = [(n, prose(n, 82) if n % 2 else rude(n)) for n in range(100, 700)]
    trained_model = train_toxicity_model(
        make_corpus(spark, documents), ids(spark, range(100, 700, 6)), prior=0.5
    )
    toxic = [*map(rude, range(1000, 1050))]
    clean = [prose(n, 82) for n in range(1000, 1050)]
    scores = evaluate(spark, trained_model.score(), toxic + clean)
    assert max(map(scores.get, clean)) < 0.3 <= min(map(scores.get, toxic))


def test_learns_rare_insult_among_many_more_frequent_terms(spark):
    rng = Random(0)
    noise_text = " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=8)) for _ in range(28_000)
    )
    toxic = [
        *(f"{noise_text} {n}" for n in range(5)),
        *(f"{prose(n, 40)} {INSULTS[0]}" for n in range(4)),
    ]
    clean = [prose(n, 40) for n in range(100, 300)]
    trained_model = train_toxicity_model(
        make_corpus(spark, enumerate(toxic + clean)),
        ids(spark, range(9)),
        prior=9 / 209,
    )
    clean_text = prose(1000, 40)
    toxic_text = f"{prose(1000, 40)} {INSULTS[0]}"
    scores = evaluate(spark, trained_model.score(), [clean_text, toxic_text])
    assert scores[clean_text] < 0.3 <= scores[toxic_text]
    assert len(trained_model.terms.slots) > 135_000


def test_edge_case_texts_score_low(spark, model):
    scores = evaluate(spark, model.score(), {text for _, text in odd_documents()})
    assert (
        0 < scores[None] == scores[""] == min(scores.values())
        and max(scores.values()) < 0.3
    )


@pytest.mark.parametrize("documents", [odd_documents, list])
def test_score_falls_back_to_prior_without_positive_labels(spark, documents):
    untrained_model = train_toxicity_model(
        make_corpus(spark, documents()), ids(spark, []), prior=0.1
    )
    assert evaluate(spark, untrained_model.score(), ["any"]) == {
        "any": pytest.approx(0.1)
    }


def test_clean_class_risk_stays_non_negative(spark):
    """Each positive example has a unique feature, so overfitting would drive the risk to -0.3."""
    rows = [(n < 30, n, [(n, 1.0)] * (n < 30)) for n in range(130)]
    examples_df = materialize(spark.createDataFrame(rows, EXAMPLE_FIELDS).coalesce(2))
    weights = minimise_risk(examples_df, 30, prior=0.3)
    assert (
        sigmoid(weights[-1]) - 0.3 * sigmoid(weights[:-1] + weights[-1]).mean() > -0.03
    )


@pytest.mark.parametrize(("prior", "is_negative"), [(0.2, False), (0.9, True)])
def test_risk_gradient_matches_finite_differences(spark, prior, is_negative):
    def mean_score(weights, is_labelled):
        margins = [
            sum(weights[i] * value for i, value in row[2])
            for row in rows
            if row[0] == is_labelled
        ]
        return sum(1 / (1 + exp(-margin - weights[-1])) for margin in margins) / len(
            margins
        )

    def clean_risk(weights):
        return mean_score(weights, False) - prior * mean_score(weights, True)

    def objective(weights):
        toxic_risk = prior * (1 - mean_score(weights, True))
        return (
            -clean_risk(weights)
            if clean_risk(weights) < 0
            else toxic_risk + clean_risk(weights)
        )

    rng = Random(1)
    weights = np.array([2, 0, 3, 1.5, 0.5, -2])
    feature_indices = [rng.sample(range(5), n % 2 + 3 * (n < 20)) for n in range(70)]
    rows = [
        (n < 20, n, [(i, rng.random()) for i in indices])
        for n, indices in enumerate(feature_indices)
    ]
    examples_df = spark.createDataFrame(rows, EXAMPLE_FIELDS)
    sums = score_sums(examples_df, weights, seed=1, dropout=0)
    assert sums[:, -1] / (50, 20) == pytest.approx(
        [mean_score(weights, False), mean_score(weights, True)]
    )
    assert (clean_risk(weights) < 0) == is_negative
    numerical_gradient = [
        (objective(weights + step) - objective(weights - step)) / 2e-6
        for step in np.eye(6) * 1e-6
    ]
    assert risk_gradient(sums, (50, 20), prior) == pytest.approx(
        numerical_gradient, abs=1e-7
    )
    assert (
        score_sums(examples_df, weights, 1)
        == score_sums(examples_df.repartition(3), weights, 1)
    ).all()


def test_held_out_precision_and_recall(spark):
    labels_df = spark.read.parquet(f"{get_test_data_dir('sf0.1')}/labels.parquet")
    held_out_df = (
        toxicity_scores(spark, get_test_data_dir("sf0.1"))
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    totals_df = held_out_df.selectExpr(
        "sum(predicted * toxic)", "sum(predicted)", "sum(toxic)"
    )
    true_positives, predicted_positives, actual_positives = totals_df.first()
    assert actual_positives > 80 and true_positives > 0.9 * max(
        predicted_positives, actual_positives
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    data_dir = get_test_data_dir("sf0.01")
    labels = records(data_dir, "labels")
    for row in labels:
        row["toxic"] ^= zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2
    for name, rows in {
        "labels": labels,
        "documents": records(data_dir, "documents"),
    }.items():
        pq.write_table(pa.Table.from_pylist(rows), tmp_path / f"{name}.parquet")
    assert_same_rows(
        toxicity_scores(spark, str(tmp_path)).collect(),
        toxicity_scores(spark, data_dir).collect(),
    )
