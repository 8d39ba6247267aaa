"""Test language prototypes against reference trigram vectors and held-out texts."""

import hashlib
import re
from collections import Counter

import numpy as np
import pytest

from roomsift.llm.language import (
    DIMENSIONS,
    MAX_LANGUAGES_SETTING,
    filter_known_languages,
    fit_prototypes,
)
from roomsift.llm.queries import document_languages
from tests.llm.corpus import make_corpus, odd_documents, prose
from tests.support import (
    assert_same_rows,
    evaluate,
    get_test_data_dir,
    records,
    create_session_with_options,
)

LABELLED_TEXTS = [
    (prose(seed, 80, language), language)
    for seed in range(6)
    for language in ("aa", "bb")
]


def profile(text):
    def encode_char(character, shift):
        seed = hashlib.shake_128(character.encode()).digest(DIMENSIONS // 8)
        bits = np.unpackbits(np.frombuffer(seed, np.uint8))
        return np.roll(1 - 2 * bits.astype(int), 8 * shift)

    normalized = " ".join(["", *re.findall(r"[^\W\d_]+", text.lower()), ""])
    trigrams = Counter(zip(normalized, normalized[1:], normalized[2:])).items()
    return sum(
        n.bit_length() * encode_char(a, 2) * encode_char(b, 1) * encode_char(c, 0)
        for (a, b, c), n in trigrams
    )


def train_prototypes(spark, labelled_texts, **options):
    texts, languages = zip(*labelled_texts)
    return fit_prototypes(
        make_corpus(spark, enumerate(texts), lang=languages), **options
    )


@pytest.fixture(scope="module")
def prototypes(spark):
    return train_prototypes(
        spark,
        [
            *LABELLED_TEXTS,
            (None, "aa"),
            ("123", "cc"),
            ("unlabelled", None),
            ("unknown", "und"),
        ],
    )


def test_prototypes_equal_sum_of_training_profiles(prototypes):
    assert prototypes.languages == ("aa", "bb")
    for language, vector in zip(prototypes.languages, prototypes.vectors):
        assert (
            vector
            == sum(profile(text) for text, label in LABELLED_TEXTS if label == language)
        ).all()


def test_score_is_cosine_similarity_to_nearest_prototype(spark, prototypes):
    expected = {prose(20, 9): "aa", "  12 " + prose(21, 9, "bb").upper() + "?!": "bb"}
    for text, (language, score) in evaluate(
        spark, prototypes.identify(), expected
    ).items():
        vector = profile(text)
        nearest = prototypes.vectors[prototypes.languages.index(expected[text])]
        assert language == expected[text]
        assert score == pytest.approx(
            vector @ nearest / np.linalg.norm(vector) / np.linalg.norm(nearest)
        )


def test_only_texts_without_letters_are_undetermined(spark, prototypes):
    predictions = evaluate(
        spark,
        prototypes.identify(),
        {"12 -- \u0301", *(text for _, text in odd_documents())},
    )
    for text, (language, score) in predictions.items():
        assert language in (
            ("aa", "bb") if any(map(str.isalpha, text or "")) else ("und",)
        )
        assert 0 <= score <= (language != "und")


def test_breaks_language_ties_alphabetically(spark):
    tied_prototypes = train_prototypes(spark, [("same", "zz"), ("same", "yy")])
    assert evaluate(spark, tied_prototypes.identify().lang, ["same"]) == {"same": "yy"}


def test_fits_thousands_of_languages_and_enforces_configured_limit(spark):
    assert (
        len(
            train_prototypes(
                spark, [(prose(n, 3), f"l{n}") for n in range(2001)], dimensions=64
            ).languages
        )
        == 2001
    )
    with pytest.raises(ValueError, match=MAX_LANGUAGES_SETTING):
        train_prototypes(
            create_session_with_options(spark, {MAX_LANGUAGES_SETTING: "1"}),
            LABELLED_TEXTS,
        )


def test_filter_drops_non_alphabetic_and_unknown_language_texts_of_any_length(
    spark, prototypes
):
    known_docs = [
        (1, prose(30, 4)),
        (1, prose(30, 4)),
        (None, prose(31, 40, "bb")),
        (5, prose(32, 1)),
    ]
    unknown_docs = [
        (4, ("ห้องว่างให้เช่า ใกล้รถไฟฟ้า " * 5)[:length])
        for length in (4, 30, 99, 100, 140)
    ]
    corpus_df = make_corpus(spark, [*known_docs, (2, None), (3, "404"), *unknown_docs])
    assert_same_rows(
        filter_known_languages(corpus_df, prototypes).collect(),
        make_corpus(spark, known_docs).collect(),
    )


def test_handles_empty_training_set(spark):
    empty_prototypes = fit_prototypes(make_corpus(spark, []))
    assert evaluate(spark, empty_prototypes.identify(), ["words"]) == {
        "words": ("und", 0)
    }
    assert (
        filter_known_languages(
            make_corpus(spark, [(1, "words"), (2, "1"), (3, None)]), empty_prototypes
        ).count()
        == 1
    )


def test_held_out_accuracy(spark):
    labels = {
        row["doc_id"]: row["lang"]
        for row in records(get_test_data_dir("sf0.01"), "documents")
    }
    predictions = (
        document_languages(spark, get_test_data_dir("sf0.01"))
        .filter("held_out")
        .collect()
    )
    assert (
        len(predictions) > 300
        and np.mean([row.lang_pred == labels[row.doc_id] for row in predictions]) > 0.97
    )
