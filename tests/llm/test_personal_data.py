"""Test rule-based PII detection against reference regexes, and the boosted trees on held-out examples."""

import re
import sys
import time
from itertools import permutations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from roomsift.llm import personal_data
from roomsift.llm.boosting import (
    select_threshold,
    fit_boosted_trees,
    fit_platt_scaling,
    sigmoid,
)
from roomsift.llm.candidates import (
    PII_KINDS,
    PROMISING,
    TextBatch,
    find_well_formed_spans,
    generate_candidates,
)
from roomsift.llm.personal_data import Finding, train_detector
from roomsift.llm.planted_examples import (
    EXAMPLE_FIELDS,
    generate_example,
    generate_synthetic_examples,
)
from roomsift.llm.spans import prefilter_texts
from tests.llm.corpus import make_corpus, given_documents, odd_documents, prose
from tests.support import assert_same_rows, evaluate

# All names, addresses and numbers in this file are synthetic test data.
ANNOTATED_PII_TEXTS = [
    ("email", "You can reach her at <jo.doe [at] post [dot] org> on weekdays."),
    ("phone", "Our front desk: <(212) 555-0142>, ask for Jo."),
    ("phone", "สนใจ โทร <081-234-5678> ค่ะ"),
    ("card", "She paid with <3782 822463 10005> yesterday."),
    ("ip", "The request came from <2001:db8:85a3::8a2e:370> twice."),
    ("national_id", "His SSN is <123-45-6789>."),
    ("iban", "Send the rent to <DE89 3704 0044 0532 0130 00> by Friday."),
]
NON_PII_TEXTS = [
    "Released on 2021-03-14 at 10:45:12 as version 2.10.4.",
    "The city had 1.234.567 people in 1990-2005.",
    "Order 4000123412341235 has shipped, and pi is 3.1415926.",
    "Look at this. Or at that dot over there.",
]


def passes_luhn(digits):
    return (
        sum(
            int(d)
            for n, digit in enumerate(digits[::-1])
            for d in str(int(digit) << n % 2)
        )
        % 10
        == 0
    )


def reference_spans(text):
    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value, digits: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda _, digits: 16 <= len(digits) <= 19 and passes_luhn(digits),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value, digits: 8 <= len(digits) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]


def get_candidate_spans(text):
    batch = TextBatch([text])
    return [
        (PII_KINDS[kind], *(np.array(span) - batch.starts[0]))
        for kind, *span, _ in zip(*generate_candidates(batch))
    ]


@pytest.fixture(scope="module")
def detector(spark):
    return train_detector(
        generate_synthetic_examples(
            make_corpus(spark, given_documents() + odd_documents())
        )
    )


def test_rule_based_spans_match_reference():
    rng = Random(1)
    parts = [*"@@..._+- (é๑", "a", "b.c", "0", "1.2", "0255", "256", "4242", "4242"]
    texts = ["".join(rng.choices(parts, k=30)) for _ in range(20_000)]
    assert {kind for text in texts for kind, *_ in reference_spans(text)} == {
        "email",
        "ip",
        "card",
        "phone",
    }
    assert all(
        list(find_well_formed_spans(text)) == reference_spans(text) for text in texts
    )


def test_detector_keeps_rule_based_spans_and_adds_few_on_sample_corpus(spark, detector):
    spans_by_text = evaluate(
        spark, detector.spans(), {text for _, text in given_documents()}
    )
    for text, spans in spans_by_text.items():
        assert [span[:3] for span in spans if span.certain] == reference_spans(text)
    assert (
        sum(not span.certain for spans in spans_by_text.values() for span in spans) <= 2
    )


def test_generates_overlapping_candidate_spans():
    assert {("phone", 0, 8), ("phone", 0, 13), ("phone", 5, 13)} <= set(
        get_candidate_spans("0212 555 0142")
    )


@pytest.mark.parametrize(("kind", "marked"), ANNOTATED_PII_TEXTS)
def test_detects_annotated_examples(detector, kind, marked):
    (spans,) = detector.find(pa.array([re.sub("[<>]", "", marked)]))
    assert [span[:4] for span in spans] == [
        (kind, marked.index("<"), marked.index(">") - 1, False)
    ]


def test_prefilter_does_not_change_findings(detector, monkeypatch):
    zeros = [
        codepoint
        for codepoint in range(sys.maxunicode)
        if chr(codepoint).isdecimal() and int(chr(codepoint)) == 0
    ]
    digit_maps = [
        {ord("0") + digit: zero + digit for digit in range(10)} for zero in zeros
    ]
    numbers = ["โทร 081-234-5678", "card 3782 822463 10005", "His SSN is 123-45-6789."]
    texts = [
        number.translate(digit_map) for number in numbers for digit_map in digit_maps
    ]
    at_variants = [" at ", " AT ", "{at}", "@"]
    dot_variants = [".", " dot ", " {dot} ", "[dot]", "(DOT)", "[dot)"]
    texts += [
        f"mail jo{at}{host}{dot}com"
        for at in at_variants
        for host in ("post", "büro")
        for dot in dot_variants
    ]
    texts.append("host fe::ab:cd")
    findings = detector.find(pa.array(texts))
    monkeypatch.setattr(personal_data, "PROMISING", "")
    assert findings == detector.find(pa.array(texts))
    assert all(any(get_candidate_spans(text)) for text in texts)
    assert [text for _, text in prefilter_texts(pa.array(texts), PROMISING)] == texts


def test_ignores_hard_negatives(detector):
    assert detector.find(pa.array(NON_PII_TEXTS)) == [[]] * len(NON_PII_TEXTS)


def test_held_out_precision_and_recall(detector):
    texts, annotations = zip(
        *(generate_example(prose(n, 15, "bb"), Random(10**6 + n)) for n in range(1500))
    )
    findings = detector.find(pa.array(texts))
    detected = {
        (row, *span[:3]): span.certain
        for row, spans in enumerate(findings)
        for span in spans
    }
    model_spans = {
        span for span, is_rule_based in detected.items() if not is_rule_based
    }
    ground_truth = {
        (row, *span) for row, spans in enumerate(annotations) for span in spans
    }
    assert len(detected.keys() & ground_truth) > 0.97 * len(ground_truth)
    assert len(model_spans & ground_truth) > 0.97 * len(model_spans)


@pytest.mark.parametrize(
    ("lead", "kind", "value"),
    [
        ("phone:", "phone", "9876543210"),
        ("Tel:", "phone", "030 901820"),
        ("SSN", "national_id", "123456789"),
    ],
)
def test_classifies_numbers_by_preceding_context(detector, lead, kind, value):
    positive, *negatives = detector.find(
        pa.array(f"{prefix} {value}" for prefix in (lead, "ISBN", "Invoice no."))
    )
    assert [span[:2] for span in positive] == [(kind, len(lead) + 1)] and negatives == [
        [],
        [],
    ]


def test_detects_held_out_formats_from_learned_context_words(spark):
    formats = [
        "### ######",
        "#### ### ###",
        "(##) #### ####",
        "##-###-###",
        "#####-#####",
        "###.##.##.##",
    ]
    formats += ["## #### ####", "####/## ## ##", "########"]
    pattern = "|".join(re.escape(fmt).replace(r"\#", r"\d") for fmt in formats)
    train_df = generate_synthetic_examples(make_corpus(spark, [])).filter(
        ~F.col("text").rlike(rf"(?<!\d)({pattern})(?!\d)")
    )
    # The model can only learn from the annotations that this invented word indicates a phone number.
    model = train_detector(
        train_df.withColumn("text", F.regexp_replace("text", "(?i)fax", "zug"))
    )
    rng = Random(1)
    values = [
        re.sub("#", lambda _: str(rng.randrange(10)), fmt) for fmt in formats * 20
    ]

    def get_match_flags(*prefixes):
        texts = [
            f"{prose(n, 5)} {rng.choice(prefixes)} {value} {prose(-n, 3)}"
            for n, value in enumerate(values)
        ]
        results = zip(texts, values, model.find(pa.array(texts)))
        return [
            text[span.start : span.end] == value
            for text, value, spans in results
            for span in spans
        ]

    phone_hits = get_match_flags("Phone:", "zug", "call us at", "Mobile no.")
    other_hits = get_match_flags("ISBN", "order", "Ref:", "and")
    assert sum(phone_hits) >= 0.9 * len(values) and sum(phone_hits) >= 0.9 * len(
        phone_hits + other_hits
    )


def test_large_numeric_table_scoring_is_vectorized(detector):
    table = " ".join(map(str, Random(1).choices(range(100, 1000), k=25_000)))
    start_time = time.process_time()
    assert detector.find(pa.array([table])) == [[]]
    assert time.process_time() - start_time < 1


def test_overlap_ties_are_broken_by_length_then_start_then_kind():
    spans = [
        ("phone", 0, 5),
        ("card", 2, 9),
        ("phone", 2, 9),
        ("email", 3, 10),
        ("iban", 9, 12),
    ]
    for findings in permutations(Finding(*span, False, 0.5) for span in spans):
        assert [
            finding[:3] for finding in personal_data._resolve_overlaps("", findings)
        ] == [spans[1], spans[4]]


def test_tree_split_matches_exhaustive_search():
    def gain(split):
        left_mask = features[:, split[0]] <= split[1]
        return sum(
            (labels[mask] - 0.5).sum() ** 2 / (mask.sum() / 4 + 1)
            for mask in (left_mask, ~left_mask)
        )

    for rng in map(np.random.default_rng, range(10)):
        features, labels = rng.integers(0, 8, (200, 3)), rng.random(200) < 0.5
        tree = fit_boosted_trees(features, labels, trees=1, depth=1)
        best_gain = max(
            gain((feature, threshold)) for feature in range(3) for threshold in range(8)
        )
        assert gain((tree.features[0, 0], tree.thresholds[0, 0])) == pytest.approx(
            best_gain
        )


def test_long_repetitive_inputs_take_linear_time(detector):
    texts = [unit * 200_000 for unit in ("7", "a", "a@", "@a", ":", "+1", "A1")]
    assert detector.find(pa.array(texts)) == [[]] * len(texts)


def test_redaction_handles_edge_case_rows(spark, detector):
    before = "mail jo@post.example or call 212-555-0142"
    after = "mail [PERSONAL] or call [PERSONAL]"
    redacted_df = detector.redact(
        make_corpus(spark, [*odd_documents(), (None, before)])
    )
    assert_same_rows(
        redacted_df.collect(),
        make_corpus(spark, [*odd_documents(), (None, after)]).collect(),
    )
    assert detector.redact(make_corpus(spark, [])).collect() == []


def test_untrained_detector_finds_only_rule_based_spans(spark):
    untrained = train_detector(spark.createDataFrame([(None, None)], EXAMPLE_FIELDS))
    assert untrained.find(pa.array(["10.0.0.1 or 212-555-0142"])) == [
        [("ip", 0, 8, True, 1)]
    ]


def test_trees_learn_interaction_and_platt_scaling_calibrates_probabilities():
    rng = np.random.default_rng(1)
    features = rng.integers(0, 10, (12_000, 4))
    true_probs = np.where((features[:, 0] > 6) ^ (features[:, 2] > 2), 0.9, 0.2)
    labels = rng.random(len(features)) < true_probs
    margins = (
        5
        * fit_boosted_trees(features[:8000], labels[:8000], trees=15, depth=2).margins(
            features[8000:]
        )
        + 3
    )
    calibrated = sigmoid(np.polyval(fit_platt_scaling(margins, labels[8000:]), margins))
    assert abs(calibrated - true_probs[8000:]).mean() < 0.03


def test_higher_false_negative_cost_lowers_threshold():
    probabilities = np.array([0.22, 0.32, 0.42, 0.9])
    labels = np.array([True, False, False, True])
    assert select_threshold(probabilities, labels, 5) < 0.22
    assert 0.42 < select_threshold(probabilities, labels, 1) < 0.9
