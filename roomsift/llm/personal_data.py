"""PII detection: high-recall patterns generate candidate spans, and boosted trees classify them.

Well-formed values are always reported. All other candidates are scored on their format and context.
A held-out set is used to calibrate the scores and select a threshold for each PII kind. When
candidates that meet their thresholds overlap, the most probable is kept. Scanning needs no shuffle.
"""

from bisect import bisect_left
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomsift.llm.arrays import to_binary_array, get_string_buffers
from roomsift.llm.boosting import (
    TreeEnsemble,
    select_threshold,
    fit_boosted_trees,
    fit_platt_scaling,
    sigmoid,
)
from roomsift.llm.candidates import (
    PII_KINDS,
    PROMISING,
    Candidates,
    TextBatch,
    find_well_formed_spans,
    generate_candidates,
)
from roomsift.llm.span_features import ContextWeights, features
from roomsift.llm.spans import redact, spans_column, prefilter_texts
from roomsift.llm.tasks import slice_text_batches, whole_text
from roomsift.sources.scratch import materialize

# Maximum number of labeled candidates used to fit and calibrate the trees.
MAX_CANDIDATES = 50_000

TREE_DEPTH = 6

# Annotated texts are split into this many folds, one of which is held out for calibration.
CALIBRATION_FOLDS = 4

# Cost of a missed PII value relative to an unnecessary redaction.
FALSE_NEGATIVE_COST = 1.0

REDACTION_MARKER = "[PERSONAL]"

_SCORING_BATCH_SIZE = 4096


class Finding(NamedTuple):
    """A detected PII span. Well-formed values are ``certain``; others get their ``probability`` from the trees."""

    kind: str
    start: int
    end: int
    certain: bool
    probability: float


@dataclass(frozen=True)
class PiiDetector:
    """A trained detector: context word weights, trees, Platt ``scaling`` of margins, and per-kind thresholds."""

    context: ContextWeights
    trees: TreeEnsemble
    scaling: np.ndarray
    thresholds: Mapping[str, float]

    def spans(self, text: Column | str = "text") -> Column:
        """Return the findings as structs, in ``PII_KINDS`` order and then by start. A null text has none."""
        return spans_column(self.find, "certain: boolean, probability: double", text)

    def redact(self, documents: DataFrame, marker: str = REDACTION_MARKER) -> DataFrame:
        """Replace detected PII with ``marker``. Rows without PII are returned unchanged."""
        return redact(documents, self.find, marker)

    def find(self, texts: pa.Array) -> list[list[Finding]]:
        """Return the findings for each text.

        Ties between equally probable overlapping candidates are broken by longest span, then
        earliest start, then ``PII_KINDS`` order.
        """
        prefiltered = dict(prefilter_texts(texts, PROMISING))
        text_batch = TextBatch(list(prefiltered.values()))
        passed = [[] for _ in prefiltered]
        candidates = generate_candidates(text_batch)
        probabilities = self._probabilities(
            features(text_batch, candidates, self.context)
        )
        accepted = np.flatnonzero(
            probabilities
            >= np.array([self.thresholds[kind] for kind in PII_KINDS])[candidates.kind]
        )
        text_indices = (
            text_batch.starts.searchsorted(candidates.start[accepted], "right") - 1
        )
        offsets = (
            boundary[accepted] - text_batch.starts[text_indices]
            for boundary in (candidates.start, candidates.end)
        )
        columns = (
            column.tolist()
            for column in (
                text_indices,
                candidates.kind[accepted],
                *offsets,
                probabilities[accepted],
            )
        )
        for text_index, kind, start, end, probability in zip(*columns):
            passed[text_index].append(
                Finding(PII_KINDS[kind], start, end, False, probability)
            )
        findings_by_row = dict(
            zip(prefiltered, map(_resolve_overlaps, prefiltered.values(), passed))
        )
        return [findings_by_row.get(row, []) for row in range(len(texts))]

    def _probabilities(self, rows: np.ndarray) -> np.ndarray:
        """Score feature rows, deduplicating first since numeric tables produce many identical ones."""
        encoded = to_binary_array(
            rows.ravel(), np.arange(len(rows) + 1) * rows.shape[1]
        ).dictionary_encode()
        distinct_rows = get_string_buffers(encoded.dictionary)[0].reshape(
            -1, rows.shape[1]
        )
        batches = np.array_split(
            distinct_rows, len(distinct_rows) // _SCORING_BATCH_SIZE + 1
        )
        margins = np.concatenate([self.trees.margins(batch) for batch in batches])
        return sigmoid(np.polyval(self.scaling, margins))[encoded.indices.to_numpy()]


def train_detector(
    examples: DataFrame,
    max_candidates: int = MAX_CANDIDATES,
    false_negative_cost: float = FALSE_NEGATIVE_COST,
) -> PiiDetector:
    """Train a detector on texts with PII annotated in ``spans``, e.g. from ``generate_synthetic_examples``.

    Context word weights are fitted on half of the texts and the trees on the other half, so the
    trees see the weights as they will behave on unseen text. A candidate is labeled positive if its
    kind, start and end match an annotated span. A null text has no candidates, and null ``spans``
    are treated as empty. If there are no candidates, the detector finds only well-formed values.
    """
    is_valid_span = (
        f"span.kind IN {PII_KINDS} AND span.start >= 0 AND span.end <= length(text)"
    )
    spans = F.expr(f"nvl(filter(spans, span -> {is_valid_span}), array()) AS spans")
    texts = materialize(
        examples.select(
            whole_text().alias("text"), spans, F.xxhash64("text").alias("draw")
        )
    )
    in_context_split = F.getbit("draw", F.lit(32)) == 1
    context = _fit_context_weights(texts.filter(in_context_split))

    def label_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, text_batch, candidates, true_spans in map(
            _prepare_labeled_batch, slice_text_batches(batches)
        ):
            feature_bytes = [
                row.tobytes() for row in features(text_batch, candidates, context)
            ]
            labels = [
                span in true_spans
                for span in zip(candidates.kind, candidates.start, candidates.end)
            ]
            text_hashes = rows["draw"].take(
                text_batch.starts.searchsorted(candidates.start, "right") - 1
            )
            if labels:
                yield pa.record_batch(
                    [text_hashes, feature_bytes, labels], ["draw", "features", "label"]
                )

    candidates_df = texts.filter(~in_context_split).mapInArrow(
        label_candidates, "draw long, features binary, label boolean"
    )
    sample = (
        candidates_df.orderBy(*candidates_df.columns).limit(max_candidates).toArrow()
    )

    num_features = features(
        TextBatch([]), generate_candidates(TextBatch([])), context
    ).shape[1]
    rows = np.frombuffer(b"".join(sample["features"].to_pylist()), np.uint8).reshape(
        -1, num_features
    )
    labels, held_out = (
        sample["label"].to_numpy(),
        sample["draw"].to_numpy() % CALIBRATION_FOLDS == 0,
    )
    trees = fit_boosted_trees(rows[~held_out], labels[~held_out], depth=TREE_DEPTH)
    rows, labels = rows[held_out], labels[held_out]
    margins = trees.margins(rows)
    scaling = fit_platt_scaling(margins, labels)
    probabilities = sigmoid(np.polyval(scaling, margins))
    # The leading features one-hot encode the kind. A kind with no held-out positives is never predicted.
    thresholds = {
        kind: (
            select_threshold(
                probabilities[kind_mask], labels[kind_mask], false_negative_cost
            )
            if labels[kind_mask].any()
            else np.inf
        )
        for kind, kind_mask in zip(PII_KINDS, rows.T == 1)
    }
    return PiiDetector(context, trees, scaling, thresholds)


def _prepare_labeled_batch(
    rows: pa.RecordBatch,
) -> tuple[pa.RecordBatch, TextBatch, Candidates, set[tuple[int, int, int]]]:
    """Return the rows, their concatenated text, and the candidates and ground-truth spans within it."""
    text_batch = TextBatch(rows["text"].to_pylist())
    true_spans = {
        (PII_KINDS.index(span["kind"]), start + span["start"], start + span["end"])
        for start, spans in zip(text_batch.starts.tolist(), rows["spans"].to_pylist())
        for span in spans
    }
    return rows, text_batch, generate_candidates(text_batch), true_spans


def _fit_context_weights(texts: DataFrame) -> ContextWeights:
    def extract_evidence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, text_batch, candidates, true_spans in map(
            _prepare_labeled_batch, slice_text_batches(batches)
        ):
            yield pa.record_batch(
                ContextWeights.evidence(text_batch, candidates, true_spans)
            )

    evidence_df = texts.mapInArrow(extract_evidence, "slot bigint, hit boolean")
    counts = evidence_df.groupBy("slot").agg(F.count_if("hit"), F.count("*")).toArrow()
    return ContextWeights.from_counts(*(column.to_numpy() for column in counts.columns))


def _resolve_overlaps(text: str, passed: list[Finding]) -> list[Finding]:
    """Return all well-formed spans, plus the most probable non-overlapping candidates not contained in one."""
    well_formed = sorted(
        (Finding(*span, True, 1.0) for span in find_well_formed_spans(text)),
        key=_start_key,
    )
    running_max_end = list(
        accumulate((found.end for found in well_formed), max, initial=0)
    )
    selected: list[Finding] = []
    for found in sorted(passed, key=_priority_key):
        index = bisect_left(selected, found.end, key=_start_key)
        if not index or selected[index - 1].end <= found.start:
            selected.insert(index, found)
    additional = [
        found
        for found in selected
        if found.end
        > running_max_end[bisect_left(well_formed, found.start + 1, key=_start_key)]
    ]
    return sorted(
        well_formed + additional,
        key=lambda found: (PII_KINDS.index(found.kind), found.start, found.end),
    )


def _priority_key(found: Finding) -> tuple:
    return (
        -found.probability,
        found.start - found.end,
        found.start,
        PII_KINDS.index(found.kind),
    )


def _start_key(found: Finding) -> int:
    return found.start
