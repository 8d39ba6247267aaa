"""Toxicity scoring with non-negative positive-unlabelled (PU) learning (Kiryo et al., 2017).

Moderators confirm toxic texts, but rarely label clean ones. Unlabelled text is toxic with a known
class prior, so the risk on clean text can be estimated without negative examples: it is the risk on
the unlabelled text minus the prior times the risk on the positives. An overfitting model drives
this estimate below zero, and training then uses gradient ascent until it is positive again.

The classifier is linear in the scaled frequencies of words and word prefixes. Its features are the
terms that are significantly more common in confirmed texts than in clean ones, as counted in Spark.
Texts are deduplicated so that one heavily repeated post cannot dominate training.
The examples stay in Spark, which sums their gradients. The driver holds only the weights.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomsift.llm.arrays import (
    dictionary_encode,
    offsets_to_row_indices,
    concat_ranges,
    row_hashes,
    to_struct_list_array,
)
from roomsift.llm.boosting import sigmoid
from roomsift.llm.documents import sample_by_id_hash
from roomsift.llm.tasks import apply_text_udf, slice_text_batches, whole_text
from roomsift.llm.words import ALPHANUMERIC, Words
from roomsift.operators.joins import semi_join, lookup
from roomsift.sources.scratch import materialize

# Maximum training sample size, applied separately to confirmed and unlabelled texts.
MAX_EXAMPLES = 50_000

# Number of hash slots for deduplication. Only texts in a slot with duplicates are shuffled and compared.
COPY_SLOTS = 1 << 22

# Prefix lengths used as stems, so that inflected forms share features.
STEMS = (4, 5, 6, 7)

# A feature needs this lift in confirmed over clean texts, and must reach one of these log-likelihood ratios.
# Occurrences within a text are not independent, so they are capped and have a higher threshold.
MIN_LIFT = 3
MIN_SUPPORT = {"texts": 5, "uses": 9}
USES_PER_TEXT = 3

# Feature hashing into 2**SLOT_BITS slots bounds the model size. Colliding terms share a weight.
SLOT_BITS = 22

# Each step is one Spark job. The learning rate decays linearly from this value towards zero.
STEPS = 24
LEARNING_RATE = 0.7

# L1 regularization strength: the cost of a unit of weight, measured in false negatives.
L1_PENALTY = 0.05

# Fraction of a text's features dropped at each step. Without dropout, a prefix co-adapts with the words
# that share it, and gets too little weight to detect an unseen form of the word.
DROPOUT = 0.2

_ENTRIES_FIELD = "entries array<struct<column: int, value: double>>"
EXAMPLE_FIELDS = f"confirmed boolean, hash bigint, {_ENTRIES_FIELD}"

# Adam's decay rates for the first and second moment estimates.
_ADAM_BETAS = 0.8, 0.9

_FIXED_POINT_UNIT = 2.0**-30

# Offsets of the 6-bit fields in a term's hash, each of which selects one bit of the mask.
_MASK_SHIFTS = (0, 6, 12, 18)


class Examples(NamedTuple):
    """A sparse COO matrix: the row count ``rows``, and each entry's ``row``, ``column`` and ``value``."""

    rows: int
    row: np.ndarray
    column: np.ndarray
    value: np.ndarray

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Return the sigmoid of each row's margin. The last weight is the bias."""
        return sigmoid(
            np.bincount(self.row, self.value * weights[self.column], self.rows)
            + weights[-1]
        )

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Return the gradient of the score sum followed by the sum, as integer counts of ``_FIXED_POINT_UNIT``."""
        scores = self.scores(weights)
        derivatives = scores * (1 - scores) / _FIXED_POINT_UNIT
        gradient = np.bincount(
            self.column, np.rint(self.value * derivatives[self.row]), len(weights) - 1
        )
        return np.append(
            gradient, np.rint([derivatives, scores / _FIXED_POINT_UNIT]).sum(axis=1)
        ).astype(np.int64)


class Terms(NamedTuple):
    """The sorted hash ``slots`` of the features. Terms set bits in their slot's mask, as in a Bloom filter."""

    slots: np.ndarray
    masks: np.ndarray

    def features(self, hashes: np.ndarray) -> np.ndarray:
        """Return each term's index in ``slots``, or -1 if the term is not a feature."""
        slots = (hashes >> 64 - SLOT_BITS).view(np.int64)
        indices = (
            pc.index_in(slots, pa.array(self.slots)).fill_null(-1).to_numpy().copy()
        )
        matched = np.flatnonzero(indices >= 0)
        bits = [
            self.masks[indices[matched]] >> (hashes[matched] >> shift & 63) & 1
            for shift in _MASK_SHIFTS
        ]
        indices[matched[~np.all([*bits, hashes[matched]], axis=0)]] = -1
        return indices


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier over ``terms``. ``weights`` has one weight per slot, followed by the bias."""

    terms: Terms
    weights: np.ndarray

    def score(self, text: Column | str = "text") -> Column:
        """Score each text from 0 (clean) to 1 (toxic). Null and empty texts get the minimum score."""

        def score_batch(texts: pa.Array) -> dict:
            return {"score": _features(texts, self.terms).scores(self.weights)}

        return apply_text_udf(score_batch, "score double", text)["score"]


def compute_toxic_fraction(documents: DataFrame, labels: DataFrame) -> float:
    """Return the fraction of distinct labelled texts with ``toxic`` = 1 on any copy, or 0 if none is labelled."""
    doc_labels = labels.groupBy("doc_id").agg(F.expr("max(int(toxic = 1)) AS toxic"))
    labelled = lookup(_hashed(documents).drop("text"), doc_labels, ["doc_id"])
    return (
        labelled.groupBy("hash")
        .agg(F.max("toxic").alias("toxic"))
        .agg(F.avg("toxic"))
        .first()[0]
        or 0
    )


def train_toxicity_model(
    documents: DataFrame,
    confirmed: DataFrame,
    prior: float,
    max_examples: int = MAX_EXAMPLES,
) -> ToxicityModel:
    """Train with the documents whose ``doc_id`` is in ``confirmed`` as positives, and all documents as unlabelled.

    ``prior`` is the fraction of distinct texts that are toxic, as estimated by ``compute_toxic_fraction``.
    A text is confirmed if any of its duplicates is, and examples are sampled by a hash of their lowest id.
    Null, duplicate and unknown confirmed ids are ignored. If there are no confirmed texts or no
    predictive terms, every text scores the prior.
    """
    if not 0 <= prior <= 1:
        raise ValueError(f"prior must be a share from 0 to 1, not {prior}")
    hashed_docs = _hashed(documents)
    hashes = materialize(hashed_docs.drop("text"))
    texts = _distinct_texts(hashed_docs, hashes)

    def sample_texts(df: DataFrame) -> DataFrame:
        distinct = df.groupBy("hash").agg(F.min("doc_id").alias("doc_id"))
        sampled = materialize(
            sample_by_id_hash(distinct, max_examples)
            .orderBy("draw", "hash")
            .limit(max_examples)
        )
        return texts.join(F.broadcast(sampled), "hash", "left_semi")

    positives = materialize(sample_texts(semi_join(hashes, confirmed, ["doc_id"])))
    terms = _select_predictive_terms(texts, positives, prior)
    if not len(terms.slots):
        clipped_prior = np.clip(prior, 1e-9, 1 - 1e-9)
        return ToxicityModel(terms, np.log([clipped_prior / (1 - clipped_prior)]))
    train_set = positives.withColumn("confirmed", F.lit(True))
    train_set = train_set.unionByName(
        sample_texts(hashes).withColumn("confirmed", F.lit(False))
    )
    examples = train_set.select(
        "confirmed", "hash", _entries(terms).alias("entries")
    ).hint("rebalance")
    return ToxicityModel(
        terms, minimise_risk(materialize(examples), len(terms.slots), prior)
    )


def minimise_risk(examples: DataFrame, num_features: int, prior: float) -> np.ndarray:
    """Minimise the non-negative PU risk with Adam, returning non-negative weights followed by the bias.

    ``examples`` is a materialized DataFrame of ``EXAMPLE_FIELDS``. It stays in Spark, which sums the gradients.
    """
    sample_sizes = examples.selectExpr(
        "count_if(NOT confirmed)", "count_if(confirmed)"
    ).first()
    weights = np.append(np.zeros(num_features), -2.0)
    penalty = np.append(np.full(num_features, L1_PENALTY * prior / sample_sizes[1]), 0)
    moment1, moment2 = np.zeros((2, num_features + 1))
    for step in range(1, STEPS + 1):
        gradient = (
            risk_gradient(score_sums(examples, weights, step), sample_sizes, prior)
            + penalty
        )
        moment1 = _ADAM_BETAS[0] * moment1 + (1 - _ADAM_BETAS[0]) * gradient
        moment2 = _ADAM_BETAS[1] * moment2 + (1 - _ADAM_BETAS[1]) * gradient**2
        direction = (
            moment1
            / (1 - _ADAM_BETAS[0] ** step)
            / (np.sqrt(moment2 / (1 - _ADAM_BETAS[1] ** step)) + 1e-12)
        )
        weights -= LEARNING_RATE * (1 - (step - 1) / STEPS) * direction
        weights[:-1] = np.maximum(weights[:-1], 0)
    return weights


def risk_gradient(
    sums: np.ndarray, sample_sizes: Sequence[int], prior: float
) -> np.ndarray:
    """Return the PU risk gradient, or the negated gradient of the clean-text risk if that risk is negative."""
    unlabelled_mean, positive_mean = sums / np.reshape(sample_sizes, (2, 1))
    clean_risk = unlabelled_mean - prior * positive_mean
    return (clean_risk - prior * positive_mean if clean_risk[-1] >= 0 else -clean_risk)[
        :-1
    ]


def score_sums(
    examples: DataFrame, weights: np.ndarray, seed: int, dropout: float = DROPOUT
) -> np.ndarray:
    """Return the gradient of the score sum followed by the sum, for unlabelled and for confirmed examples.

    Tasks accumulate fixed-point integers, so the result does not depend on the partitioning.
    """
    shape = 2, len(weights) + 1

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape, np.int64)
        for batch in batches:
            for is_confirmed, group_sums in zip((False, True), sums):
                rows = batch.filter(pc.equal(batch["confirmed"], is_confirmed))
                row = rows["entries"].value_parent_indices().to_numpy()
                column, value = (
                    field.to_numpy() for field in rows["entries"].flatten().flatten()
                )
                draws = (
                    row_hashes(
                        [rows["hash"].to_numpy()[row], column, np.full(len(row), seed)]
                    )
                    / 2**64
                )
                group_sums += Examples(
                    len(rows), row, column, value * (draws >= dropout)
                ).sums(weights)
        yield pa.record_batch({"place": np.flatnonzero(sums), "value": sums[sums != 0]})

    totals = (
        examples.mapInArrow(aggregate_partition, "place bigint, value bigint")
        .groupBy("place")
        .sum("value")
        .toArrow()
    )
    indices, values = (column.to_numpy() for column in totals.columns)
    return (
        np.bincount(indices, values, np.prod(shape)).reshape(shape) * _FIXED_POINT_UNIT
    )


def _hashed(documents: DataFrame) -> DataFrame:
    return documents.select("doc_id", whole_text().alias("text")).withColumn(
        "hash", F.xxhash64("text")
    )


def _distinct_texts(hashed_docs: DataFrame, hashes: DataFrame) -> DataFrame:
    """Deduplicate by ``text``, keeping its ``hash`` and lowest ``doc_id``.

    ``hashes`` is ``hashed_docs`` without the ``text`` column.
    """
    slot = F.pmod("hash", COPY_SLOTS).alias("slot")
    duplicate_hashes = hashes.groupBy("hash").count().filter("count > 1")
    duplicate_slots = F.broadcast(materialize(duplicate_hashes.select(slot).distinct()))
    texts = hashed_docs.select("*", slot)
    candidate_groups = texts.join(duplicate_slots, "slot", "left_semi").groupBy(
        "hash", "text"
    )
    deduplicated = materialize(candidate_groups.agg(F.min("doc_id").alias("doc_id")))
    return (
        texts.join(duplicate_slots, "slot", "left_anti")
        .drop("slot")
        .unionByName(deduplicated)
    )


def _term_counts(texts: pa.Array, terms: Terms | None) -> tuple[np.ndarray, ...]:
    """Count the occurrences of ``terms`` in each text, or of all terms if ``terms`` is None.

    Returns the terms; the text index, term index and count of each pair; and the word count per text.
    """
    words = Words.split(pc.utf8_lower(texts), ALPHANUMERIC)
    encoded = words.strings().dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.large_string())
    # A whole word includes its space, so it is never the same term as a prefix of another word.
    lengths = pc.utf8_length(vocabulary).to_numpy()
    hashes = np.zeros((len(vocabulary), len(STEMS) + 1), np.uint64)
    hashes[:, 0] = ~Words.of_phrases(vocabulary).hashes()
    for column, length in enumerate(STEMS, 1):
        stems = pc.utf8_slice_codeunits(vocabulary.filter(lengths > length), 0, length)
        hashes[lengths > length, column] = Words.split(stems, ALPHANUMERIC).hashes()

    if terms is None:
        indices = np.full(hashes.size, -1)
        terms, indices[hashes.ravel() > 0] = dictionary_encode(hashes[hashes > 0])
    else:
        indices = terms.features(hashes.ravel())
    terms_per_word = (indices.reshape(hashes.shape) >= 0).sum(axis=1)
    word_ids = encoded.indices.to_numpy()
    term_ids = indices[indices >= 0][
        concat_ranges(
            (terms_per_word.cumsum() - terms_per_word)[word_ids],
            terms_per_word[word_ids],
        )
    ]
    text_ids = np.repeat(offsets_to_row_indices(words.bounds), terms_per_word[word_ids])
    pairs, counts = np.unique(text_ids << 32 | term_ids, return_counts=True)
    return terms, pairs >> 32, pairs & 0xFFFFFFFF, counts, words.counts


def _features(texts: pa.Array, terms: Terms) -> Examples:
    """Compute the square root of each term's count per 100 words, downweighting isolated words in long texts."""
    _, text_ids, term_ids, counts, word_counts = _term_counts(texts, terms)
    return Examples(
        len(texts),
        text_ids,
        term_ids,
        np.sqrt(100 * counts / np.maximum(word_counts[text_ids], 100)),
    )


def _term_frequencies(texts: DataFrame) -> DataFrame:
    """Return each ``term`` with its document frequency (``texts``) and occurrences capped per text (``uses``)."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slice_text_batches(batches, max_bytes=1 << 22):
            term_hashes, _, term_ids, counts, _ = _term_counts(rows["text"], None)
            doc_freqs = np.bincount(term_ids)
            term_freqs = np.bincount(term_ids, np.minimum(counts, USES_PER_TEXT))
            nonzero = np.flatnonzero(doc_freqs)
            columns = [
                term_hashes[nonzero].view(np.int64),
                doc_freqs[nonzero],
                term_freqs[nonzero].astype(np.int64),
            ]
            yield pa.record_batch(columns, ["term", "texts", "uses"])

    counts = texts.select("text").mapInArrow(
        count_terms, "term bigint, texts bigint, uses bigint"
    )
    return counts.groupBy("term").agg(
        F.sum("texts").alias("texts"), F.sum("uses").alias("uses")
    )


def _select_predictive_terms(
    texts: DataFrame, positives: DataFrame, prior: float
) -> Terms:
    """Select the terms that are significantly overrepresented in confirmed texts."""
    positive_rate = positives.count() / max(texts.count(), 1)
    if not positive_rate:
        return Terms(np.zeros(0, np.int64), np.zeros(0, np.uint64))
    candidates = _term_frequencies(positives).filter("texts > 1")
    counts = candidates.alias("confirmed").join(
        _term_frequencies(texts).alias("overall"), "term"
    )
    is_predictive = F.lit(False)
    for metric, threshold in MIN_SUPPORT.items():
        observed = F.col(f"confirmed.{metric}")
        expected = positive_rate * F.col(f"overall.{metric}")
        # Toxic texts account for prior * observed of the expected count, and clean texts for the rest.
        has_min_lift = (1 - prior) * observed >= MIN_LIFT * (
            expected - prior * observed
        )
        is_predictive |= has_min_lift & (
            observed * F.log(observed / expected) - observed + expected >= threshold
        )
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(term, {shift}) & 63))" for shift in _MASK_SHIFTS
    )
    by_slot = counts.filter(is_predictive).groupBy(
        F.shiftrightunsigned("term", 64 - SLOT_BITS).alias("slot")
    )
    slots, masks = (
        by_slot.agg(F.expr(f"bit_or({mask_sql})")).toArrow().sort_by("slot").columns
    )
    return Terms(slots.to_numpy(), masks.to_numpy().view(np.uint64))


def _entries(terms: Terms) -> Column:
    def build_entries(texts: pa.Array) -> dict:
        num_rows, row, column, value = _features(texts, terms)
        return {
            "entries": to_struct_list_array(
                row.searchsorted(np.arange(num_rows + 1)), column=column, value=value
            )
        }

    return apply_text_udf(build_entries, _ENTRIES_FIELD, "text")["entries"]
