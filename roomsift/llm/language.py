"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter maps to a random +1/-1 vector. A trigram's vector binds its letter vectors: each is
rotated by its distance from the end, and the three are multiplied elementwise. A text's profile
bundles (sums) its trigram vectors, and a language's prototype bundles the profiles of its texts.
A text is assigned the language whose prototype has the highest cosine similarity to its profile.

Trigram counts are log-scaled: the weight grows by one each time the count doubles, so a heavily
repeated word does not dominate. All sums are integers, so they do not depend on partitioning.
"""

import hashlib
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomsift.llm.arrays import dictionary_encode, offsets_to_row_indices
from roomsift.llm.tasks import apply_text_udf, slice_text_batches, whole_text
from roomsift.llm.words import code_points

UNDETERMINED = "und"
DIMENSIONS = 2048

# Prototypes are collected to the driver and sent to every task, so this setting caps their number.
# The default is large enough for every language with an ISO code.
MAX_LANGUAGES_SETTING = "spark.roomsift.maxLanguages"
DEFAULT_MAX_LANGUAGES = 8192

# Minimum cosine similarity to keep a text. Unrelated profiles score 0 +- DIMENSIONS ** -0.5.
MIN_SCORE = 0.05

# Keep slices small: bundling multiplies a text-by-trigram matrix that gets sparser with more texts.
_SLICE_LIMITS = {"max_bytes": 1 << 18, "max_rows": 128}
_TRIGRAM_BATCH_SIZE = 256


@dataclass(frozen=True)
class _Trigrams:
    """The distinct trigrams in a batch, as three rows of indices into ``alphabet``, and their weights."""

    alphabet: list[str]
    letters: np.ndarray
    weights: np.ndarray

    def bundle(self, weights: np.ndarray, dimensions: int) -> np.ndarray:
        """Return the weighted sum of the trigram vectors for each row of ``weights``."""
        digests = b"".join(
            hashlib.shake_128(c.encode()).digest(dimensions // 8) for c in self.alphabet
        )
        # A set bit encodes -1, so XOR acts as multiplication. Each rotation shifts a vector by one byte.
        vectors = np.frombuffer(digests, np.uint8).reshape(len(self.alphabet), -1)
        first, second, third = (np.roll(vectors, shift, axis=1) for shift in (2, 1, 0))
        negative_weights = np.zeros((len(weights), dimensions))
        for start in range(0, weights.shape[1], _TRIGRAM_BATCH_SIZE):
            chunk = slice(start, start + _TRIGRAM_BATCH_SIZE)
            a, b, c = self.letters[:, chunk]
            trigram_bits = np.unpackbits(first[a] ^ second[b] ^ third[c], axis=1)
            negative_weights += weights[:, chunk] @ trigram_bits.astype(np.float32)
        return (
            weights.sum(axis=1, keepdims=True, dtype=np.float64) - 2 * negative_weights
        )


def _extract_trigrams(texts: pa.Array) -> _Trigrams:
    """Extract weighted trigrams of lowercased letters and marks.

    Texts are padded with a space at each end, and runs of other characters collapse to one space.
    """
    codes, offsets = code_points(pc.binary_join_element_wise("", texts, "", " "))
    unique_codes = np.flatnonzero(np.bincount(codes))
    normalized = [
        c.lower() if unicodedata.category(c)[0] in "LM" else " "
        for c in map(chr, unique_codes)
    ]
    alphabet, indices = np.unique(normalized, return_inverse=True)
    code_to_index = np.zeros(unique_codes[-1] + 1, np.int64)
    code_to_index[unique_codes] = indices
    letters = code_to_index[codes]
    keep_mask = letters > 0
    keep_mask[1:] |= letters[:-1] > 0
    keep_mask[offsets[:-1]] = True
    keep_indices = np.flatnonzero(keep_mask)
    letters = letters[keep_indices]
    row_ids = offsets_to_row_indices(keep_indices.searchsorted(offsets))

    base = len(alphabet)
    in_bounds = row_ids[:-2] == row_ids[2:]
    distinct, trigram_ids = dictionary_encode(
        ((letters[:-2] * base + letters[1:-1]) * base + letters[2:])[in_bounds]
    )
    counts = np.bincount(
        row_ids[2:][in_bounds] * len(distinct) + trigram_ids,
        minlength=len(texts) * len(distinct),
    )
    weights = np.zeros(len(counts), np.float32)
    nonzero = np.flatnonzero(counts > 0)
    weights[nonzero] = np.frexp(counts[nonzero])[1]
    trigram_letters = np.stack(
        [distinct // base**2, distinct // base % base, distinct % base]
    )
    return _Trigrams(
        alphabet.tolist(), trigram_letters, weights.reshape(len(texts), len(distinct))
    )


@dataclass(frozen=True)
class LanguagePrototypes:
    """The fitted languages in sorted order, with one row of ``vectors`` per language."""

    languages: tuple[str, ...]
    vectors: np.ndarray

    def identify(self, text: Column | str = "text") -> Column:
        """Return a struct of the nearest ``lang`` and its cosine similarity ``score``, clipped to [0, 1].

        Ties go to the language that sorts first. Null texts and texts without letters get "und"
        with score 0, as do all texts if no languages were fitted.
        """
        labels = np.array([*self.languages, UNDETERMINED], object)
        unit_vectors = _l2_normalize(self.vectors)

        def predict_batch(texts: pa.Array) -> dict:
            if not len(unit_vectors):
                return {
                    "lang": [UNDETERMINED] * len(texts),
                    "score": np.zeros(len(texts)),
                }
            trigrams = _extract_trigrams(texts)
            similarities = (
                _l2_normalize(trigrams.bundle(trigrams.weights, unit_vectors.shape[1]))
                @ unit_vectors.T
            )
            similarities = similarities.round(12)
            has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
                zero_copy_only=False
            )
            return {
                "lang": labels[np.where(has_letter, similarities.argmax(axis=1), -1)],
                "score": np.where(has_letter, similarities.max(axis=1).clip(0, 1), 0),
            }

        return apply_text_udf(
            predict_batch, "lang string, score double", text, **_SLICE_LIMITS
        )


def fit_prototypes(
    documents: DataFrame, dimensions: int = DIMENSIONS
) -> LanguagePrototypes:
    """Fit one prototype per ``lang`` by summing text profiles. Only per-task partial sums are shuffled.

    Rows whose language is null or "und", and texts without letters, are ignored. Duplicate rows
    are counted each time.
    """
    if dimensions < 8 or dimensions % 8:
        raise ValueError(f"dimensions must be a multiple of 8, not {dimensions}")

    def sum_profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = defaultdict(lambda: np.zeros(dimensions, np.int64))
        for batch in slice_text_batches(batches, **_SLICE_LIMITS):
            trigrams = _extract_trigrams(batch["text"])
            labels = batch["lang"].dictionary_encode()
            one_hot = (
                labels.indices.to_numpy() == np.arange(len(labels.dictionary))[:, None]
            )
            vectors = trigrams.bundle(
                one_hot.astype(np.float32) @ trigrams.weights, dimensions
            )
            for language, vector in zip(labels.dictionary.to_pylist(), vectors):
                sums[language] += vector.astype(np.int64)
        for language, vector in sums.items():
            if vector.any():
                columns = {
                    "lang": [language] * dimensions,
                    "place": np.arange(dimensions),
                    "value": vector,
                }
                yield pa.record_batch(columns)

    labeled_df = documents.select(
        F.col("lang").cast("string"), whole_text().alias("text")
    )
    labeled_df = labeled_df.filter(F.col("lang") != UNDETERMINED)
    partial_sums_df = labeled_df.mapInArrow(
        sum_profiles, "lang string, place bigint, value bigint"
    )
    sums_df = partial_sums_df.groupBy("lang", "place").agg(
        F.sum("value").alias("value")
    )
    vector_col = F.expr(
        "sort_array(collect_list(struct(place, value))).value AS vector"
    )
    vectors_df = sums_df.groupBy("lang").agg(vector_col)
    limit = int(
        documents.sparkSession.conf.get(
            MAX_LANGUAGES_SETTING, str(DEFAULT_MAX_LANGUAGES)
        )
    )
    table = vectors_df.orderBy("lang").limit(limit + 1).toArrow()
    if len(table) > limit:
        raise ValueError(
            f"the column lang has more than {limit} values; raise {MAX_LANGUAGES_SETTING}"
        )
    matrix = (
        pc.list_flatten(table["vector"])
        .to_numpy()
        .astype(np.float64)
        .reshape(-1, dimensions)
    )
    return LanguagePrototypes(tuple(table["lang"].to_pylist()), matrix)


def filter_known_languages(
    documents: DataFrame, prototypes: LanguagePrototypes, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep rows, unchanged, whose text contains a letter and scores at least ``min_score`` for a language.

    The threshold applies regardless of text length. If no languages were fitted, only a letter is required.
    """
    if not prototypes.languages:
        return documents.filter(F.col("text").rlike(r"\p{L}"))
    scored_df = documents.select(
        F.struct("*").alias("row"), prototypes.identify().alias("found")
    )
    return scored_df.filter(
        (scored_df.found.lang != UNDETERMINED) & (scored_df.found.score >= min_score)
    ).select("row.*")


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
