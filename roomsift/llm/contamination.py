"""Detect benchmark contamination in documents by winnowing (Schleimer, Wilkerson and Aiken, 2003).

Documents and benchmark items are fingerprinted with the minimum k-gram hash of each window. Identical
windows get the same fingerprint, so no shared window is missed. After joining on fingerprints, each
match is expanded to the full windows that selected it, which are compared word for word with the
benchmark's windows.

A size-bounded bitmap filter drops most unmatched fingerprints before the shuffle. It has no false
negatives, so the result is exact for a benchmark of any size.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomsift.llm.arrays import gram_hashes, stable_argsort, to_struct_list_array
from roomsift.llm.documents import KEY, key_columns, select_keyed_rows
from roomsift.llm.tasks import apply_text_udf
from roomsift.llm.words import ALPHANUMERIC, Words
from roomsift.operators.joins import semi_join, lookup
from roomsift.sources.scratch import materialize

WINDOW_WORDS = 13
GRAM_WORDS = 7

# A document is contaminated if at least 1 / WORDS_PER_HIT of its words match the benchmark.
WORDS_PER_HIT = 20

# Filter bits per benchmark fingerprint, and the maximum filter size in 64-bit cells.
FILTER_BITS_PER_FINGERPRINT = 2048
MAX_FILTER_CELLS = 1 << 22

_WINNOWED_FIELDS = """
    n_words bigint, seeds array<struct<fingerprint: bigint, size: int, start: bigint, words: string>>"""


def compute_benchmark_overlap(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    gram: int = GRAM_WORDS,
    words_per_hit: int = WORDS_PER_HIT,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``spans``, ``item_ids`` and ``contaminated`` for each row.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased. A word counts as a
    hit if it is part of a match with ``window`` consecutive words of a benchmark item, or with all of a
    shorter item. ``spans`` holds the ranges of hits, and ``item_ids`` the matched ids as sorted strings.

    Null or empty text has no words: such a document is clean, and such an item matches nothing.
    Duplicate items count once, and a null ``item_id`` is reported as an empty string.
    """
    return _compute_overlap(documents, benchmark, window, gram, words_per_hit).drop(
        *KEY
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    gram: int = GRAM_WORDS,
    words_per_hit: int = WORDS_PER_HIT,
) -> DataFrame:
    """Drop the rows that ``compute_benchmark_overlap`` flags as contaminated, leaving the rest unchanged."""
    flagged_df = _compute_overlap(
        documents, benchmark, window, gram, words_per_hit
    ).filter("contaminated")
    # Materialize the keys so Spark knows their size and can avoid shuffling the texts when there are few keys.
    contaminated_keys = materialize(flagged_df.select(*KEY).distinct())
    return lookup(
        select_keyed_rows(documents), contaminated_keys, KEY, "left_anti"
    ).select("row.*")


def _compute_overlap(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int,
    gram: int,
    words_per_hit: int,
) -> DataFrame:
    if min(window, gram) < 1:
        raise ValueError(f"window and gram must be at least 1, not {window} and {gram}")
    item_id = F.expr("nvl(string(item_id), '') AS item_id")
    items = benchmark.select(item_id, _winnow_items(window, gram).alias("found"))
    item_seeds = materialize(items.select("item_id", F.inline("found.seeds")))
    count, sizes = item_seeds.agg(F.count("*"), F.collect_set("size")).first()

    winnowed_col = _winnow_documents(
        sorted(sizes) or [window], gram, _broadcast_bit_filter(item_seeds, count)
    )
    winnowed_df = documents.select(
        *key_columns(), F.col("doc_id").cast("long"), winnowed_col.alias("found")
    )
    winnowed_df = materialize(winnowed_df.select(*KEY, "doc_id", "found.*"))

    matched_seeds = semi_join(
        winnowed_df.select(*KEY, F.inline("seeds")), item_seeds, ["fingerprint", "size"]
    )
    item_windows = (
        _expand_seeds(item_seeds, "item_id")
        .groupBy("words")
        .agg(F.collect_set("item_id").alias("ids"))
    )
    matched_windows = lookup(
        _expand_seeds(matched_seeds, *KEY), item_windows, ["words"]
    )
    document_matches = matched_windows.groupBy(*KEY).agg(
        F.expr(
            "sort_array(collect_set(struct(start, start + size AS end))) AS windows"
        ),
        F.expr("sort_array(array_distinct(flatten(collect_set(ids)))) AS item_ids"),
    )
    return (
        lookup(winnowed_df.drop("seeds"), _merge_windows(document_matches), KEY, "left")
        .withColumn(
            "n_hit",
            F.expr(
                "nvl(aggregate(spans, 0L, (n, span) -> n + span.end - span.start), 0)"
            ),
        )
        .selectExpr(
            *KEY,
            "doc_id",
            "n_words",
            "n_hit",
            "nvl(spans, array()) AS spans",
            "nvl(item_ids, array()) AS item_ids",
            f"n_hit > 0 AND {words_per_hit} * n_hit >= n_words AS contaminated",
        )
    )


def _expand_seeds(seeds: DataFrame, *keys: str) -> DataFrame:
    """Explode each seed into the ``start``, ``size`` and ``words`` of every window that selected it."""
    return (
        seeds.withColumn("words", F.split(F.rtrim("words"), " "))
        .selectExpr(
            *keys,
            "start",
            "size",
            """posexplode(
                transform(sequence(1, size(words) - size + 1), at -> array_join(slice(words, at, size), ' '))
            ) AS (step, words)""",
        )
        .selectExpr(*keys, "start + step AS start", "size", "words")
    )


def _merge_windows(rows: DataFrame) -> DataFrame:
    """Merge ``windows`` into ``spans``, splitting where a sorted start exceeds the previous sorted end."""
    return (
        rows.withColumns(
            {"starts": F.col("windows.start"), "ends": F.sort_array("windows.end")}
        )
        .withColumns(
            {
                "start": F.expr(
                    "filter(starts, (start, n) -> n = 0 OR start > get(ends, n - 1))"
                ),
                "end": F.expr(
                    "filter(ends, (end, n) -> nvl(get(starts, n + 1) > end, true))"
                ),
            }
        )
        .select(*KEY, "item_ids", F.arrays_zip("start", "end").alias("spans"))
    )


def _winnow_items(window: int, gram: int) -> Column:
    def winnow(texts: pa.Array) -> dict:
        words = Words.split(texts, ALPHANUMERIC)
        item_window_sizes = np.clip(words.counts, 1, window)
        sizes = np.unique(item_window_sizes).tolist()
        return _winnow(
            words,
            sizes,
            gram,
            lambda size, text_ids, _: item_window_sizes[text_ids] == size,
        )

    return apply_text_udf(winnow, _WINNOWED_FIELDS, "text")


def _winnow_documents(sizes: Sequence[int], gram: int, bit_filter: Broadcast) -> Column:
    def might_match(
        size: int, text_ids: np.ndarray, fingerprints: np.ndarray
    ) -> np.ndarray:
        bitmap = bit_filter.value
        return (
            bitmap[fingerprints >> 6 & len(bitmap) - 1] >> (fingerprints & 63) & 1 == 1
        )

    def winnow(texts: pa.Array) -> dict:
        return _winnow(Words.split(texts, ALPHANUMERIC), sizes, gram, might_match)

    return apply_text_udf(winnow, _WINNOWED_FIELDS, "text")


def _winnow(
    words: Words, sizes: Sequence[int], gram: int, predicate: Callable[..., np.ndarray]
) -> dict:
    """Return the fingerprints that pass ``predicate`` for each window size, with the words their windows cover."""
    hashes, results = words.hashes(), []
    for size in sizes:
        k = min(gram, size)
        text_ids, starts, lengths, min_hashes = words.minimiser_runs(
            gram_hashes(hashes, k).view(np.int64), k, size
        )
        indices = np.flatnonzero(predicate(size, text_ids, min_hashes))
        filtered = [
            values[indices] for values in (text_ids, starts, lengths, min_hashes)
        ]
        results.append([*filtered, np.full(len(indices), size)])
    columns = np.hstack(results)
    text_ids, starts, lengths, fingerprint, size = columns.take(
        stable_argsort(columns[0]), axis=1
    )
    seeds = to_struct_list_array(
        text_ids.searchsorted(np.arange(len(words.bounds))),
        fingerprint=fingerprint,
        size=size,
        start=starts - words.bounds[text_ids],
        words=words.phrases(starts, lengths),
    )
    return {"n_words": words.counts, "seeds": seeds}


def _broadcast_bit_filter(seeds: DataFrame, count: int) -> Broadcast:
    """Build and broadcast a bitmap indexed by the low bits of each fingerprint."""
    num_cells = min(
        1 << (count * FILTER_BITS_PER_FINGERPRINT // 64).bit_length(), MAX_FILTER_CELLS
    )
    by_cell = seeds.groupBy(
        F.expr(f"shiftright(fingerprint, 6) & {num_cells - 1} AS cell")
    )
    nonzero_cells = by_cell.agg(
        F.expr("bit_or(shiftleft(1L, int(fingerprint & 63))) AS bits")
    ).toArrow()
    bitmap = np.zeros(num_cells, np.int64)
    bitmap[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    return seeds.sparkSession.sparkContext.broadcast(bitmap)
