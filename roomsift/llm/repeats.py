"""Exact span deduplication using super-k-mer partitioning (Deorowicz et al., "KMC 2", 2015).

Identical word windows have the same minimiser (their lowest-ranked short n-gram). Consecutive windows
usually share a minimiser, so they are shuffled to its bucket as one string, a super-k-mer. Each word
is therefore shuffled about three times instead of once per window. Sorting a bucket groups identical
windows. Hashes are only used to partition and sort: a window is a duplicate only if it matches an
earlier one byte for byte.

Two measures limit bucket skew. Frequent n-grams rank last, so a common line does not become the
minimiser of the many distinct windows around it. Identical super-k-mers are also deduplicated
map-side, so a task emits only the first occurrence of a common passage. If a bucket is still too large
for its task, its windows fall back to Spark, which repartitions them and sorts them on disk.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roomsift.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    gram_hashes,
    runs,
    stable_argsort,
)
from roomsift.llm.blocks import (
    BLOCK_FIELDS,
    BucketPartitioner,
    build_record_batch,
    pack,
    unpack,
)
from roomsift.llm.documents import KEY, select_keyed_texts
from roomsift.llm.job_chain import eager_shuffle_cleanup
from roomsift.llm.tasks import (
    group_sorted_batches,
    batch_by_size,
    iter_slices,
    estimate_num_partitions,
    slice_text_batches,
)
from roomsift.llm.words import CASE_SENSITIVE, Words
from roomsift.operators.joins import lookup
from roomsift.sources.scratch import materialize

WINDOW_WORDS = 20
MINIMISER_WORDS = 4

# Bytes of super-k-mer text that a task buffers at a time. Memory use is about eight times this.
BYTES_PER_TASK = 24 << 20

# Cap on the frequent n-grams ranked last, and the minimum document frequency in a slice to be counted.
MAX_FREQUENT_GRAMS = 1 << 15
MIN_SLICE_FREQUENCY = 3

# Number of hash bits used to index the lookup table of frequent n-grams.
_MARK_BITS = 23

RESULT_FIELDS = "doc_id bigint, text string, n_words bigint, n_removed bigint"
_SPAN_FIELDS = "ordinal bigint, version bigint, start bigint, end bigint"


def remove_duplicate_spans(
    documents: DataFrame,
    window: int = WINDOW_WORDS,
    minimiser_size: int = MINIMISER_WORDS,
    task_bytes: int = BYTES_PER_TASK,
) -> DataFrame:
    """Remove the words of every window that occurred earlier, and return ``RESULT_FIELDS`` for each row.

    Words are split on ASCII whitespace and compared verbatim; the remaining words are joined with single
    spaces. "Earlier" means in a document with a lower id or at a lower offset in the same document, always
    in the original input. Nothing is removed from texts shorter than ``window`` words, and null text
    becomes an empty string. Identical rows are not deduplicated against each other. Different texts with
    the same id are ordered by checksum.
    """
    texts = select_keyed_texts(documents)
    spans_df = find_duplicate_spans(texts, window, minimiser_size, task_bytes)
    doc_spans_df = spans_df.groupBy(*KEY).agg(
        F.collect_set(F.struct("start", "end")).alias("cuts")
    )
    schema = to_arrow_schema(StructType.fromDDL(RESULT_FIELDS))

    def remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slice_text_batches(batches):
            words = Words.split(rows["text"], CASE_SENSITIVE)
            doc_offsets = np.repeat(
                words.bounds[:-1], rows["cuts"].value_lengths().fill_null(0).to_numpy()
            )
            start_counts, end_counts = (
                np.bincount(
                    doc_offsets + endpoints.to_numpy(), minlength=len(words.edges)
                )
                for endpoints in rows["cuts"].flatten().flatten()
            )
            retained_indices = np.flatnonzero(
                np.cumsum(start_counts - end_counts)[:-1] == 0
            )
            bounds = retained_indices.searchsorted(words.bounds)
            text = pc.ascii_rtrim(
                words.joined(retained_indices, bounds).cast(pa.string()), " "
            )
            removed_counts = words.counts - np.diff(bounds)
            yield pa.record_batch(
                [rows["doc_id"], text, words.counts, removed_counts], schema
            )

    return (
        lookup(texts, doc_spans_df, KEY, "left")
        .select("doc_id", "text", "cuts")
        .mapInArrow(remove_spans, RESULT_FIELDS)
    )


def find_duplicate_spans(
    texts: DataFrame, window: int, minimiser_size: int, task_bytes: int
) -> DataFrame:
    """Return the ``KEY``, ``start`` and ``end`` of each duplicate word span. Spans may overlap."""
    if not 0 < minimiser_size <= window:
        raise ValueError(f"a minimiser has 1 to {window} words, not {minimiser_size}")
    sc = texts.sparkSession.sparkContext
    frequent_grams = sc.broadcast(_find_frequent_grams(texts, minimiser_size))
    text_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    replication_factor = 1 + 2 * (window - 1) / (window - minimiser_size + 2)
    partitioner = BucketPartitioner.to(
        estimate_num_partitions(
            texts, int(text_bytes * replication_factor), task_bytes
        ),
        texts,
    )
    shuffle_fields = f"{BLOCK_FIELDS}, {_SPAN_FIELDS}"
    output_fields = f"{_SPAN_FIELDS}, window binary"
    shuffle_schema, output_schema = map(
        to_arrow_schema, map(StructType.fromDDL, (shuffle_fields, output_fields))
    )

    def emit_super_kmers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        is_frequent = np.zeros(1 << _MARK_BITS, bool)
        is_frequent[frequent_grams.value >> 64 - _MARK_BITS] = True
        slices = slice_text_batches(batches)
        super_kmers = (
            _build_super_kmers(
                rows, window, minimiser_size, is_frequent, partitioner.buckets
            )
            for rows in slices
        )
        for chunk in batch_by_size(super_kmers, _Passages.size, task_bytes):
            unique_passages, spans = _Passages.drain(chunk).settle()
            yield build_record_batch(
                shuffle_schema, **unique_passages.packed(partitioner.per_task)
            )
            yield build_record_batch(
                shuffle_schema,
                bucket=(spans["ordinal"] ^ spans["version"]) % partitioner.tasks,
                **spans,
            )

    def repack_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            yield batch.filter(batch["block"].is_null())
            for chunk in batch_by_size(
                _Passages.unpacked(batch), _Passages.size, task_bytes // 8
            ):
                buffer.append(_Passages.drain(chunk))
                if sum(map(_Passages.size, buffer)) >= task_bytes:
                    yield build_record_batch(
                        shuffle_schema, **_Passages.drain(buffer).packed()
                    )
        if buffer:
            yield build_record_batch(shuffle_schema, **_Passages.drain(buffer).packed())

    def find_partition_duplicates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, bucket in group_sorted_batches(batches, "bucket"):
            yield from (
                build_record_batch(output_schema, **columns)
                for columns in _find_bucket_duplicates(bucket, window, task_bytes)
            )

    # Sort for determinism, so that a retried task deduplicates and emits the same passages.
    blocks_df = (
        texts.select(*KEY, "text")
        .sortWithinPartitions(*KEY)
        .mapInArrow(emit_super_kmers, shuffle_fields)
    )
    with eager_shuffle_cleanup(texts.sparkSession):
        spans_df = materialize(
            partitioner.deliver(blocks_df, repack_by_bucket, shuffle_fields).mapInArrow(
                find_partition_duplicates, output_fields
            )
        )
    overflow_df = spans_df.where("window IS NOT NULL")
    position = F.struct(*KEY, "start")
    earliest_df = overflow_df.groupBy("window").agg(F.min(position).alias("earliest"))
    duplicates_df = lookup(overflow_df, earliest_df, ["window"]).where(
        position != F.col("earliest")
    )
    return (
        spans_df.where("window IS NULL")
        .unionByName(duplicates_df.drop("earliest"))
        .drop("window")
    )


def _find_bucket_duplicates(
    batches: Iterator[pa.RecordBatch], window: int, task_bytes: int
) -> Iterator[dict]:
    """Yield a bucket's duplicate spans. If it exceeds the memory limit, also yield its unresolved windows."""
    buffer, has_overflowed = [], False
    for batch in batches:
        resolved_spans = batch.drop_columns(["bucket", "block"]).drop_null()
        yield dict(zip(resolved_spans.column_names, resolved_spans.columns))
        for chunk in batch_by_size(
            _Passages.unpacked(batch), _Passages.size, task_bytes // 8
        ):
            buffer.append(_Passages.drain(chunk))
            if sum(map(_Passages.size, buffer)) > 2 * task_bytes:
                unique_passages, spans = _Passages.drain(buffer).settle()
                yield spans
                if unique_passages.size() < 1.5 * task_bytes:
                    buffer = [unique_passages]
                else:
                    has_overflowed = True
                    yield from _iter_windows(unique_passages, window)
    if buffer:
        unique_passages, spans = _Passages.drain(buffer).settle()
        yield spans
        if has_overflowed:
            yield from _iter_windows(unique_passages, window)
        else:
            yield from (
                collisions.settle()[1]
                for collisions in _iter_colliding_windows(unique_passages, window)
            )


@dataclass(frozen=True)
class _Passages:
    """Passage strings and a metadata matrix with rows for ordinal, version, start, word count and bucket."""

    strings: pa.Array
    numbers: np.ndarray

    @classmethod
    def drain(cls, parts: list[Self]) -> Self:
        """Concatenate ``parts`` and clear the list to release their memory."""
        combined = cls(
            pa.concat_arrays([p.strings for p in parts]),
            np.hstack([p.numbers for p in parts]),
        )
        parts.clear()
        return combined

    @classmethod
    def unpacked(cls, batch: pa.RecordBatch) -> Iterable[Self]:
        for (*metadata, sizes), data in unpack(batch):
            yield cls(
                to_binary_array(data, sizes_to_offsets(sizes)),
                np.stack(metadata, dtype=np.int64),
            )

    def packed(self, buckets_per_task: int = 1) -> dict:
        """Pack one block per ``buckets_per_task`` buckets, storing each passage's relative bucket index."""
        sorted_passages = self.take(
            stable_argsort(self.numbers[-1] // buckets_per_task)
        )
        *positions, buckets = sorted_passages.numbers
        sizes = pc.binary_length(sorted_passages.strings).to_numpy()
        return pack(
            buckets // buckets_per_task,
            [*positions, buckets % buckets_per_task, sizes],
            sorted_passages.strings,
        )

    def size(self) -> int:
        return self.strings.nbytes

    def take(self, indices: np.ndarray) -> Self:
        return type(self)(
            self.strings.take(indices), self.numbers.take(indices, axis=1)
        )

    def settle(self) -> tuple[Self, dict]:
        """Deduplicate passages, returning the first occurrence of each string and the spans of later ones."""
        string_ids = self.strings.dictionary_encode().indices.to_numpy()
        is_duplicate = np.bincount(string_ids)[string_ids] > 1
        dup_indices = np.flatnonzero(is_duplicate)
        dup_indices = dup_indices[
            np.lexsort([*self.numbers[2::-1, dup_indices], string_ids[dup_indices]])
        ]
        run_starts, run_lengths = runs(string_ids[dup_indices])
        is_duplicate[dup_indices[run_starts]] = False
        is_later = (
            self.numbers[:3, dup_indices]
            != self.numbers[:3, np.repeat(dup_indices[run_starts], run_lengths)]
        ).any(axis=0)
        return self.take(np.flatnonzero(~is_duplicate)), _merge_spans(
            self.numbers[:4, dup_indices[is_later]]
        )


def _merge_spans(positions: np.ndarray) -> dict:
    """Convert a position matrix to span columns, merging overlapping spans within each document."""
    ordinal, version, start, word_counts = positions[:, np.lexsort(positions[2::-1])]
    run_lengths = runs(ordinal, version)[1]
    doc_offsets = np.repeat(np.arange(len(run_lengths)) << 32, run_lengths)
    max_end = np.maximum.accumulate(doc_offsets + start + word_counts)
    run_starts, run_lengths = runs(np.cumsum(doc_offsets + start > np.roll(max_end, 1)))
    end = (max_end - doc_offsets)[run_starts + run_lengths - 1]
    return {
        "ordinal": ordinal[run_starts],
        "version": version[run_starts],
        "start": start[run_starts],
        "end": end,
    }


def _build_super_kmers(
    rows: pa.RecordBatch,
    window: int,
    minimiser_size: int,
    is_frequent: np.ndarray,
    num_buckets: int,
) -> _Passages:
    words = Words.split(rows["text"], CASE_SENSITIVE)
    grams = gram_hashes(words.hashes(), minimiser_size)
    ranks = (
        grams >> 1
        | is_frequent[(grams >> 64 - _MARK_BITS).view(np.int64)].astype(np.uint64) << 63
    )
    text_indices, starts, sizes, min_ranks = words.minimiser_runs(
        ranks, minimiser_size, window
    )
    key_columns = [rows[name].to_numpy()[text_indices] for name in KEY]
    metadata = np.stack(
        [
            *key_columns,
            starts - words.bounds[text_indices],
            sizes,
            (min_ranks % num_buckets).view(np.int64),
        ]
    )
    return _Passages(words.phrases(starts, sizes), metadata)


def _iter_windows(passages: _Passages, window: int) -> Iterator[dict]:
    for batch_slice in iter_slices(passages.strings):
        words = Words.of_phrases(passages.strings[batch_slice])
        passage_indices, window_starts = words.windows(window)
        ordinal, version, start = passages.numbers[:3, batch_slice][:, passage_indices]
        start += window_starts - words.bounds[passage_indices]
        strings = words.phrases(
            window_starts, np.full(len(window_starts), window)
        ).cast(pa.binary())
        yield dict(
            ordinal=ordinal,
            version=version,
            start=start,
            end=start + window,
            window=strings,
        )


def _iter_colliding_windows(
    passages: _Passages, window: int, batch_size: int = 1 << 16
) -> Iterator[_Passages]:
    """Yield batches of windows whose hash occurs more than once, keeping equal hashes in the same batch."""
    hashes = []
    for batch_slice in iter_slices(passages.strings):
        words = Words.of_phrases(passages.strings[batch_slice])
        hashes.append(gram_hashes(words.hashes(), window)[words.windows(window)[1]])
    hashes = np.concatenate(hashes)
    order = stable_argsort(hashes)
    sizes = runs(hashes[order])[1]
    collisions = order[np.repeat(sizes > 1, sizes)]
    group_offsets = sizes_to_offsets(sizes[sizes > 1])
    bounds = sizes_to_offsets(passages.numbers[3] - window + 1)
    for batch in np.split(
        collisions,
        np.unique(
            group_offsets[
                group_offsets.searchsorted(
                    range(batch_size, len(collisions), batch_size)
                )
            ]
        ),
    ):
        passage_indices = bounds.searchsorted(batch, "right") - 1
        offset = batch - bounds[passage_indices]
        unique_indices, inverse = np.unique(passage_indices, return_inverse=True)
        words = Words.of_phrases(passages.strings.take(unique_indices))
        metadata = passages.numbers[:, passage_indices]
        metadata[2], metadata[3] = metadata[2] + offset, window
        yield _Passages(
            words.phrases(words.bounds[inverse] + offset, metadata[3]), metadata
        )


def _find_frequent_grams(texts: DataFrame, size: int) -> np.ndarray:
    """Return hashes of n-grams with high document frequency. They affect partitioning, never the result."""

    def count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slice_text_batches(batches):
            words = Words.split(rows["text"], CASE_SENSITIVE)
            text_indices, starts = words.windows(size)
            hash_prefixes = gram_hashes(words.hashes(), size)[starts] >> 16
            pairs = np.sort(hash_prefixes << 16 | text_indices.view(np.uint64))
            grams = pairs[runs(pairs)[0]] >> 16 << 16
            run_starts, counts = runs(grams)
            is_frequent = counts >= MIN_SLICE_FREQUENCY
            yield pa.record_batch(
                {
                    "gram": grams[run_starts[is_frequent]].view(np.int64),
                    "texts": counts[is_frequent],
                }
            )

    counts_df = texts.select("text").mapInArrow(
        count_grams, "gram bigint, texts bigint"
    )
    totals_df = materialize(
        counts_df.groupBy("gram").agg(F.sum("texts").alias("texts"))
    )
    frequency_threshold = (
        totals_df.agg(F.sum("texts")).first()[0] or 0
    ) / MAX_FREQUENT_GRAMS
    return (
        totals_df.where(totals_df.texts > frequency_threshold)
        .toArrow()["gram"]
        .to_numpy()
        .view(np.uint64)
    )
