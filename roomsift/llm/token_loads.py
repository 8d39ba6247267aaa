"""Batch tokenized texts and look up their n-grams in sharded tables without scanning the tables.

A token batch sends one lookup request per distinct n-gram to the task that memory-maps its shard.
That task responds with the stored counts in request order, so responses need no keys. A second
shuffle joins the responses back to their batch. No task maps more than a few shards of a table.
"""

from collections.abc import Callable, Iterator, Mapping
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from roomsift.llm.arrays import (
    sizes_to_offsets,
    downcast,
    offsets_to_row_indices,
    to_struct_list_array,
)
from roomsift.llm.blocks import BucketPartitioner, build_record_batch, pack, unpack
from roomsift.llm.hash_tables import HashTable
from roomsift.llm.ngram_records import (
    RecordGroups,
    Records,
    joined,
    packed,
    assign_shards,
    restore_records,
)
from roomsift.llm.tasks import (
    SLICE_BYTES,
    group_sorted_batches,
    batch_by_size,
    estimate_num_partitions,
    slice_text_batches,
    whole_text,
)
from roomsift.llm.words import LOWER_CASE, Words

# Maximum number of shards per table that a lookup task memory-maps.
MAPPED_SHARDS = 32

# ``load`` is the token batch id. The row with ``size`` 0 holds the batch's text metadata and tokens.
# Other rows hold lookup requests or responses for n-grams of that size. ``log_counts`` is the sum
# needed to score a text under a unigram model.
_TEXT_FIELDS = {
    "doc_id": pa.int64(),
    "n_tokens": pa.int64(),
    "n_known": pa.int64(),
    "log_counts": pa.float64(),
}
_ROW_SCHEMA = pa.schema(
    {
        "load": pa.int64(),
        "size": pa.int32(),
        "bucket": pa.int32(),
        "block": pa.binary(),
        "texts": pa.list_(pa.struct(_TEXT_FIELDS)),
    }
)

# Sentinel hash for the end-of-text marker. No word hashes to this value.
_END_HASH = 0


class TokenBatch(NamedTuple):
    """A batch of texts, with metadata columns in ``texts`` and their concatenated ``tokens``."""

    number: int
    texts: dict[str, pa.Array]
    tokens: np.ndarray

    @property
    def bounds(self) -> np.ndarray:
        """The offsets of the texts in ``tokens``."""
        return sizes_to_offsets(self.texts["n_tokens"].to_numpy())

    def row(self) -> pa.RecordBatch:
        """Serialize the batch as one row of ``_ROW_SCHEMA``."""
        block = _pack_without_delta_encoding(
            np.zeros(len(self.tokens), np.uint8), [self.tokens]
        )
        return _build_record_batch(
            self.number,
            0,
            block
            | {"texts": to_struct_list_array([0, len(self.bounds) - 1], **self.texts)},
        )


def iter_token_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[TokenBatch]:
    """Deserialize token batches from rows with ``size`` 0."""
    for batch in batches:
        for batch_id, texts, ((_, tokens), _) in zip(
            batch["load"].to_pylist(), batch["texts"], unpack(batch)
        ):
            yield TokenBatch(
                batch_id, dict(zip(_TEXT_FIELDS, texts.values.flatten())), tokens
            )


def split_into_waves(token_batches: DataFrame, num_waves: int) -> list[DataFrame]:
    """Split materialized token batches into ``num_waves`` DataFrames of roughly equal size."""
    wave_key = F.shiftright("load", 32) + F.col("load") % (1 << 32)
    return [
        token_batches.where(wave_key % num_waves == wave) for wave in range(num_waves)
    ]


def tokenize_documents(
    documents: DataFrame, partitioner: BucketPartitioner, tokens_per_task: int
) -> DataFrame:
    """Tokenize documents into batches, each with its distinct word hashes and counts as unigram requests.

    A token is the index of its word among those requests. Batch ids depend on the partition id,
    so materialize the result before reading it more than once.
    """

    def hash_words(rows: pa.RecordBatch) -> tuple[pa.RecordBatch, np.ndarray]:
        words = Words.split(rows["text"], LOWER_CASE)
        metadata = rows.drop_columns("text").append_column(
            "n_tokens", pa.array(words.counts + 1)
        )
        return pa.concat_batches([metadata]), np.insert(
            words.hashes(), words.bounds[1:], _END_HASH
        )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = map(
            hash_words,
            slice_text_batches(
                batches, max_bytes=min(SLICE_BYTES, 2 * tokens_per_task)
            ),
        )
        for batch_index, group in enumerate(
            batch_by_size(chunks, lambda chunk: len(chunk[1]), tokens_per_task)
        ):
            rows = pa.concat_batches(part for part, _ in group)
            hashes = np.concatenate([part for _, part in group])
            batch_id = rows["task"][0].as_py() << 32 | batch_index
            words = RecordGroups.on_route([hashes], partitioner)
            metadata = build_record_batch(
                pa.schema(_TEXT_FIELDS),
                doc_id=rows["doc_id"],
                n_tokens=rows["n_tokens"],
            )
            yield TokenBatch(
                batch_id, dict(zip(_TEXT_FIELDS, metadata.columns)), words.places()
            ).row()
            yield _build_record_batch(
                batch_id,
                1,
                packed(words.examples([hashes]), [words.sizes], partitioner),
            )

    columns = (
        F.col("doc_id").cast("long"),
        whole_text().alias("text"),
        F.spark_partition_id().alias("task"),
    )
    return documents.select(*columns).mapInArrow(
        tokenize_partition, from_arrow_schema(_ROW_SCHEMA)
    )


def with_word_ids(
    token_batches: DataFrame, vocabulary: HashTable, prior: float, tokens_per_task: int
) -> DataFrame:
    """Map tokens to vocabulary ids, and compute ``n_known`` and ``log_counts`` for each text.

    ``token_batches`` is the materialized output of ``tokenize_documents``.
    """

    def map_to_word_ids(
        batch: TokenBatch, responses: Mapping[int, Records]
    ) -> pa.RecordBatch:
        (counts, ids), starts = responses[1], batch.bounds[:-1]
        word_stats = {"n_known": counts > 0, "log_counts": np.log10(counts + prior)}
        totals = {
            name: np.add.reduceat(column.take(batch.tokens), starts)
            for name, column in word_stats.items()
        }
        return TokenBatch(
            batch.number, batch.texts | totals, ids.take(batch.tokens)
        ).row()

    responses = _resolve_lookups(
        token_batches.where("size = 1"),
        {1: vocabulary},
        BucketPartitioner(vocabulary.shards),
        tokens_per_task,
    )
    return _apply_lookup_results(
        token_batches.where("size = 0"), responses, map_to_word_ids, _ROW_SCHEMA
    )


def lookup_ngram_counts(
    token_batches: DataFrame,
    extract_ngrams: Callable[[TokenBatch, int], Records],
    tables: Mapping[int, HashTable],
    process_batch: Callable[
        [TokenBatch, Iterator[tuple[Records, np.ndarray]]], pa.RecordBatch
    ],
    schema: pa.Schema,
    tokens_per_task: int,
) -> DataFrame:
    """Look up n-gram counts for each materialized token batch and pass them to ``process_batch``.

    ``tables`` has one table per n-gram size, all with the same number of shards. For each table in
    order, ``process_batch`` receives the count records and each n-gram's index into them. It must
    return rows matching ``schema``.
    """
    (num_shards,) = {table.shards for table in tables.values()}
    partitioner = BucketPartitioner(
        num_shards,
        min(
            max(num_shards // estimate_num_partitions(token_batches), 1), MAPPED_SHARDS
        ),
    )

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_token_batches(batches):
            for size in tables:
                ngrams = extract_ngrams(batch, size)
                distinct_ngrams = RecordGroups.on_route(ngrams, partitioner).examples(
                    ngrams
                )
                yield _build_record_batch(
                    batch.number, size, packed(distinct_ngrams, [], partitioner)
                )

    def apply_responses(
        batch: TokenBatch, responses: Mapping[int, Records]
    ) -> pa.RecordBatch:
        return process_batch(
            batch,
            (
                (
                    responses[n],
                    RecordGroups.on_route(
                        extract_ngrams(batch, n), partitioner
                    ).places(),
                )
                for n in tables
            ),
        )

    responses = _resolve_lookups(
        token_batches.mapInArrow(build_requests, token_batches.schema),
        tables,
        partitioner,
        tokens_per_task,
    )
    return _apply_lookup_results(token_batches, responses, apply_responses, schema)


def _resolve_lookups(
    requests: DataFrame,
    tables: Mapping[int, HashTable],
    partitioner: BucketPartitioner,
    tokens_per_task: int,
) -> DataFrame:
    def resolve_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            task_id = batch["bucket"][0].as_py()
            for size, table in tables.items():
                rows = batch.filter(pc.equal(batch["size"], size))
                request_blocks = zip(
                    rows["load"].to_pylist(),
                    (columns[:size] for columns, _ in unpack(rows)),
                )
                for group in batch_by_size(
                    request_blocks, lambda block: len(block[1][0]), tokens_per_task // 4
                ):
                    batch_ids, blocks = zip(*group)
                    ngrams = restore_records(
                        joined(list(blocks)), size, task_id, partitioner
                    )
                    counts, indices = table.lookup(*assign_shards(ngrams, table.shards))
                    block_ids = offsets_to_row_indices(
                        sizes_to_offsets([len(columns[0]) for columns in blocks])
                    )
                    responses = _pack_without_delta_encoding(
                        block_ids,
                        [downcast(column).take(indices) for column in counts.T],
                    )
                    yield _build_record_batch(
                        batch_ids,
                        size,
                        responses | {"bucket": [task_id] * len(batch_ids)},
                    )

    return requests.repartitionById(partitioner.tasks, "bucket").mapInArrow(
        resolve_partition, requests.schema
    )


def _apply_lookup_results(
    token_batches: DataFrame,
    responses: DataFrame,
    process_batch: Callable,
    schema: pa.Schema,
) -> DataFrame:
    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, rows in group_sorted_batches(batches, "load"):
            by_size = group_sorted_batches(rows, "size")
            (batch,) = iter_token_batches(next(by_size)[1])
            blocks_by_size = (
                (size, chain.from_iterable(map(unpack, chunks)))
                for size, chunks in by_size
            )
            yield process_batch(
                batch,
                {
                    size: joined([columns[1:] for columns, _ in blocks])
                    for size, blocks in blocks_by_size
                },
            )

    colocated = (
        token_batches.unionByName(responses)
        .repartition("load")
        .sortWithinPartitions("load", "size", "bucket")
    )
    return colocated.mapInArrow(process_partition, from_arrow_schema(schema))


def _pack_without_delta_encoding(buckets: np.ndarray, columns: Records) -> dict:
    """Pack columns without delta encoding by prepending a column of zeros, which takes no space."""
    return pack(buckets, [np.zeros(len(buckets), np.uint8), *columns])


def _build_record_batch(
    batch_ids: int | tuple[int, ...], size: int, blocks: dict
) -> pa.RecordBatch:
    num_rows = len(blocks["block"])
    return build_record_batch(
        _ROW_SCHEMA, load=np.full(num_rows, batch_ids), size=[size] * num_rows, **blocks
    )
