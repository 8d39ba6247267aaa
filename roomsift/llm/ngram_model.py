"""An unpruned, interpolated modified Kneser-Ney language model (Chen and Goodman, 1998).

Text is tokenized on ASCII whitespace, with A-Z lowercased and one end token appended per text.
Start tokens pad the context of a text's first tokens. The lowest order is interpolated with the
uniform distribution over the vocabulary plus one unknown token.

Counting takes one shuffle per order and no joins. Records are pre-aggregated map-side. The task
that receives a shard's n-grams writes them and emits two aggregates for the next lower order: the
number of distinct words preceding each suffix, and the counts of the words following each prefix.
Discounts are applied at scoring time, so the model stores only integers. N-gram lookups are routed
to the tasks that memory-map the shards, so no machine needs the full model or vocabulary.
"""

import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from roomsift.llm.arrays import offsets_to_row_indices, stable_argsort
from roomsift.llm.blocks import BucketPartitioner, build_record_batch, unpack
from roomsift.llm.hash_tables import HashTable
from roomsift.llm.job_chain import JobChain, eager_shuffle_cleanup
from roomsift.llm.ngram_records import (
    Records,
    joined,
    aggregate_records,
    restore_records,
    aggregate_and_pack,
)
from roomsift.llm.tasks import (
    group_sorted_batches,
    batch_by_size,
    estimate_num_partitions,
)
from roomsift.llm.token_loads import (
    TokenBatch,
    split_into_waves,
    iter_token_batches,
    lookup_ngram_counts,
    tokenize_documents,
    with_word_ids,
)
from roomsift.sources.files import qualify_path, make_folder
from roomsift.sources.journal import Journal
from roomsift.sources.scratch import create_scratch_folder

ORDER = 3

# Number of tokens a task aggregates, writes or scores at a time. Each needs about 200 bytes of memory.
TOKENS_PER_TASK = 1 << 20

# Maximum number of jobs to split scoring into, so only one job's lookup requests are on disk at a time.
WAVES = 3

# Additive smoothing constant for the unigram baseline.
BASELINE_PRIOR = 0.1

# Discounts for counts of 0, 1, 2 and 3+, used when the corpus is too small to estimate them.
FALLBACK_DISCOUNTS = (0, 0.5, 1, 1.5)

_SCORES_SCHEMA = pa.schema(
    dict.fromkeys(["doc_id", "n_tokens", "n_known"], pa.int64())
    | dict.fromkeys(["base_score", "score", "perplexity"], pa.float64())
)

# Word ID 0 is reserved for unknown words. Vocabulary IDs begin after the start token's ID.
_START_ID = 1

# Count columns for an n-gram below the highest order: its own count, then its statistics as a context,
# i.e. the total count of its continuations and how many of them have a count of 1, 2 and 3+.
_COUNT_COLUMNS = 5

# Each shard emits the blocks for the next lower order, plus one row with its tally.
_COUNTS_SCHEMA = pa.schema(
    {"bucket": pa.int32(), "block": pa.binary(), "tally": pa.list_(pa.int64())}
)


@dataclass(frozen=True)
class KneserNeyModel:
    """A Kneser-Ney model backed by sharded, on-disk hash tables.

    ``tallies`` has one row per order: the total count, then the number of n-grams with a count of
    1, 2, 3, 4 and 5+.
    """

    vocabulary: HashTable
    orders: tuple[HashTable, ...]
    tallies: np.ndarray
    train_tokens: int
    distinct_tokens: int

    def score(
        self, documents: DataFrame, task_tokens: int = TOKENS_PER_TASK
    ) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity`` per row.

        ``score`` is the log10 probability of the text's tokens, including the end token.
        ``base_score`` is the same under a unigram model smoothed with ``BASELINE_PRIOR``. ``n_known``
        counts the tokens seen in training. A null or empty text consists of the end token only.
        """
        chain = JobChain(documents.sparkSession)
        tables = dict(enumerate(self.orders, 1))
        tokenized_df = chain.store(
            tokenize_documents(
                documents, BucketPartitioner(self.vocabulary.shards), task_tokens
            )
        )
        num_waves = min(
            tokenized_df.count() // estimate_num_partitions(tokenized_df) + 1, WAVES
        )

        def encode_wave(wave_df: DataFrame) -> DataFrame:
            return with_word_ids(wave_df, self.vocabulary, BASELINE_PRIOR, task_tokens)

        def score_wave(wave_df: DataFrame) -> DataFrame:
            return lookup_ngram_counts(
                wave_df, self._ngrams, tables, self._score, _SCORES_SCHEMA, task_tokens
            )

        tokenized_df = chain.store(
            *map(encode_wave, split_into_waves(tokenized_df, num_waves))
        )
        return chain.store(*map(score_wave, split_into_waves(tokenized_df, num_waves)))

    def _ngrams(self, batch: TokenBatch, ngram_size: int) -> Records:
        padded, _ = _add_start_tokens(batch, len(self.orders))
        return [
            padded[offset : len(padded) - ngram_size + 1 + offset]
            for offset in range(ngram_size)
        ]

    def _score(
        self, batch: TokenBatch, lookups: Iterator[tuple[Records, np.ndarray]]
    ) -> pa.RecordBatch:
        _, positions = _add_start_tokens(batch, len(self.orders))

        # Each order's rows hold its own counts as well as the context statistics for the next order.
        probability = np.full(len(positions), 1 / (self.distinct_tokens + 1))
        (totals, *counts_of_counts), context_indices = (
            np.array([[*self.tallies[0, :3], self.tallies[0, 3:].sum()]]).T,
            0,
        )
        for ngram_size, ((counts, *context_stats), row_indices) in enumerate(
            lookups, 1
        ):
            discounts = _estimate_discounts(self.tallies[ngram_size - 1])
            discounted_counts = counts - discounts.take(
                np.minimum(counts, 3).astype(np.int64)
            )
            total = totals.take(context_indices)
            backoff_mass = sum(map(np.multiply, counts_of_counts, discounts[1:])).take(
                context_indices
            )
            mass = (
                discounted_counts.take(row_indices.take(positions - ngram_size + 1))
                + backoff_mass * probability
            )
            np.divide(mass, total, out=probability, where=total > 0)
            if context_stats:
                (totals, *counts_of_counts), context_indices = (
                    context_stats,
                    row_indices.take(positions - ngram_size),
                )

        num_tokens = np.diff(batch.bounds)
        score = np.add.reduceat(np.log10(probability), batch.bounds[:-1])
        smoothed_total = self.train_tokens + BASELINE_PRIOR * (self.distinct_tokens + 1)
        base_score = batch.texts["log_counts"].to_numpy() - num_tokens * np.log10(
            smoothed_total
        )
        scores = {
            "base_score": base_score,
            "score": score,
            "perplexity": 10 ** (-score / num_tokens),
        }
        return build_record_batch(_SCORES_SCHEMA, **batch.texts, **scores)


def train(
    documents: DataFrame,
    folder: str | None = None,
    order: int = ORDER,
    task_tokens: int = TOKENS_PER_TASK,
) -> KneserNeyModel:
    """Train a model on the ``text`` column and save it to ``folder``, or to a scratch folder by default.

    The folder must be shared by all executors. Null texts are treated as empty, and duplicate rows
    are counted each time. A model trained on no rows gives every text probability 1. The vocabulary
    has one shard per shuffle partition.

    Each call adds a version to ``folder`` that ``load`` can read. Concurrent writers are not supported.
    """
    if order < 1:
        raise ValueError(f"order must be at least 1, not {order}")
    spark = documents.sparkSession
    root = folder or create_scratch_folder(spark)
    chain = JobChain(spark)

    def create_table(
        name: str, shards: int, columns: int, tail_bytes: int = 4
    ) -> HashTable:
        return HashTable(
            make_folder(spark, f"{root}/{name}-{uuid.uuid4().hex}"),
            shards,
            columns,
            tail_bytes,
        )

    vocabulary = create_table(
        "words", estimate_num_partitions(documents), 2, tail_bytes=8
    )
    vocab_partitioner = BucketPartitioner(vocabulary.shards)
    tokenized_df = chain.store(
        tokenize_documents(documents, vocab_partitioner, task_tokens)
    )
    num_tokens, *counts_of_counts = _sum_tallies(
        _write_shards(
            tokenized_df.where("size = 1"),
            1,
            vocabulary,
            vocab_partitioner,
            task_tokens,
            _assign_word_ids,
        )
    )
    tokenized_df = chain.store(
        with_word_ids(tokenized_df, vocabulary, BASELINE_PRIOR, task_tokens)
    )
    partitioner = BucketPartitioner.to(
        estimate_num_partitions(documents, num_tokens, task_tokens), documents
    )

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for padded, positions in (
            _add_start_tokens(batch, order) for batch in iter_token_batches(batches)
        ):
            records = [padded[positions - lag] for lag in reversed(range(order))]
            records.append(np.ones(len(positions), np.uint8))
            yield build_record_batch(
                _COUNTS_SCHEMA, **aggregate_and_pack(records, order, partitioner)
            )

    counts_df = tokenized_df.mapInArrow(count_ngrams, from_arrow_schema(_COUNTS_SCHEMA))
    tables = []
    tallies = []
    for ngram_size in range(order, 0, -1):
        tables.insert(
            0,
            create_table(
                f"order{ngram_size}",
                partitioner.buckets,
                1 if ngram_size == order else _COUNT_COLUMNS,
            ),
        )
        counts_df = chain.store(
            _write_shards(counts_df, ngram_size, tables[0], partitioner, task_tokens)
        )
        tallies.insert(0, _sum_tallies(counts_df))
    sizes = {"train_tokens": num_tokens, "distinct_tokens": sum(counts_of_counts)}
    if folder:
        all_tables = vocabulary, *tables
        table_specs = [
            (
                table.folder.rpartition("/")[2],
                table.shards,
                table.columns,
                table.tail_bytes,
            )
            for table in all_tables
        ]
        _versions(spark, folder).append(
            tables=table_specs, tallies=tallies, sizes=sizes
        )
    return KneserNeyModel(vocabulary, tuple(tables), np.array(tallies), **sizes)


def load(
    spark: SparkSession, folder: str, version: int | None = None
) -> KneserNeyModel:
    """Load a model saved by ``train``. ``folder`` may be the original folder or a copy of it.

    Versions are numbered from 0, and the latest is the default. An interrupted training run does
    not create a version.
    """
    journal = _versions(spark, folder)
    version = journal.count() - 1 if version is None else version
    if not 0 <= version < journal.count():
        raise FileNotFoundError(
            f"no such model among the {journal.count()} in {folder}"
        )
    metadata = journal.note(version)
    root = qualify_path(spark, folder)
    vocabulary, *orders = (
        HashTable(f"{root}/{name}", *spec) for name, *spec in metadata["tables"]
    )
    return KneserNeyModel(
        vocabulary, tuple(orders), np.array(metadata["tallies"]), **metadata["sizes"]
    )


def _versions(spark: SparkSession, folder: str) -> Journal:
    return Journal(spark, f"{folder}/versions")


def _estimate_discounts(tally: np.ndarray) -> np.ndarray:
    n1, n2, *_ = counts_of_counts = tally[1:5]
    if counts_of_counts.all():
        counts = np.arange(1, 4)
        discounts = (
            counts
            - (counts + 1)
            * n1
            / (n1 + 2 * n2)
            * counts_of_counts[1:]
            / counts_of_counts[:-1]
        )
        if (discounts > 0).all():
            return np.array([0, *discounts])
    return np.array(FALLBACK_DISCOUNTS)


def _add_start_tokens(batch: TokenBatch, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Left-pad each text with start tokens. Return the padded array and the original tokens' positions in it."""
    positions = np.arange(len(batch.tokens)) + (
        offsets_to_row_indices(batch.bounds) + 1
    ) * (order - 1)
    padded = np.full(positions[-1] + 1, _START_ID, batch.tokens.dtype)
    padded[positions] = batch.tokens
    return padded, positions


def _write_shards(
    counts_df: DataFrame,
    ngram_size: int,
    table: HashTable,
    partitioner: BucketPartitioner,
    task_tokens: int,
    finalize: Callable[[Records, int, int], Records] = lambda counts, *_: counts,
) -> DataFrame:
    """Aggregate and write each shard of ``table``, returning its ``_COUNTS_SCHEMA`` rows."""
    shard_partitioner = BucketPartitioner(table.shards)

    def decode_blocks(
        batches: Iterator[pa.RecordBatch],
        bucket: int,
        source_partitioner: BucketPartitioner,
    ) -> Iterator[Records]:
        blocks = (records for batch in batches for records, _ in unpack(batch))
        for chunk in batch_by_size(
            blocks, lambda block: len(block[0]), 2 * task_tokens
        ):
            yield restore_records(joined(chunk), ngram_size, bucket, source_partitioner)

    def split_by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for task, task_batches in group_sorted_batches(batches, "bucket"):
            yield build_record_batch(
                _COUNTS_SCHEMA, bucket=partitioner.buckets_of(task)
            )
            for records in decode_blocks(task_batches, task, partitioner):
                yield build_record_batch(
                    _COUNTS_SCHEMA,
                    **aggregate_and_pack(records, ngram_size, shard_partitioner),
                )

    def aggregate_and_write(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard, shard_batches in group_sorted_batches(batches, "bucket"):
            hashes, aggregated = np.zeros(0, np.uint64), [np.zeros(0, np.uint8)] * (
                ngram_size + table.columns
            )
            for records in decode_blocks(shard_batches, shard, shard_partitioner):
                hashes, aggregated = aggregate_records(
                    joined([records, aggregated]), ngram_size
                )
            table.write(
                shard, hashes, finalize(aggregated[ngram_size:], shard, table.shards)
            )

            *words, counts = (
                column[aggregated[ngram_size] > 0]
                for column in aggregated[: ngram_size + 1]
            )
            counts_of_counts = np.bincount(
                np.minimum(counts, 5).astype(np.uint8), minlength=6
            )
            yield build_record_batch(
                _COUNTS_SCHEMA,
                tally=[[int(counts.sum()), *counts_of_counts[1:].tolist()]],
            )
            if ngram_size > 1:
                yield build_record_batch(
                    _COUNTS_SCHEMA,
                    **aggregate_and_pack(
                        _lower_order_records(words, counts), ngram_size - 1, partitioner
                    ),
                )

    # Send a placeholder row with a null block to every shard, so that empty shards are written too.
    placeholders_df = counts_df.sparkSession.range(partitioner.tasks).selectExpr(
        "int(id) AS bucket", "binary(NULL) AS block"
    )
    blocks_df = (
        counts_df.where("block IS NOT NULL")
        .select("bucket", "block")
        .union(placeholders_df)
    )
    schema = from_arrow_schema(_COUNTS_SCHEMA)
    return partitioner.deliver(blocks_df, split_by_shard, schema).mapInArrow(
        aggregate_and_write, schema
    )


def _lower_order_records(words: Records, counts: np.ndarray) -> Records:
    """Emit two records per n-gram: a count of 1 for its suffix, and context statistics for its prefix."""
    zeros = np.zeros(len(counts), np.uint8)
    suffixes = [*words[1:], zeros + 1, zeros, zeros, zeros, zeros]
    return joined(
        [suffixes, [*words[:-1], zeros, counts, counts == 1, counts == 2, counts > 2]]
    )


def _assign_word_ids(counts: Records, shard: int, shards: int) -> Records:
    """Assign IDs to a shard's words. Frequent words get small IDs, which compress well in the shuffle."""
    ids = np.empty(len(counts[0]), np.uint64)
    ids[stable_argsort(counts[0])[::-1]] = (
        np.arange(len(ids)) * shards + shard + _START_ID + 1
    )
    return [counts[0], ids]


def _sum_tallies(counts_df: DataFrame) -> list[int]:
    with eager_shuffle_cleanup(counts_df.sparkSession):
        totals = (
            counts_df.select(F.posexplode("tally")).groupBy("pos").sum("col").collect()
        )
    return [total for _, total in sorted(totals)]
