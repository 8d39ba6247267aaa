"""Columnar n-gram records (word columns, then count columns) and their encoding for the shuffle.

An n-gram's shard is its last word plus a hash of the preceding words, modulo the number of shards.
This keeps frequent words from creating hot shards. The receiving shard can also recover the last
word's remainder, so only the quotient needs to be shuffled.
"""

from typing import NamedTuple, Self

import numpy as np

from roomsift.llm.arrays import mix_bits, downcast, row_hashes, runs, stable_argsort
from roomsift.llm.blocks import BucketPartitioner, pack

# Narrow dtypes keep the columns in the CPU cache.
Records = list[np.ndarray]


class RecordGroups(NamedTuple):
    """A sort ``order`` for records, with the ``first`` indices and ``sizes`` of its runs of equal records."""

    order: np.ndarray
    first: np.ndarray
    sizes: np.ndarray

    @classmethod
    def sorted_by(cls, keys: np.ndarray, hashes: np.ndarray) -> Self:
        """Sort by ``keys`` and group adjacent records with equal ``hashes``."""
        order = stable_argsort(keys)
        return cls(order, *runs(hashes.take(order)))

    @classmethod
    def on_route(cls, words: Records, partitioner: BucketPartitioner) -> Self:
        """Group n-grams in shuffle order, which depends only on the n-grams themselves.

        A single sort orders them by task, then by first word (so that column compresses to a few
        bits), then by enough hash bits to make nearly all duplicates adjacent.
        """
        hashes, shards = assign_shards(words, partitioner.buckets)
        first_word = words[0] >> max(int(words[0].max(initial=0)).bit_length() - 24, 0)
        return cls.sorted_by(
            (shards // partitioner.per_task << 24 | first_word) << 11 | hashes >> 53,
            hashes,
        )

    def examples(self, columns: Records) -> Records:
        """Return the first record of each group."""
        indices = self.order.take(self.first)
        return [column.take(indices) for column in columns]

    def sums(self, columns: Records) -> Records:
        """Sum each column by group."""
        last = self.first + self.sizes - 1
        running_totals = (
            column.take(self.order).cumsum(dtype=np.int64).take(last)
            for column in columns
        )
        return [downcast(np.diff(total, prepend=0)) for total in running_totals]

    def places(self) -> np.ndarray:
        """Return the group index of each record."""
        group_indices = np.empty(len(self.order), np.int32)
        group_indices[self.order] = np.arange(len(self.first), dtype=np.int32).repeat(
            self.sizes
        )
        return group_indices


def assign_shards(words: Records, num_shards: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and shard of each n-gram."""
    sums = _word_sums(words)
    return mix_bits(sums), _remainders(sums, num_shards)


def joined(chunks: list[Records]) -> Records:
    """Concatenate ``chunks`` and clear the input list to free their memory."""
    records = [np.concatenate(columns) for columns in zip(*chunks)]
    chunks.clear()
    return records


def aggregate_records(records: Records, ngram_size: int) -> tuple[np.ndarray, Records]:
    """Sum counts by n-gram. Return the sorted hashes and one aggregated record per distinct n-gram."""
    hashes = mix_bits(_word_sums(records[:ngram_size]))
    groups = RecordGroups.sorted_by(hashes, hashes)
    hashes, *words = groups.examples([hashes, *records[:ngram_size]])
    return hashes, [*words, *groups.sums(records[ngram_size:])]


def packed(words: Records, counts: Records, partitioner: BucketPartitioner) -> dict:
    """Pack n-grams into shuffle blocks. They must already be in ``RecordGroups.on_route`` order."""
    shards = _remainders(_word_sums(words), partitioner.buckets)
    encoded_last_word = words[-1].astype(
        np.uint64
    ) // partitioner.buckets * partitioner.per_task + _remainders(
        shards, partitioner.per_task
    )
    return pack(
        shards // partitioner.per_task,
        [*words[:-1], downcast(encoded_last_word), *counts],
    )


def aggregate_and_pack(
    records: Records, ngram_size: int, partitioner: BucketPartitioner
) -> dict:
    """Pre-aggregate unsorted records and pack them into shuffle blocks."""
    groups = RecordGroups.on_route(records[:ngram_size], partitioner)
    return packed(
        groups.examples(records[:ngram_size]),
        groups.sums(records[ngram_size:]),
        partitioner,
    )


def restore_records(
    records: Records, ngram_size: int, task: int, partitioner: BucketPartitioner
) -> Records:
    """Decode the records shuffled to ``task`` by reconstructing the last word of each n-gram."""
    encoded_last_word = records[ngram_size - 1].astype(np.uint64)
    shards = task * partitioner.per_task + _remainders(
        encoded_last_word, partitioner.per_task
    )
    base_word = encoded_last_word // partitioner.per_task
    base_word *= partitioner.buckets
    base_shards = _remainders(
        _word_sums([*records[: ngram_size - 1], base_word]), partitioner.buckets
    )
    last_word = base_word + _remainders(
        shards + partitioner.buckets - base_shards, partitioner.buckets
    )
    return [*records[: ngram_size - 1], downcast(last_word), *records[ngram_size:]]


def _word_sums(words: Records) -> np.ndarray:
    return words[-1].astype(np.uint64) + (
        row_hashes(words[:-1]) >> 1 if len(words) > 1 else 0
    )


def _remainders(values: np.ndarray, divisor: int) -> np.ndarray:
    """Return ``values % divisor``. In NumPy, division by a constant is several times faster than modulo."""
    return values - values // divisor * divisor
