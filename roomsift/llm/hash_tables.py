"""Read-only lookup tables from 64-bit hashes to rows of counts, stored as memory-mapped sorted arrays.

The caller shards the table. Each shard is an Arrow file, written by a single task, containing:

- ``starts``: the offset of each hash prefix's bucket in the sorted hashes;
- ``tails``: the bits that follow the prefix, in sorted hash order;
- ``rows``: a small dictionary of the distinct count rows, starting with an all-zero row;
- ``codes``: each hash's index into ``rows``.

With 32-bit tails an entry takes about six bytes, and the false positive rate is about one in
500 million lookups, regardless of table size. With 64-bit tails there are no false positives.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem

from roomsift.llm.arrays import (
    sizes_to_offsets,
    downcast,
    dictionary_encode,
    row_hashes,
    runs,
    stable_argsort,
)

# Gives an average of 4 to 8 hashes per prefix bucket.
_SHARED_BITS = 3


def locate(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Spark-style URI to a PyArrow filesystem and path."""
    return FileSystem.from_uri(uri.replace("s3a://", "s3://"))


@contextmanager
def whole_file(uri: str) -> Iterator[pa.NativeFile]:
    """Open a temporary file for writing and move it to ``uri`` once the write completes."""
    fs, path = locate(uri)
    temp_path = f"{path}.{uuid.uuid4().hex}"
    with fs.open_output_stream(temp_path) as sink:
        yield sink
    fs.move(temp_path, path)


@dataclass(frozen=True)
class HashTable:
    """A table at the URI ``folder``. Shards load lazily: memory-mapped if local, otherwise read in full."""

    folder: str
    shards: int
    columns: int
    tail_bytes: int = 4
    _mapped: dict = field(default_factory=dict, init=False, repr=False, compare=False)

    def write(
        self, shard: int, hashes: np.ndarray, counts: Sequence[np.ndarray]
    ) -> None:
        """Write a shard from sorted, distinct hashes and their count columns.

        The file is moved into place only when complete, so task failures and retries are safe.
        """
        distinct, codes = dictionary_encode(row_hashes(counts))
        unique_indices = np.empty(len(distinct), np.int64)
        unique_indices[codes] = np.arange(len(codes))
        rows = np.pad(
            np.stack([column[unique_indices] for column in counts], axis=1),
            [(1, 0), (0, 0)],
        )
        prefix_bits = max(len(hashes).bit_length() - _SHARED_BITS, 1)
        prefixes, tails = self._cut(hashes, prefix_bits)
        starts = sizes_to_offsets(np.bincount(prefixes, minlength=1 << prefix_bits))
        arrays = {
            "starts": downcast(starts),
            "tails": np.append(tails, tails.dtype.type(0)),
            "codes": downcast(np.append(codes + 1, 0)),
            "rows": downcast(rows.ravel()),
        }
        batch = pa.record_batch(
            {
                k: pa.LargeListArray.from_arrays([0, len(v)], v)
                for k, v in arrays.items()
            }
        )
        with whole_file(self._uri(shard)) as sink, pa.ipc.new_file(
            sink, batch.schema
        ) as writer:
            writer.write(batch)

    def lookup(
        self, hashes: np.ndarray, shards: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return count rows and each hash's index into them. Missing hashes map to an all-zero row.

        The hashes are sorted first, so each is looked up once and each file is read sequentially.
        """
        order = stable_argsort(shards.view(np.uint64) << 32 | hashes >> 32)
        sorted_hashes = hashes.take(order)
        run_starts, run_lengths = runs(sorted_hashes)
        queries, shards = sorted_hashes[run_starts], shards[order[run_starts]]
        results = [
            self._search(int(shards[start]), queries[start : start + size])
            for start, size in zip(*runs(shards))
        ]
        offsets = sizes_to_offsets([len(rows) for rows, _ in results])
        row_indices = np.empty(len(hashes), np.int32)
        row_indices[order] = np.concatenate(
            [indices + offset for (_, indices), offset in zip(results, offsets)]
        ).repeat(run_lengths)
        return (
            np.concatenate([rows for rows, _ in results], dtype=np.int64),
            row_indices,
        )

    def _search(self, shard: int, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        starts, tails, codes, rows = self._map(shard)
        prefixes, query_tails = self._cut(hashes, len(starts).bit_length() - 1)
        position = starts[prefixes].astype(np.int64)
        end = starts[prefixes + 1].astype(np.int64)
        for power in reversed(range(int((end - position).max() - 1).bit_length())):
            probe = np.minimum(position + (1 << power), end)
            position += ((probe < end) & (tails[probe] <= query_tails)) * (1 << power)
        is_found = (position < end) & (tails[position] == query_tails)
        used_codes, row_indices = dictionary_encode(codes[position] * is_found)
        return rows.reshape(-1, self.columns).take(used_codes, axis=0), row_indices

    def _cut(
        self, hashes: np.ndarray, prefix_bits: int
    ) -> tuple[np.ndarray, np.ndarray]:
        tails = hashes << prefix_bits >> 64 - 8 * self.tail_bytes
        return (hashes >> 64 - prefix_bits).view(np.int64), tails.astype(
            f"u{self.tail_bytes}"
        )

    def _map(self, shard: int) -> list[np.ndarray]:
        if shard not in self._mapped:
            fs, path = locate(self._uri(shard))
            with (pa.memory_map if fs.type_name == "local" else fs.open_input_file)(
                path
            ) as file:
                batch = pa.ipc.open_file(file.read_buffer()).get_batch(0)
            self._mapped[shard] = [column.values.to_numpy() for column in batch.columns]
        return self._mapped[shard]

    def _uri(self, shard: int) -> str:
        return f"{self.folder}/shard-{shard}.arrow"
