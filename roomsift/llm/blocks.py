"""Pack small records into compressed shuffle blocks, one per input batch and target task.

A Spark row uses eight bytes per number. Here each column is split into byte planes (the same byte
of every value) that are compressed separately, so small numbers take little more than their entropy.
"""

import struct
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from roomsift.llm.arrays import sizes_to_offsets, get_string_buffers, runs
from roomsift.llm.tasks import estimate_num_partitions

BLOCK_FIELDS = "bucket int, block binary"

# Record count and column count. The header is followed by each column's width in bytes.
_HEADER = "<IB"
_HEADER_BYTES = struct.calcsize(_HEADER)

# Below this record count, a separate entropy table per byte plane is not worth the overhead.
_LARGE_BLOCK_RECORDS = 256

# Maximum number of blocks per batch, unless the session has more shuffle partitions.
FAN_OUT = 512


@dataclass(frozen=True)
class BucketPartitioner:
    """Assigns ``buckets`` buckets to tasks, with ``per_task`` consecutive buckets in each.

    In a large corpus, per-bucket blocks would be too small to compress. Each batch therefore emits
    one block per task, and that task rebatches its input and splits it by bucket. Spark's external
    sort then groups each bucket's blocks without a second shuffle.
    """

    buckets: int
    per_task: int = 1

    @classmethod
    def to(cls, buckets: int, rows: DataFrame) -> Self:
        """Create a partitioner sized for the Spark session of ``rows``."""
        return cls(buckets, -(-buckets // max(FAN_OUT, estimate_num_partitions(rows))))

    @property
    def tasks(self) -> int:
        """The number of tasks."""
        return -(-self.buckets // self.per_task)

    def buckets_of(self, task: int) -> range:
        """Return the buckets assigned to a task."""
        return range(
            task * self.per_task, min((task + 1) * self.per_task, self.buckets)
        )

    def deliver(
        self, blocks_df: DataFrame, split_by_bucket: Callable, fields: StructType | str
    ) -> DataFrame:
        """Shuffle rows by the task id in ``bucket``, then split and sort them by final bucket."""
        shuffled_df = blocks_df.repartitionById(self.tasks, "bucket")
        if self.per_task == 1:
            return shuffled_df
        return shuffled_df.mapInArrow(split_by_bucket, fields).sortWithinPartitions(
            "bucket"
        )


def pack(
    buckets: np.ndarray, columns: Sequence[np.ndarray], strings: pa.Array | None = None
) -> dict:
    """Encode integer columns and an optional string column, sorted by bucket, as ``BLOCK_FIELDS``.

    The first column is delta-encoded, so it compresses best when ascending within each bucket.
    """
    columns = [
        np.ascontiguousarray(column).view(f"<u{column.itemsize}") for column in columns
    ]
    widths = bytes(
        (int(column.max(initial=0)).bit_length() + 7) // 8 for column in columns
    )
    starts, sizes = runs(buckets)
    previous = np.roll(columns[0], 1)
    previous[starts] = 0
    columns[0] = columns[0] - previous
    planes = np.empty((sum(widths), len(buckets)), np.uint8)
    for column, width, offset in zip(columns, widths, sizes_to_offsets(list(widths))):
        planes[offset : offset + width] = (
            column.view(np.uint8).reshape(-1, column.itemsize).T[:width]
        )
    string_data, string_offsets = (
        get_string_buffers(strings) if strings is not None else (None, None)
    )

    compressor = zstandard.ZstdCompressor(level=1)
    blocks = []
    for start, end in zip(starts.tolist(), (starts + sizes).tolist()):
        block_planes = planes[:, start:end]
        parts = (
            list(block_planes)
            if end - start >= _LARGE_BLOCK_RECORDS
            else [block_planes.ravel()]
        )
        if strings is not None:
            parts.append(string_data[string_offsets[start] : string_offsets[end]])
        stream = compressor.compressobj(sum(map(len, parts)))
        body = [
            stream.compress(part) + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
            for part in parts
        ]
        header = struct.pack(_HEADER, end - start, len(widths))
        blocks.append(b"".join([header, widths, *body, stream.flush()]))
    return {
        "bucket": pa.array(buckets[starts], pa.int32()),
        "block": pa.array(blocks, pa.binary()),
    }


def unpack(batch: pa.RecordBatch) -> Iterator[tuple[list[np.ndarray], np.ndarray]]:
    """Decode each block in the batch into narrow unsigned integer columns and raw string bytes."""
    decompressor = zstandard.ZstdDecompressor()
    for value in batch["block"].drop_null():
        block = value.as_py()
        num_records, num_columns = struct.unpack_from(_HEADER, block)
        widths = block[_HEADER_BYTES : _HEADER_BYTES + num_columns]
        body = np.frombuffer(
            decompressor.decompress(block[_HEADER_BYTES + num_columns :]), np.uint8
        )
        planes = iter(body[: sum(widths) * num_records].reshape(-1, num_records))
        columns = []
        for width in widths:
            value_bytes = np.zeros(
                (num_records, 1 << max(width - 1, 0).bit_length()), np.uint8
            )
            for byte_index in range(width):
                value_bytes[:, byte_index] = next(planes)
            columns.append(value_bytes.view(f"<u{value_bytes.shape[1]}").ravel())
        columns[0] = (
            columns[0].cumsum(dtype=columns[0].dtype) & (1 << 8 * widths[0]) - 1
        )
        yield columns, body[sum(widths) * num_records :]


def build_record_batch(schema: pa.Schema, **columns: Sequence) -> pa.RecordBatch:
    """Build a record batch with ``schema``, filling missing columns with nulls."""
    num_rows = len(next(iter(columns.values())))
    return pa.record_batch(
        [columns.get(field.name, pa.nulls(num_rows, field.type)) for field in schema],
        schema,
    )
