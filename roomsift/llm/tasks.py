"""Helpers for running vectorized text processing on bounded slices inside Spark tasks."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import groupby
from typing import TypeVar

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from roomsift.llm.arrays import sizes_to_offsets, runs

# Keep slices small enough for their intermediate arrays to fit in the CPU cache.
SLICE_BYTES = 1 << 19
SLICE_ROWS = 4096

Item = TypeVar("Item")


def whole_text(text: Column | str = "text") -> Column:
    """Coerce a text column to valid UTF-8 and replace nulls with empty strings."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def iter_slices(
    *texts: pa.Array, max_bytes: int = SLICE_BYTES, max_rows: int = SLICE_ROWS
) -> Iterator[slice]:
    """Yield row slices of the text columns within the limits. An oversized row gets its own slice."""
    offsets = sum(
        sizes_to_offsets(pc.binary_length(column).to_numpy()) for column in texts
    )
    start = 0
    while start < len(offsets) - 1:
        end_by_bytes = (
            int(offsets.searchsorted(offsets[start] + max_bytes, "right")) - 1
        )
        end = min(max(end_by_bytes, start + 1), start + max_rows)
        yield slice(start, end)
        start = end


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], **limits: int
) -> Iterator[pa.RecordBatch]:
    """Split record batches by the size of their ``text`` column."""
    for batch in batches:
        yield from (
            batch[row_slice] for row_slice in iter_slices(batch["text"], **limits)
        )


def batch_by_size(
    items: Iterable[Item], size_fn: Callable[[Item], int], target_size: int
) -> Iterator[list[Item]]:
    """Group items into batches, yielding each as soon as its total size reaches ``target_size``."""
    batch, batch_size = [], 0
    for item in items:
        batch.append(item)
        batch_size += size_fn(item)
        if batch_size >= target_size:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch


def group_sorted_batches(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Group rows by a sorted integer column, returning ``(key, batches)`` pairs."""
    chunks = (
        batch.slice(*run)
        for batch in batches
        for run in zip(*runs(batch[column].to_numpy()))
    )
    return groupby(chunks, lambda chunk: chunk[column][0].as_py())


def apply_text_udf(
    func: Callable[..., Mapping], fields: str, *texts: Column | str, **limits: int
) -> Column:
    """Apply ``func`` to slices of the text columns as an Arrow UDF, returning a struct column.

    ``fields`` is the struct's DDL schema, and ``func`` returns a mapping from field name to values.
    """
    result_type = StructType.fromDDL(fields)
    arrow_type = to_arrow_type(result_type)

    def to_struct(result: Mapping) -> pa.Array:
        columns = [pa.array(result[field.name], field.type) for field in arrow_type]
        return pa.StructArray.from_arrays(columns, fields=list(arrow_type))

    @F.arrow_udf(result_type)
    def apply(*columns: pa.Array) -> pa.Array:
        slices = iter_slices(*columns, **limits)
        results = [
            to_struct(func(*(column[row_slice] for column in columns)))
            for row_slice in slices
        ]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    # Mark the UDF nondeterministic so Catalyst does not re-evaluate it in every filter on its result.
    return apply.asNondeterministic()(*map(whole_text, texts))


def estimate_num_partitions(
    df: DataFrame, total_size: int = 0, size_per_task: int = 1
) -> int:
    """Return the session's shuffle partition count, or more if needed to stay within ``size_per_task``."""
    return max(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        -(-total_size // size_per_task),
    )
