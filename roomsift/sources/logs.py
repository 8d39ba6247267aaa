"""Append-only logs with deduplication on append and compaction of the small files left by frequent loads."""

import uuid
from collections.abc import Mapping
from itertools import chain
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from roomsift.session import create_session_with_split_size
from roomsift.sources.files import exists, listing
from roomsift.sources.layered import SELF_COMPACTING_MARKER, LayeredTable
from roomsift.sources.scratch import materialize
from roomsift.sources.tables import read_files

TARGET_FILE_BYTES = 128 << 20


class KeyedLog:
    """An append-only ``rows`` table with the given ``schema``, deduplicated on the non-null ``key`` columns.

    Keys are stored in a separate table, indexed by their first column. They are written first and
    take effect only once the rows are committed too, so an interrupted load can safely be retried.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, key: str) -> None:
        self._columns = StructType.fromDDL(schema).names
        self._key = StructType.fromDDL(key).names
        self.rows = LayeredTable(spark, f"{path}/rows", schema)
        self.keys = LayeredTable(spark, f"{path}/keys", key, sorted_by=self._key[0])

    def append(self, df: DataFrame) -> int:
        """Append the rows whose key is not yet in the log and return their count. ``df`` must be materialized."""
        layer_number = self.rows.next_number()
        new_df = (
            materialize(self.keys.unseen(df, self._key, layer_number))
            if layer_number
            else df
        )
        if row_count := new_df.count():
            self.keys.put(layer_number, new_df.select(*self._key))
            self.rows.add(layer_number, new_df.select(*self._columns))
        return row_count


class CompactionResult(NamedTuple):
    """Active file counts before and after compaction, the untouched file count, and the final size in bytes."""

    files_before: int
    files_after: int
    files_untouched: int
    bytes_after: int


def open_log(spark: SparkSession, path: str) -> LayeredTable:
    """Open the rows of a ``KeyedLog`` or a stream's append-only table, inferring the schema from its files."""
    path = f"{path}/rows" if exists(spark, f"{path}/rows") else path
    if exists(spark, f"{path}/{SELF_COMPACTING_MARKER}"):
        raise ValueError(f"{path} is no append-only log; it merges its own layers")
    files = list(get_snapshot(LayeredTable(spark, path, ""))[1])
    schema = spark.read.parquet(f"{path}/{files[-1]}").schema.toDDL() if files else ""
    return LayeredTable(spark, path, schema)


def compact(
    log: LayeredTable, file_bytes: int = TARGET_FILE_BYTES, in_tiers: bool = False
) -> CompactionResult:
    """Merge the files returned by ``select_files_to_compact`` until the file count stops decreasing.

    No shuffle is needed. Merged files become visible only once a journal entry commits them, so an
    interruption leaves the log unchanged. Concurrent loads and reads are safe because no file is
    modified or deleted; see ``list_superseded_paths``.
    """
    if file_bytes < 1:
        raise ValueError(f"file_bytes must be positive, not {file_bytes}")
    layer_count, old_files = get_snapshot(log)
    files = old_files
    while len(small_files := select_files_to_compact(files, file_bytes, in_tiers)) > 1:
        folder = f"merged-{uuid.uuid4().hex}"
        session = create_session_with_split_size(log.spark, file_bytes)
        df = read_files(
            session, log.schema, [f"{log.path}/{name}" for name in sorted(small_files)]
        )
        df.write.option("maxRecordsPerFile", 0).parquet(f"{log.path}/{folder}")
        merged_files = _files_in(log, folder)
        files = {
            name: size for name, size in files.items() if name not in small_files
        } | merged_files
        if len(merged_files) >= len(small_files):
            break
    if (layer_count, files) != log.compacted():
        log.compactions.append(layers=layer_count, files=files)
    return CompactionResult(
        len(old_files),
        len(files),
        len(files.keys() & old_files.keys()),
        sum(files.values()),
    )


def select_files_to_compact(
    file_sizes: Mapping[str, int], file_bytes: int, in_tiers: bool
) -> set[str]:
    """Return the files to compact: those smaller than half of ``file_bytes``.

    With ``in_tiers`` (size-tiered compaction), a file is deferred until the smaller files add up to its
    size. A frequently compacted log then rewrites a row once each time its file doubles in size, and
    keeps one small file per tier.
    """
    small_files = sorted(
        (name for name, size in file_sizes.items() if 2 * size < file_bytes),
        key=file_sizes.get,
    )
    total_bytes = sum(file_sizes[name] for name in small_files)
    while in_tiers and small_files and 2 * file_sizes[small_files[-1]] > total_bytes:
        total_bytes -= file_sizes[small_files.pop()]
    return set(small_files)


def get_snapshot(log: LayeredTable) -> tuple[int, dict[str, int]]:
    """Return the log's layer count and the size in bytes of each active file, keyed by relative path."""
    compacted_count, file_sizes = log.compacted()
    layer_count = log.next_number()
    for layer_number in range(compacted_count, layer_count):
        file_sizes |= _files_in(log, log.layer(layer_number))
    return layer_count, file_sizes


def list_superseded_paths(log: LayeredTable) -> list[str]:
    """Return the relative paths of the files and layers replaced by compaction.

    The log's owner may delete them once earlier readers have finished and no compaction is running.
    The latest layer is never included, because a stream rereads it when replaying its last batch.
    """
    layer_count, active_files = log.compacted()
    in_use = {name.partition("/")[0] for name in active_files}
    compacted = set(map(log.layer, range(layer_count - 1)))
    folders = [
        name
        for name in listing(log.spark, log.path)
        if name in compacted or name.startswith("merged-")
    ]
    candidates = chain.from_iterable(
        _files_in(log, name) if name in in_use else [name] for name in folders
    )
    return sorted(name for name in candidates if name not in active_files)


def _files_in(log: LayeredTable, folder: str) -> dict[str, int]:
    return {
        f"{folder}/{name}": size
        for name, size in listing(log.spark, f"{log.path}/{folder}").items()
    }
