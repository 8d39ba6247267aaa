"""Split CSV files of any size into records, using multiple tasks per file.

Spark splits files into byte ranges at newlines, but a newline may fall inside a quoted field. The first
pass therefore computes each split's final quote state for both possible start states (unquoted and
quoted). A prefix scan over these summaries resolves the actual start states. The second pass splits on
record boundaries, and only fragments of records that span splits are shuffled.
"""

import sys
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomsift.functions.columns import alias_columns
from roomsift.session import create_session_with_split_size
from roomsift.sources.scratch import create_scratch_folder

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SPLIT_BYTES = 32 << 20

# The split size is increased if a folder would fill more than this many splits. Tasks stream their splits.
MAX_SPLITS = 1 << 18

# A quote still open after this many bytes may be treated as unterminated. The text after it is
# then emitted in multiple fragments rather than as one value, so it cannot exhaust task memory.
RECORD_BYTES = 16 << 20

# Matches a line that starts outside quotes and ends inside. A quote opens only at the start of a field.
_OPEN_QUOTE_PATTERN = r'\A(?:(?:"[^"]*+")*+(?!")[^,]*+,)*+(?:"[^"]*+")*+"'

_SPLIT_KEY = ("file_id", "start")
_SUMMARY_SCHEMA = "file_id bigint, start bigint, opens boolean, stays_open boolean, closes boolean, filled boolean"
_FRAGMENT_SCHEMA = "file_id bigint, file string, start bigint, origin bigint, has_header boolean, text binary"


def split_records(
    spark: SparkSession,
    folder: str,
    split_bytes: int = SPLIT_BYTES,
    record_bytes: int = RECORD_BYTES,
) -> DataFrame:
    """Return each CSV record or blank line in a folder's files as newline-terminated ``csv_text``.

    ``file`` is the file path, ``file_id`` is its hash, and ``has_header`` marks each file's first record.
    """
    total_bytes = (
        spark.read.load(folder, "binaryFile")
        .selectExpr("nvl(sum(length), 0)")
        .first()[0]
    )
    split_bytes = max(split_bytes, -(-total_bytes // MAX_SPLITS))
    # Both passes must use the same splits, even if the executor count changes between them.
    lines = create_session_with_split_size(spark, split_bytes).read.text(
        folder, lineSep="\n"
    )
    quote_flags = _add_quote_flags(
        lines.filter(f"_metadata.file_size > {split_bytes}")
    ).drop("file", "line")
    # Safe to broadcast: four values per split, and at most 2 * MAX_SPLITS splits since each file fills at least one.
    start_states = F.broadcast(
        _resolve_split_start_states(
            quote_flags.mapInArrow(_summarize_splits, _SUMMARY_SCHEMA)
        )
    )
    lines_with_state = _add_quote_flags(lines).join(
        start_states, list(_SPLIT_KEY), "left"
    )
    staging_path = f"{create_scratch_folder(spark)}/pieces"
    fragments = lines_with_state.mapInArrow(
        partial(_cut, record_bytes=record_bytes), _FRAGMENT_SCHEMA
    )
    fragments.write.parquet(staging_path)

    staged_fragments = spark.read.schema(_FRAGMENT_SCHEMA).parquet(staging_path)
    offset_bucket = F.expr(f"(start - origin) div {split_bytes + record_bytes + 1}")
    concat_sql = "array_join(sort_array(collect_list(struct(start, string(text) AS text))).text, '\\n')"
    cross_split_groups = staged_fragments.filter("origin IS NOT NULL").groupBy(
        "file_id", "file", "origin", offset_bucket
    )
    reassembled = cross_split_groups.agg(
        *alias_columns(has_header="bool_or(has_header)", text=concat_sql)
    )
    columns = "file_id", "file", "has_header", "string(text) || '\\n' AS csv_text"
    return (
        staged_fragments.filter("origin IS NULL")
        .selectExpr(*columns)
        .union(reassembled.selectExpr(*columns))
    )


def _add_quote_flags(lines: DataFrame) -> DataFrame:
    """Tag each line with its split and, for both start states, whether it ends inside quotes."""
    has_quote = F.contains("value", F.lit('"'))
    columns = alias_columns(
        file_id="xxhash64(_metadata.file_path)",
        file="_metadata.file_path",
        start="_metadata.file_block_start",
        line="binary(value)",
        filled="value NOT IN ('', '\\r')",
        opens=has_quote & F.rlike("value", F.lit(_OPEN_QUOTE_PATTERN)),
        stays_open=~has_quote
        | F.rlike(F.concat(F.lit('"'), "value"), F.lit(_OPEN_QUOTE_PATTERN)),
    )
    return lines.select(*columns)


def _resolve_split_start_states(summaries: DataFrame) -> DataFrame:
    """Return, per split, whether the header precedes it and the ``origin`` split of any record it continues.

    A split with the same end state for both start states resets the quote state. Others keep or toggle it.
    """
    file_window = Window.partitionBy("file_id").orderBy("start")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    since_reset_window = Window.partitionBy("file_id", "settled").orderBy("start")
    return (
        summaries.withColumn(
            "settled", F.expr("count_if(opens = stays_open)").over(file_window)
        )
        .withColumn("ends_open", F.count_if("opens").over(since_reset_window) % 2 == 1)
        .withColumn("quoted", F.lag("ends_open", 1, False).over(file_window))
        .withColumn(
            "origin",
            F.expr("max(if(closes OR NOT quoted, start, NULL))").over(preceding_window),
        )
        .withColumn("header_seen", F.max("filled").over(preceding_window))
        .selectExpr(*_SPLIT_KEY, "if(quoted, origin, NULL) AS origin", "header_seen")
    )


def _summarize_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for split, split_batches in _group_by_split(batches):
        opens = False
        stays_open = True
        closes = False
        has_content = False
        for lines in split_batches:
            states_if_quoted = _ends_in_quotes(lines, stays_open)
            opens = _ends_in_quotes(lines, opens)[-1]
            stays_open = states_if_quoted[-1]
            closes = closes or not states_if_quoted.all()
            has_content = has_content or lines["filled"].true_count > 0
        summary = {
            "opens": opens,
            "stays_open": stays_open,
            "closes": closes,
            "filled": has_content,
        }
        yield pa.RecordBatch.from_pylist([split | summary])


def _cut(
    batches: Iterator[pa.RecordBatch], record_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Emit one row per record or fragment. For cross-split records, ``origin`` is the first split's offset."""
    for split, split_batches in _group_by_split(batches):
        first_batch = next(split_batches)
        file, origin, header_seen = (
            first_batch[name][0].as_py() for name in ("file", "origin", "header_seen")
        )
        for lines, end_offsets, is_partial in _iter_record_chunks(
            chain([first_batch], split_batches), origin is not None, record_bytes
        ):
            origins = [split["start"] if is_partial else None] * len(end_offsets)
            has_header = np.zeros(len(end_offsets), bool)
            if origin is not None:
                origins[0], origin = origin, None
            if not header_seen and (header_seen := lines["filled"].true_count > 0):
                has_header[
                    end_offsets.searchsorted(
                        lines["filled"].index(True).as_py(), "right"
                    )
                ] = True
            texts = pc.binary_join(
                pa.ListArray.from_arrays([0, *end_offsets], lines["line"]), b"\n"
            )
            constants = (
                pa.repeat(value, len(end_offsets))
                for value in (split["file_id"], file, split["start"])
            )
            columns = [*constants, pa.array(origins, pa.int64()), has_header, texts]
            yield pa.record_batch(columns, _FRAGMENT_SCHEMA.split()[::2])


def _iter_record_chunks(
    split_batches: Iterable[pa.RecordBatch], in_quotes: bool, record_bytes: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, bool]]:
    """Yield a split's chunks as (lines, exclusive record end offsets, whether the last record is partial)."""
    buffer = []
    for lines in split_batches:
        quote_states = _ends_in_quotes(lines, in_quotes)
        in_quotes = quote_states[-1]
        end_offsets = np.flatnonzero(~quote_states) + 1 + sum(map(len, buffer))
        buffer.append(lines)
        if (
            not len(end_offsets)
            and sum(pc.sum(pc.binary_length(batch["line"])).as_py() for batch in buffer)
            > record_bytes
        ):
            end_offsets = np.array([sum(map(len, buffer))])
        if len(end_offsets):
            lines = pa.concat_batches(buffer)
            buffer = [lines[end_offsets[-1] :]] if end_offsets[-1] < len(lines) else []
            yield lines[: end_offsets[-1]], end_offsets, False
    if buffer:
        yield pa.concat_batches(buffer), np.array([sum(map(len, buffer))]), True


def _ends_in_quotes(lines: pa.RecordBatch, in_quotes: bool) -> np.ndarray:
    """Return whether each line ends inside quotes, using the same prefix scan as ``_resolve_split_start_states``."""
    opens, stays_open = (
        np.append(in_quotes, lines[name].to_numpy(False))
        for name in ("opens", "stays_open")
    )
    toggle_counts = np.cumsum(opens)
    counts_before_reset = np.maximum.accumulate(
        np.where(opens == stays_open, toggle_counts - opens, 0)
    )
    return (toggle_counts - counts_before_reset)[1:] % 2 == 1


def _group_by_split(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict, Iterator[pa.RecordBatch]]]:
    """Group lines by split. Relies on a task reading its splits sequentially, each from the start."""

    def slice_by_split(batch: pa.RecordBatch) -> list[pa.RecordBatch]:
        key_changes = np.diff([batch[name].to_numpy() for name in _SPLIT_KEY]).any(
            axis=0
        )
        return [
            batch[start:end]
            for start, end in pairwise(
                [0, *np.flatnonzero(key_changes) + 1, len(batch)]
            )
        ]

    return groupby(
        chain.from_iterable(map(slice_by_split, batches)),
        lambda batch: batch[:1].select(_SPLIT_KEY).to_pylist()[0],
    )
