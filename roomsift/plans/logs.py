"""Small-file compaction jobs that keep append-only logs fast to read."""

import logging

from pyspark.sql import DataFrame, SparkSession

from roomsift.sources.logs import (
    TARGET_FILE_BYTES,
    CompactionResult,
    compact,
    open_log,
    list_superseded_paths,
)

log = logging.getLogger(__name__)


def compact_log(
    spark: SparkSession, data_dir: str, *, file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact a log's small files into larger ones and report the file counts before and after.

    ``data_dir`` is the log directory: either a batch log, such as ``raw_posts``, or a streaming
    table, such as ``ingest/sightings``. Files of at least half ``file_bytes`` are not rewritten.
    """
    report = compact(open_log(spark, data_dir), file_bytes)
    log.info("%d files before, %d after, of which %d untouched; %d bytes", *report)
    return spark.createDataFrame(
        [report], ", ".join(f"{name} bigint" for name in CompactionResult._fields)
    )


def superseded_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files and directories superseded by compaction so that the log's owner can delete them."""
    table = open_log(spark, data_dir)
    return spark.createDataFrame(
        [(f"{table.path}/{name}",) for name in list_superseded_paths(table)],
        "path string",
    )
