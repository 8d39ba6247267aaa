"""Idempotent writers for job results. Each overwrites or reuses earlier output, so jobs can be rerun."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from itertools import count
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roomsift.sources.files import exists

# Standard CSV that preserves text: quotes are escaped by doubling; surrounding spaces and line breaks are kept.
CSV_DIALECT = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
FORMAT_OPTIONS = {
    "parquet": {},
    "csv": {**CSV_DIALECT, "header": "true", "multiLine": "true", "lineSep": "\n"},
}

# Always write the _SUCCESS marker, regardless of the cluster default.
MARK_SUCCESS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def build_overwrite_writer(rows: DataFrame, file_format: str) -> DataFrameWriter:
    """Return a Parquet or CSV writer in overwrite mode."""
    if file_format not in FORMAT_OPTIONS:
        raise ValueError(
            f"file_format must be one of {', '.join(FORMAT_OPTIONS)}, not {file_format}"
        )
    return (
        rows.write.format(file_format)
        .options(**FORMAT_OPTIONS[file_format])
        .mode("overwrite")
    )


def write_table(rows: DataFrame, path: str, file_format: str = "parquet") -> int:
    """Write the rows to a folder of files and return the row count."""
    observation = Observation()
    build_overwrite_writer(
        rows.observe(observation, F.expr("count(*) AS rows")), file_format
    ).save(path)
    return observation.get["rows"]


def write_once(
    spark: SparkSession, folder: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Return the table in ``<folder>/attempt-<n>``, computing and writing it only if no attempt has succeeded.

    Partial output from interrupted attempts is left in place and never read.
    """
    for path in (f"{folder}/attempt-{attempt}" for attempt in count()):
        if not exists(spark, path):
            compute().write.options(**MARK_SUCCESS).parquet(path)
            return spark.read.parquet(path)
        if exists(spark, f"{path}/_SUCCESS"):
            return spark.read.parquet(path)


def read_output_table(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    file_format: str = "parquet",
) -> DataFrame:
    """Read a table written by ``write_table``. With CSV, empty strings are read as null."""
    return spark.read.load(path, file_format, schema, **FORMAT_OPTIONS[file_format])


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
