"""Checkpoint rotation to stop tracking files that have been removed from a stream's inbox.

Spark expires tracked files only by age, which also makes it skip old backfill files, so expiry is
disabled here. Instead, once most tracked files are gone, the job rotates to a new checkpoint with a
table of the processed files still in the inbox. The metadata therefore grows with the inbox rather
than with the job's age, and files are processed regardless of how old they are.
"""

import uuid
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomsift.sources.files import exists, listing
from roomsift.sources.journal import Journal

# A checkpoint may track twice the inbox's file count plus this margin before it needs rotating.
SPARE_FILES = 10_000

# Lower bound on the size of an entry in Spark's file source log.
_ENTRY_BYTES = 40


@dataclass(frozen=True)
class Checkpoint:
    """A job's checkpoint ``name``, whose batch 0 maps to layer ``first_layer`` of the job's tables."""

    spark: SparkSession
    output_dir: str
    name: str = "checkpoint"
    first_layer: int = 0

    @classmethod
    def current(cls, spark: SparkSession, output_dir: str) -> Self:
        """Return the checkpoint from which the job in ``output_dir`` resumes."""
        return cls(
            spark, output_dir, **(_open_renewal_journal(spark, output_dir).last() or {})
        )

    @property
    def folder(self) -> str:
        """The checkpoint location used by Spark."""
        return f"{self.output_dir}/{self.name}"

    def is_started(self) -> bool:
        """Return whether a stream has run with this checkpoint."""
        return exists(self.spark, self.folder)

    def untaken(self, input_df: DataFrame) -> DataFrame:
        """Filter out rows from files already processed under an earlier checkpoint."""
        if not self.first_layer:
            return input_df
        processed_df = self.spark.read.schema("_file string").parquet(
            f"{self.folder}-taken"
        )
        return (
            input_df.select("*", _file("_metadata.file_path"))
            .join(processed_df, "_file", "anti")
            .drop("_file")
        )

    def is_overgrown(self, inbox: str) -> bool:
        """Return whether the tracked file count exceeds twice the inbox's file count plus ``SPARE_FILES``."""
        if (
            sum(listing(self.spark, self._file_list).values())
            <= SPARE_FILES * _ENTRY_BYTES
        ):
            return False
        return (
            self._remembered().count() > 2 * self._files_in(inbox).count() + SPARE_FILES
        )

    def renewed(self, inbox: str, first_layer: int) -> Self:
        """Rotate to a new checkpoint. The job must have committed the data of every file this one tracks."""
        name = f"checkpoint-{uuid.uuid4().hex}"
        self._files_in(inbox).intersect(self._remembered()).write.parquet(
            f"{self.output_dir}/{name}-taken"
        )
        _open_renewal_journal(self.spark, self.output_dir).append(
            name=name, first_layer=first_layer
        )
        return self.current(self.spark, self.output_dir)

    @property
    def _file_list(self) -> str:
        return f"{self.folder}/sources/0"

    def _remembered(self) -> DataFrame:
        return (
            self.spark.read.schema("path string")
            .json(self._file_list)
            .select(_file("path"))
            .distinct()
        )

    def _files_in(self, inbox: str) -> DataFrame:
        files_df = (
            self.spark.read.format("binaryFile")
            .option("ignoreMissingFiles", "true")
            .load(inbox)
        )
        return files_df.select(_file("_metadata.file_path"))


def _open_renewal_journal(spark: SparkSession, output_dir: str) -> Journal:
    return Journal(spark, f"{output_dir}/renewals")


def _file(uri_column: str) -> Column:
    """Normalize URIs without a host, which Spark writes with one slash in some places and three in others."""
    return F.regexp_replace(uri_column, "^([^:/]+):///", "$1:/").alias("_file")
