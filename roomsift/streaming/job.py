"""Base class for streaming jobs, with shared source, checkpoint and output table handling."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from roomsift.session import changed_settings
from roomsift.sources.layered import LayeredTable, Transform
from roomsift.sources.logs import compact
from roomsift.sources.scratch import short_lived_scratch
from roomsift.sources.sinks import run_concurrently
from roomsift.sources.tables import stream_table
from roomsift.streaming.checkpoints import Checkpoint

# Interval between checkpoint size checks in a long-running job.
REVIEW_SECONDS = 3600


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist and fully materialize a DataFrame, then unpersist it when the ``with`` block exits."""
    try:
        rows.persist().write.format("noop").mode("overwrite").save()
        yield rows
    finally:
        rows.unpersist()


class StreamJob(ABC):
    """Streams files from an input directory and writes its tables and checkpoint to ``output_dir``.

    Each micro-batch adds one layer, numbered by batch ID, to every table. Spark replays an interrupted
    batch with the same rows and ID, and layer writes are idempotent, so a restart neither loses nor
    duplicates rows. All job state lives in these tables rather than in Spark's state store.
    Append-only tables are compacted every 16 batches to keep the file count low as they grow.

    If ``row_key`` is set, rows are deduplicated on that key across batches, however late a duplicate
    arrives. Keys are indexed by their first column, so each batch reads only the relevant subset.
    """

    source_table: ClassVar[str]
    row_key: ClassVar[str | None] = None

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self.spark = spark
        self.output_dir = output_dir
        self._tables: list[LayeredTable] = []
        if self.row_key:
            self._key = StructType.fromDDL(self.row_key).names
            self.seen = self.table("seen", self.row_key, sorted_by=self._key[0])

    def start(
        self,
        inbox: str,
        *,
        every: str | None = None,
        files_per_batch: int | None = None,
        partitions: int | None = None,
    ) -> StreamingQuery:
        """Start or resume the streaming query.

        ``every`` is the trigger interval, such as "1 minute". Without it, the query processes the
        available files and stops. ``partitions`` overrides the shuffle partition count for this job.
        If the checkpoint is too large, the backlog is processed first and the checkpoint is then rotated.
        """
        checkpoint = Checkpoint.current(self.spark, self.output_dir)
        if not checkpoint.is_started() and self._layers() > checkpoint.first_layer:
            # Batch IDs would restart at 0, so new batches would be treated as already written.
            raise RuntimeError(
                f"{self.output_dir} has tables but no checkpoint; use a new output folder"
            )

        def start_query(checkpoint: Checkpoint, every: str | None) -> StreamingQuery:
            arrivals = checkpoint.untaken(
                stream_table(self.spark, inbox, self.source_table, files_per_batch)
            )
            trigger = {"processingTime": every} if every else {"availableNow": True}
            writer = (
                self.prepare(arrivals)
                .writeStream.foreachBatch(
                    lambda rows, n: self._store_batch(rows, checkpoint.first_layer + n)
                )
                .option("checkpointLocation", checkpoint.folder)
                .trigger(**trigger)
            )
            settings = (
                {"spark.sql.shuffle.partitions": str(partitions)} if partitions else {}
            )
            with changed_settings(self.spark, settings):
                return writer.start()

        if checkpoint.is_overgrown(inbox):
            start_query(checkpoint, None).awaitTermination()
            checkpoint = checkpoint.renewed(inbox, self._layers())
        return start_query(checkpoint, every)

    def run(self, inbox: str, **options: str | int | None) -> None:
        """Start the job and await termination, restarting it whenever the checkpoint grows too large."""
        query = self.start(inbox, **options)
        while not query.awaitTermination(REVIEW_SECONDS):
            if Checkpoint.current(self.spark, self.output_dir).is_overgrown(inbox):
                query.stop()
                query = self.start(inbox, **options)

    def prepare(self, arrivals: DataFrame) -> DataFrame:
        """Apply stateless, row-level transformations to the input stream."""
        return arrivals

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch of prepared rows to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main table."""

    def table(
        self, name: str, schema: str, merge_fn: Transform | None = None, **layout: str
    ) -> LayeredTable:
        """Register and return an output table for this job."""
        table = LayeredTable(
            self.spark, f"{self.output_dir}/{name}", schema, merge_fn, **layout
        )
        self._tables.append(table)
        return table

    def _layers(self) -> int:
        return max(table.next_number() for table in self._tables)

    def _store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_scratch(), cached(batch_df):
            (self._store_new_rows if self.row_key else self.store)(batch_df, batch_id)
        for table in self._tables:
            if table.is_log and (batch_id + 1) % table.fan_in == 0:
                compact(table, in_tiers=True)

    def _store_new_rows(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            self.seen.unseen(batch_df, self._key, batch_id).dropDuplicates(self._key)
        ) as new_df:
            run_concurrently(
                self.spark,
                lambda: self.store(new_df.select(*batch_df.columns), batch_id),
                lambda: self.seen.add(batch_id, new_df.select(*self._key)),
            )
