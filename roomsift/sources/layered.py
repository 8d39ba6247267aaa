"""Incrementally loaded Parquet tables that stay readable if a load is interrupted."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomsift.operators.joins import semi_join, lookup
from roomsift.sources.files import exists, make_folder
from roomsift.sources.journal import Journal, find_first_missing
from roomsift.sources.key_index import build_index, find_paths_for_keys
from roomsift.sources.scratch import materialize
from roomsift.sources.sinks import MARK_SUCCESS
from roomsift.sources.tables import read_files

Transform = Callable[[DataFrame], DataFrame]

# Maximum rows per file in a sorted table. Each matched key requires reading its whole file.
SORTED_FILE_ROWS = 1 << 18

# Marks a table in which some layers contain the merged rows of earlier layers.
SELF_COMPACTING_MARKER = "_self_merging"


@dataclass(frozen=True)
class LayeredTable:
    """A single-writer table with one folder (layer) per load or micro-batch, numbered from 0.

    A layer is committed once Spark writes its ``_SUCCESS`` marker, and is immutable from then
    on. Adding a layer is therefore atomic and leaves existing data untouched.

    With ``fold``, which merges rows that share a key, the table supports merge-on-read upserts.
    With ``sorted_by``, every layer is sorted and indexed by that column, so that ``matching``
    can look up keys without a full scan.

    Both table types are read on every load. To limit the folders scanned, every 16th layer compacts the
    previous 15, every 256th the previous 255, and so on, for a ``fan_in`` of 16. The table type and
    ``fan_in`` must never change. With neither option, the table is an append-only log; see ``logs.compact``.
    """

    spark: SparkSession
    path: str
    schema: str
    fold: Transform | None = None
    fan_in: int = 16
    sorted_by: str | None = None

    @property
    def is_log(self) -> bool:
        """Whether the table is an append-only log."""
        return not (self.fold or self.sorted_by)

    @property
    def compactions(self) -> Journal:
        """The compaction journal of a log table."""
        return Journal(self.spark, f"{self.path}/_compactions")

    def compacted(self) -> tuple[int, dict[str, int]]:
        """Return the number of layers the last compaction covers, and its files with their sizes in bytes."""
        entry = self.is_log and self.compactions.last()
        return (entry["layers"], entry["files"]) if entry else (0, {})

    def next_number(self) -> int:
        """Return the next layer ID, which equals the number of committed layers."""
        return find_first_missing(self._is_complete, self.compacted()[0])

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its snapshot from before layer ``before`` was added."""
        rows = self.read_unfolded(self.next_number() if before is None else before)
        return self.fold(rows) if self.fold else rows

    def read_unfolded(self, before: int, since: int = 0) -> DataFrame:
        """Read a range of layers without merging, for callers that need only a subset of the rows."""
        start_layer, files = self.compacted()
        if since or before < start_layer:
            start_layer, files = since, {}
        return self._scan([*files, *self._layers(before, start_layer)])

    def matching(self, rows: DataFrame, keys: Sequence[str], before: int) -> DataFrame:
        """Return unmerged stored rows whose ``keys`` occur in ``rows``. ``keys`` must include ``sorted_by``."""
        paths = find_paths_for_keys(
            rows, self.sorted_by, self.path, self._layers(before)
        )
        return semi_join(self._scan(paths), rows, keys)

    def unseen(self, rows: DataFrame, keys: Sequence[str], before: int) -> DataFrame:
        """Anti-join ``rows`` against the table on ``keys``. ``rows`` is evaluated multiple times."""
        return lookup(
            rows, self.matching(rows, keys, before).select(*keys), keys, "left_anti"
        )

    def add(self, layer_id: int, rows: DataFrame) -> None:
        """Write the rows as layer ``layer_id``, unless an earlier attempt already committed it."""
        if not self._is_complete(layer_id) and layer_id >= self.compacted()[0]:
            self.put(layer_id, rows)

    def put(self, layer_id: int, rows: DataFrame) -> None:
        """Write a layer, overwriting it even if complete, as needed for a ledger committed by another table."""
        if (span := self._span(layer_id)) > 1:
            make_folder(self.spark, f"{self.path}/{SELF_COMPACTING_MARKER}")
            rows = self.read_unfolded(layer_id, since=layer_id + 1 - span).unionByName(
                rows
            )
            rows = self.fold(rows) if self.fold else rows
            rows = rows.repartitionByRange(self.sorted_by) if self.sorted_by else rows
        elif layer_id:
            # An interrupted load may have left the previous layer, which can hold the full history, unindexed.
            self._index(layer_id - 1)
        rows = rows.sortWithinPartitions(self.sorted_by) if self.sorted_by else rows
        writer = rows.write.option(
            "maxRecordsPerFile", SORTED_FILE_ROWS if self.sorted_by else 0
        )
        writer.options(**MARK_SUCCESS).parquet(
            f"{self.path}/{self.layer(layer_id)}", mode="overwrite"
        )
        self._index(layer_id)

    @staticmethod
    def layer(layer_id: int) -> str:
        """Return a layer's folder name."""
        return f"layer={layer_id}"

    def _layers(self, before: int, since: int = 0) -> list[str]:
        names = []
        while before > since:
            names.append(self.layer(before - 1))
            before -= self._span(before - 1)
        return names

    def _index(self, layer_id: int) -> None:
        if self.sorted_by:
            build_index(
                self.spark, self.path, self.layer(layer_id), self.schema, self.sorted_by
            )

    def _scan(self, names: Sequence[str]) -> DataFrame:
        return read_files(
            self.spark, self.schema, [f"{self.path}/{name}" for name in names]
        )

    def _is_complete(self, layer_id: int) -> bool:
        return exists(self.spark, f"{self.path}/{self.layer(layer_id)}/_SUCCESS")

    def _span(self, layer_id: int) -> int:
        """Return the number of layers compacted into this layer, including itself."""
        span = 1
        while not self.is_log and (layer_id + 1) % (span * self.fan_in) == 0:
            span *= self.fan_in
        return span


class RunTable:
    """A layered table that loads complete runs idempotently.

    A separate ledger records each run with a checksum of its rows. It is written first and takes
    effect only once the rows are also committed, so an interrupted load can safely be retried.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        fold: Transform | None = None,
        **layout: str,
    ) -> None:
        self.rows = LayeredTable(spark, f"{path}/rows", schema, fold, **layout)
        ledger_schema = "run_id bigint, checksum decimal(38, 0)"
        self._ledger = LayeredTable(
            spark, f"{path}/runs", ledger_schema, sorted_by="run_id"
        )

    def read(self) -> DataFrame:
        """Read the table as of the last committed load."""
        return self.rows.read()

    def load(self, rows: DataFrame, transform: Transform) -> int:
        """Apply ``transform`` to rows from new runs, append the result, and return the number of new runs.

        If a previously loaded run has different rows, one of the two versions is incomplete. A run cannot
        be merged twice, so the load is rejected. ``rows`` is evaluated twice; pass a materialized table.
        """
        layer_id = self.rows.next_number()
        checksum = F.sum(F.xxhash64(*sorted(rows.columns)).cast("decimal(38, 0)"))
        runs = materialize(rows.groupBy("run_id").agg(checksum.alias("checksum")))
        loaded_runs = self._ledger.matching(runs, ["run_id"], layer_id)
        joined_runs = runs.join(
            loaded_runs.withColumnRenamed("checksum", "earlier"), "run_id", "left"
        )
        new_run_count, changed_run_id = joined_runs.selectExpr(
            "count_if(earlier IS NULL)",
            "min(run_id) FILTER (WHERE earlier != checksum)",
        ).first()
        if changed_run_id is not None:
            raise ValueError(
                f"run {changed_run_id} was loaded before with other rows; load only finished runs"
            )
        if new_run_count:
            new_runs = joined_runs.filter("earlier IS NULL").drop("earlier")
            self._ledger.put(layer_id, new_runs)
            self.rows.add(
                layer_id, transform(lookup(rows, new_runs, ["run_id"], "left_semi"))
            )
        return new_run_count
