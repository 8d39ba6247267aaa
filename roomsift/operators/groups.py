"""Skew-tolerant per-key operations.

A plain window sends all rows of a key to a single task, so the jobs use these helpers instead.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomsift.functions.columns import alias_columns
from roomsift.operators.joins import lookup
from roomsift.sources.files import file_size
from roomsift.sources.scratch import materialize

# "auto" detects skew from group sizes; "always" and "never" skip that pass when the distribution is known.
SPLIT_SETTING = "spark.roomsift.splitGroups"

# Groups up to this size fit comfortably in one task and are never considered skewed.
SMALL_GROUP_ROWS = 100_000

# Typical size of a Parquet row group, the smallest unit a scan can assign to a task.
ROW_GROUP_BYTES = 128 << 20

SortOrder = Sequence[Column | str]


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition the input across all cores if it has fewer row groups than there are cores.

    Only worthwhile before expensive per-row work. Larger inputs are returned without a shuffle.
    """
    spark = rows.sparkSession
    files = rows.inputFiles()
    num_cores = spark.sparkContext.defaultParallelism
    num_row_groups = sum(
        file_size(spark, file) // ROW_GROUP_BYTES + 1 for file in files[:num_cores]
    )
    return rows.repartition(num_cores) if 0 < num_row_groups < num_cores else rows


def top_per_key(
    rows: DataFrame, keys: Sequence[str], order: SortOrder, limit: int, rank_col: str
) -> DataFrame:
    """Return the first ``limit`` rows per key, with a 1-based row number in ``rank_col``.

    Spark pushes limits up to ``windowGroupLimitThreshold`` below the shuffle, so each task emits at
    most ``limit`` rows for a hot key. Larger limits use ``SkewAwareWindow``.
    """
    threshold = int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if limit <= threshold:
        ranked = rows.withColumn(
            rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        )
    else:
        ranked = SkewAwareWindow.measure(rows, keys).scan(
            rows, order, **{rank_col: running_row_number()}
        )
    return ranked.filter(f"{rank_col} <= {limit}").withColumn(
        rank_col, F.expr(f"bigint({rank_col})")
    )


def first_per_key(rows: DataFrame, keys: Sequence[str], order: SortOrder) -> DataFrame:
    """Return the first row per key. Each task shuffles at most one row per key."""
    return top_per_key(rows, keys, order, 1, "_rank").drop("_rank")


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row per key."""
    return first_per_key(rows, keys, [F.desc(column) for column in order])


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative aggregate over an ordered group, with mergeable partial results."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]
    includes_row: bool = False
    backwards: bool = False

    def over(self, keys: Sequence[str], order: SortOrder) -> Column:
        """Return the aggregate as a window expression."""
        order = [F.desc(column) for column in order] if self.backwards else order
        window = Window.partitionBy(*keys).orderBy(*order)
        frame = window.rowsBetween(
            Window.unboundedPreceding, 0 if self.includes_row else -1
        )
        return self.aggregate(self.value).over(frame)


def running_sum(value: Column) -> RunningAggregate:
    """Return the cumulative sum of a non-null number or boolean, including the current row."""
    return RunningAggregate(
        value.cast("long"),
        F.sum,
        lambda acc, x: F.zeroifnull(acc) + x,
        includes_row=True,
    )


def running_row_number() -> RunningAggregate:
    """Return the 1-based row number within the group."""
    return running_sum(F.lit(1))


def max_preceding(value: Column | str) -> RunningAggregate:
    """Return the maximum over preceding rows. Acts as ``lag`` for a struct that starts with the sort key."""
    return RunningAggregate(value, F.max, F.greatest)


def min_following(value: Column | str) -> RunningAggregate:
    """Return the minimum over following rows. Acts as ``lead`` for a struct that starts with the sort key."""
    return RunningAggregate(value, F.min, F.least, backwards=True)


@dataclass(frozen=True)
class SkewAwareWindow:
    """Group-level and running aggregates, partitioned by the non-null ``keys``.

    Without skew, these are plain windows that share one shuffle. With a hot key, ``split`` is set
    and no step sends an entire group to a single task. Both strategies give the same results.
    """

    keys: tuple[str, ...]
    split: bool
    hot_hashes: tuple[int, ...] = ()

    @classmethod
    def measure(cls, rows: DataFrame, keys: Sequence[str]) -> Self:
        """Detect skew: split if any group exceeds both ``SMALL_GROUP_ROWS`` and the average partition size.

        Only the key columns are read. Pass the cheapest DataFrame whose groups are at least as large
        as those to be processed, usually the input table.
        """
        mode = rows.sparkSession.conf.get(SPLIT_SETTING, "auto")
        if mode not in ("auto", "always", "never"):
            raise ValueError(
                f"{SPLIT_SETTING} must be auto, always or never, not {mode}"
            )
        if mode != "auto":
            return cls(tuple(keys), mode == "always")
        large_groups = rows.groupBy(*keys).count().filter(f"count > {SMALL_GROUP_ROWS}")
        # Fewer than num_partitions groups can exceed the average partition size, so take() misses none.
        num_partitions = _shuffle_partitions(rows)
        top_groups = (
            large_groups.select(F.xxhash64(*keys), "count")
            .orderBy(F.desc("count"))
            .take(num_partitions)
        )
        avg_partition_rows = rows.count() / num_partitions if top_groups else 0
        hot_hashes = tuple(
            key_hash for key_hash, size in top_groups if size > avg_partition_rows
        )
        return cls(tuple(keys), bool(hot_hashes), hot_hashes)

    def apart(
        self, rows: DataFrame, transform: Callable[[DataFrame, Self], DataFrame]
    ) -> DataFrame:
        """Apply ``transform`` to hot keys and other keys separately, so only skewed groups are split.

        This reads the input twice, which is worthwhile for multi-step transformations.
        """
        if not self.hot_hashes:
            return transform(rows, self)
        is_hot = F.xxhash64(*self.keys).isin(*self.hot_hashes)
        return transform(rows.filter(is_hot), self).unionByName(
            transform(rows.filter(~is_hot), SkewAwareWindow(self.keys, False))
        )

    def by(self, *extra_keys: str) -> Self:
        """Return a window that is also partitioned by ``extra_keys``."""
        return SkewAwareWindow((*self.keys, *extra_keys), self.split)

    def gather(self, rows: DataFrame) -> DataFrame:
        """Repartition by key unless splitting, so steps like ``distinct`` share the window's shuffle."""
        return rows if self.split else rows.repartition(*self.keys)

    def overall(self, rows: DataFrame, **aggregates: Column) -> DataFrame:
        """Add group-level aggregates to each row."""
        if self.split:
            return lookup(
                rows,
                rows.groupBy(*self.keys).agg(*alias_columns(**aggregates)),
                self.keys,
            )
        window = Window.partitionBy(*self.keys)
        return rows.withColumns(
            {name: agg.over(window) for name, agg in aggregates.items()}
        )

    def scan(
        self, rows: DataFrame, order: SortOrder, **aggregates: RunningAggregate
    ) -> DataFrame:
        """Add running aggregates ordered by ``order``, which must be unique within each group."""
        if self.split:
            return self._scan_slices(rows, order, aggregates)
        return rows.withColumns(
            {name: agg.over(self.keys, order) for name, agg in aggregates.items()}
        )

    def _scan_slices(
        self, rows: DataFrame, order: SortOrder, aggregates: dict[str, RunningAggregate]
    ) -> DataFrame:
        """Run a parallel prefix scan: scan each range partition, then merge in the carry from the others."""
        # Range boundaries are sampled, so materialize to ensure both consumers see the same partitions.
        num_partitions = _shuffle_partitions(rows)
        range_partitioned = rows.repartitionByRange(num_partitions, *self.keys, *order)
        sliced = materialize(
            range_partitioned.withColumn("_slice", F.spark_partition_id())
        )
        slice_keys = [*self.keys, "_slice"]
        slice_totals = sliced.groupBy(*slice_keys).agg(
            *alias_columns(
                **{name: agg.aggregate(agg.value) for name, agg in aggregates.items()}
            )
        )
        carry_exprs = {
            name: replace(agg, value=name, includes_row=False).over(
                self.keys, ["_slice"]
            )
            for name, agg in aggregates.items()
        }
        # Only one group can span each boundary, so there are at most two carry rows per slice to broadcast.
        carries = slice_totals.withColumns(carry_exprs).filter(
            " OR ".join(f"{name} IS NOT NULL" for name in aggregates)
        )
        partitioned_by_slice = sliced.repartitionById(num_partitions, "_slice")
        return partitioned_by_slice.join(
            F.broadcast(carries), slice_keys, "left"
        ).select(
            *rows.columns,
            *(
                agg.combine(F.col(name), agg.over(slice_keys, order)).alias(name)
                for name, agg in aggregates.items()
            ),
        )


def _shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
