"""Plain-file exports that support overwriting selected runs or groups without touching the rest.

On first publication a run is assigned to a file group (the ``_home`` column): one file shared with other
small runs, or dedicated files. A write rewrites only the file groups whose runs changed, under the same
names, so an output folder holds exactly the current rows. A file left without rows keeps its header.

New files are staged first and then committed by a journal entry. Only then does each one atomically
replace its previous version. A failure before the commit changes nothing. A failure after the commit
leaves every file intact, either old or new, and the next write completes the remaining moves.
"""

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roomsift.functions.columns import alias_columns
from roomsift.operators.groups import last_per_key
from roomsift.operators.joins import lookup
from roomsift.session import create_session_with_split_size
from roomsift.sources import files
from roomsift.sources.journal import Journal
from roomsift.sources.layered import LayeredTable
from roomsift.sources.scratch import materialize
from roomsift.sources.sinks import (
    build_overwrite_writer,
    read_output_table,
    run_concurrently,
)
from roomsift.sources.tables import empty_table, read_files

# Initial rows per file. Runs may double before they are reassigned, so a file still fits in a spreadsheet.
ROWS_PER_FILE = 100_000

# State stored next to the outputs: the journal, the file group assignments and the outputs' source rows.
_STATE_DIR = "_state"
_ROWS_DIR = f"{_STATE_DIR}/rows"
_FILE_GROUP_FIELD = "_home struct<name: string, files: bigint>"

# Minimum row capacity reserved for a run in its file group, even if the run is empty.
_MIN_CAPACITY = 16


@dataclass(frozen=True)
class ExportSpec:
    """An output definition: ``run_id`` and ``columns`` of the rows matching ``where``, sorted by ``order``.

    With ``counted_as``, identical rows are aggregated with their count in that column, highest count first.
    The sort order applies within each run of a file, or to the whole file if ``by_run`` is false.
    """

    where: str
    columns: Sequence[str]
    order: Sequence[str] = ()
    counted_as: str | None = None
    by_run: bool = True

    def filed(self, df: DataFrame) -> DataFrame:
        """Return the sorted output rows with their ``file``. Each file's input rows must be in one partition."""
        df = df.filter(self.where)
        columns = ["run_id", *self.columns]
        order = self.order
        if self.counted_as:
            df = df.groupBy("_home", *columns).agg(F.count("*").alias(self.counted_as))
            df = _repartition_by_file(df, columns)
            columns = [*columns, self.counted_as]
            order = [F.desc(self.counted_as), *self.columns]
        order = ["run_id", *order] if self.by_run else [*order, "run_id"]
        return df.sortWithinPartitions("file", *order).select(*columns, "file")


def _repartition_by_file(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Assign each row to a ``file`` in its file group by hashing ``columns``, then repartition by file."""
    bucket = F.pmod(F.xxhash64(*columns), "_home.files")
    return df.withColumn("file", F.concat_ws("-", "_home.name", bucket)).repartition(
        "file"
    )


def _checksum(columns: Sequence[str]) -> Column:
    """Build an order-independent checksum aggregate. The hash skips nulls, so null flags are hashed too."""
    return F.sum(F.xxhash64(*columns, *map(F.isnull, columns)).cast("decimal(38, 0)"))


class RunExports:
    """Publishes rows as ``outputs`` in the folders ``<path>/<output>``. ``schema`` must include ``run_id``.

    Only one writer may run at a time. The outputs and their format are fixed for the folder's lifetime.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        outputs: Mapping[str, ExportSpec],
        file_format: str = "parquet",
        file_rows: int = ROWS_PER_FILE,
    ) -> None:
        self.spark = spark
        self.path = path
        self.outputs = outputs
        self.file_format = file_format
        self.file_rows = file_rows
        self._columns = StructType.fromDDL(schema).names
        self._schema = f"{schema}, {_FILE_GROUP_FIELD}"
        self._filed_schema = f"{self._schema}, file string"
        self._versions = Journal(spark, f"{path}/{_STATE_DIR}/versions")
        index_schema = f"run_id bigint, {_FILE_GROUP_FIELD}, room bigint, version int"
        get_latest = partial(last_per_key, keys=["run_id"], order=["version"])
        self._homes = LayeredTable(
            spark,
            f"{path}/{_STATE_DIR}/homes",
            index_schema,
            get_latest,
            sorted_by="run_id",
        )

    def replace(self, keys_df: DataFrame, new_df: DataFrame) -> int:
        """Replace the rows matching ``keys_df`` with ``new_df`` and return the number of output files written.

        ``keys_df`` has ``run_id``, plus columns such as ``group_id`` to replace only part of each run.
        ``new_df`` must be materialized, and all its rows must match ``keys_df``. Counts are recomputed
        over each entire run.
        """
        self._finish_last_call()
        version = self._versions.count()
        keys_df = materialize(keys_df.distinct()) if version else keys_df
        runs_df = keys_df.select("run_id")
        index_df = self._homes.fold(self._homes.matching(runs_df, ["run_id"], version))
        old_groups = self._files_by_home(index_df) if version else {}
        unchanged = (
            self._unchanged_homes(old_groups, index_df, keys_df, new_df)
            if old_groups
            else set()
        )
        files_to_rewrite = [
            file
            for group, names in old_groups.items()
            if group not in unchanged
            for file in names
        ]

        retained_df = lookup(
            self._stored(files_to_rewrite), keys_df, keys_df.columns, "left_anti"
        )
        merged_df = retained_df.unionByName(
            new_df.select(*self._columns), allowMissingColumns=True
        )
        new_index_df = self._settle(runs_df, merged_df, index_df, version)
        assigned_df = lookup(
            merged_df,
            new_index_df.selectExpr("run_id", "_home AS _new_home"),
            ["run_id"],
            "left",
        )
        unassigned_error = F.raise_error(
            F.format_string("run %d has rows but was not chosen", "run_id")
        )
        assigned_df = assigned_df.withColumn(
            "_home", F.coalesce("_new_home", "_home", unassigned_error)
        )
        assigned_df = assigned_df.filter(~F.col("_home.name").isin(unchanged)).select(
            *self._columns, "_home"
        )
        partitioned_df = _repartition_by_file(
            assigned_df, self._columns
        ).sortWithinPartitions("file", "run_id")

        staging_dir = f"{_STATE_DIR}/staged-{uuid.uuid4().hex}"
        remove_staging = files.make_new_folder(self.spark, f"{self.path}/{staging_dir}")
        try:
            _, moves = run_concurrently(
                self.spark,
                partial(
                    self._homes.put,
                    version,
                    new_index_df.filter(f"version = {version}"),
                ),
                partial(self._stage_all, partitioned_df, staging_dir, files_to_rewrite),
            )
        except Exception:
            remove_staging()
            raise
        self._versions.append(
            staging=staging_dir, moves=list(chain(*moves)), layout=self._layout()
        )
        self._finish_last_call()
        remove_staging()
        return sum(map(len, moves[1:]))

    def runs(self) -> DataFrame:
        """Return the ``run_id`` of every run ever published, including runs without rows."""
        return self._homes.read(self._versions.count()).select("run_id")

    def read(self, name: str) -> DataFrame:
        """Read the files currently in an output's folder."""
        empty_df = (
            self.outputs[name]
            .filed(empty_table(self.spark, self._filed_schema))
            .drop("file")
        )
        if not files.exists(self.spark, f"{self.path}/{name}"):
            return empty_df
        return read_output_table(
            self.spark, f"{self.path}/{name}", empty_df.schema, self.file_format
        )

    def read_all(self) -> DataFrame:
        """Union all outputs, with the name in a leading ``output`` column and nulls for missing columns."""
        output_dfs = (
            self.read(name).select(F.lit(name).alias("output"), "*")
            for name in self.outputs
        )
        return reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), output_dfs
        )

    def _files_by_home(self, index_df: DataFrame) -> dict[str, list[str]]:
        """Map each file group in ``index_df`` to its files. A group that never held a row has none."""
        files_by_group = {}
        for group, num_buckets in index_df.select("_home.*").distinct().collect():
            names = (f"{group}-{bucket}" for bucket in range(num_buckets))
            files_by_group[group] = [
                name
                for name in names
                if files.exists(self.spark, self._rows_file(name))
            ]
        return files_by_group

    def _unchanged_homes(
        self,
        file_groups: dict[str, list[str]],
        index_df: DataFrame,
        keys_df: DataFrame,
        new_df: DataFrame,
    ) -> set[str]:
        """Return the fully published file groups whose runs have matching old and new checksums."""
        old_df = lookup(
            self._stored([*chain(*file_groups.values())]),
            keys_df,
            keys_df.columns,
            "left_semi",
        )
        old_sums = old_df.groupBy("run_id").agg(_checksum(self._columns).alias("old"))
        new_sums = new_df.groupBy("run_id").agg(_checksum(self._columns).alias("new"))
        diff_df = (
            index_df.join(old_sums, "run_id", "left")
            .join(new_sums, "run_id", "left")
            .filter("NOT (old <=> new)")
        )
        changed_groups = {
            group for (group,) in diff_df.select("_home.name").distinct().collect()
        }

        def is_published(file: str) -> bool:
            paths = (
                f"{self.path}/{name}/{file}.{self.file_format}" for name in self.outputs
            )
            return all(files.exists(self.spark, path) for path in paths)

        return {
            group
            for group in file_groups.keys() - changed_groups
            if all(map(is_published, file_groups[group]))
        }

    def _settle(
        self,
        runs_df: DataFrame,
        merged_df: DataFrame,
        index_df: DataFrame,
        version: int,
    ) -> DataFrame:
        """Assign each run a file group, keeping its current one unless the run is new or exceeds its capacity."""
        tagged_df = merged_df.selectExpr("run_id", "false AS chosen").union(
            runs_df.selectExpr("run_id", "true")
        )
        sizes_df = tagged_df.groupBy("run_id").agg(
            *alias_columns(size="count_if(NOT chosen)", is_chosen="any(chosen)")
        )
        usage_df = sizes_df.filter("is_chosen").join(index_df, "run_id", "left")
        needs_group = "room IS NULL OR size > room"
        is_large = f"4 * size > {self.file_rows}"
        capacity = f"greatest(2 * size, {_MIN_CAPACITY})"
        shared_capacity = (
            usage_df.filter(needs_group)
            .filter(f"NOT {is_large}")
            .selectExpr(f"nvl(sum({capacity}), 0)")
            .first()[0]
        )
        shared_id = f"string(pmod(xxhash64(run_id), {shared_capacity // (2 * self.file_rows) + 1}))"
        file_group = f"""struct('part-{version:05}-' || if({is_large}, 'run' || run_id, {shared_id}) AS name,
                          greatest(size - 1, 0) div {self.file_rows} + 1 AS files)"""
        assignment = {"_home": file_group, "room": capacity, "version": version}
        columns = (
            f"if({needs_group}, {new_value}, {name}) AS {name}"
            for name, new_value in assignment.items()
        )
        return materialize(usage_df.selectExpr("run_id", *columns))

    def _stage_all(
        self, df: DataFrame, staging_dir: str, files_to_rewrite: list[str]
    ) -> list[list[tuple[str, str]]]:
        """Stage the source rows, then stage the outputs from those files, so the text is shuffled only once."""
        stage = partial(self._stage, staging_dir, files_to_rewrite)
        moves = stage(_ROWS_DIR, df, "parquet", compression="zstd")
        sizes = (
            files.file_size(self.spark, f"{self.path}/{source}") for source, _ in moves
        )
        # No file is larger than a split, so each is read in full by a single task.
        reader = create_session_with_split_size(
            self.spark, max(sizes, default=1)
        ).read.schema(self._filed_schema)
        staged_df = reader.parquet(f"{self.path}/{staging_dir}/{_ROWS_DIR}")
        outputs = (
            (name, spec.filed(staged_df), self.file_format)
            for name, spec in self.outputs.items()
        )
        return [
            moves,
            *run_concurrently(
                self.spark, *(partial(stage, *output) for output in outputs)
            ),
        ]

    def _stage(
        self,
        staging_dir: str,
        files_to_rewrite: list[str],
        name: str,
        df: DataFrame,
        file_format: str,
        **options: str,
    ) -> list[tuple[str, str]]:
        """Stage an output's new files and return their (staged path, target path) pairs."""
        staged_dir = f"{staging_dir}/{name}"
        folder = f"{self.path}/{staged_dir}"
        build_overwrite_writer(df, file_format).partitionBy("file").save(
            folder, maxRecordsPerFile=0, **options
        )
        written_files = [
            entry.removeprefix("file=") for entry in files.listing(self.spark, folder)
        ]
        empty_files = sorted({*files_to_rewrite} - {*written_files})
        if not written_files and not files.exists(self.spark, f"{self.path}/{name}"):
            empty_files = empty_files or ["part-00000-0-0"]
        if empty_files:
            # The leading underscore hides the empty template file from readers of the staged folder.
            build_overwrite_writer(df.drop("file").limit(0), file_format).save(
                f"{folder}/_blank"
            )
            (template,) = files.listing(self.spark, f"{folder}/_blank")
            for file in empty_files:
                files.copy(
                    self.spark,
                    f"{folder}/_blank/{template}",
                    f"{folder}/file={file}/{template}",
                )
        moves = []
        for file in sorted([*written_files, *empty_files]):
            (part_file,) = files.listing(self.spark, f"{folder}/file={file}")
            moves.append(
                (
                    f"{staged_dir}/file={file}/{part_file}",
                    f"{name}/{file}.{file_format}",
                )
            )
        return moves

    def _finish_last_call(self) -> None:
        """Move committed files to their target paths. Older file groups go first so no row is ever duplicated."""
        commit = self._versions.last()
        if commit is None:
            if any(
                files.listing(self.spark, f"{self.path}/{name}")
                for name in self.outputs
            ):
                raise ValueError(
                    f"{self.path} holds exports that were written otherwise; use a new folder"
                )
        elif commit["layout"] != self._layout():
            raise ValueError(f"{self.path} holds other exports: {commit['layout']}")
        elif files.exists(self.spark, f"{self.path}/{commit['staging']}"):
            for source, target in commit["moves"]:
                if files.exists(self.spark, f"{self.path}/{source}"):
                    files.move(
                        self.spark, f"{self.path}/{source}", f"{self.path}/{target}"
                    )

    def _stored(self, names: Sequence[str]) -> DataFrame:
        return read_files(self.spark, self._schema, list(map(self._rows_file, names)))

    def _rows_file(self, name: str) -> str:
        return f"{self.path}/{_ROWS_DIR}/{name}.parquet"

    def _layout(self) -> str:
        return f"{', '.join(self.outputs)} as {self.file_format}"
