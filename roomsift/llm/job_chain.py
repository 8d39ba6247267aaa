"""Run large jobs sequentially, cleaning up intermediate files to limit disk usage."""

from collections.abc import Callable
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from roomsift.session import changed_settings
from roomsift.sources.files import make_new_folder
from roomsift.sources.scratch import create_scratch_folder

# A single row can be several megabytes. Small row groups keep scan batches small too.
_PARQUET_OPTIONS = {
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
}


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager in which Spark deletes each query's shuffle files as soon as it finishes."""
    return changed_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


class JobChain:
    """A sequence of jobs, each reading only the materialized output of the previous job."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._remove_last: Callable[[], None] = lambda: None

    def store(self, *dfs: DataFrame) -> DataFrame:
        """Materialize the next job in the shared scratch folder and delete the previous job's output.

        The DataFrames are written sequentially, so only one has shuffle files on disk at a time.
        """
        path = f"{create_scratch_folder(self._spark)}/rows"
        cleanup = make_new_folder(self._spark, path)
        with eager_shuffle_cleanup(self._spark):
            for df in dfs:
                df.write.options(**_PARQUET_OPTIONS).parquet(path, mode="append")
        self._remove_last()
        self._remove_last = cleanup
        return self._spark.read.schema(dfs[0].schema).parquet(path)
