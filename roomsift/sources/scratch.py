"""Intermediate tables stored in the cluster's shared folder so that they survive executor loss."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from roomsift.sources.files import make_new_folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[ExitStack | None] = ContextVar("scratch scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. If none is set, create a temporary one in local mode only."""
    configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
    if configured_dir:
        return configured_dir
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="roomsift-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty subfolder of the shared folder. It is removed when the application ends."""
    path = f"{get_shared_folder(spark)}/roomsift-{uuid.uuid4().hex}"
    cleanup = make_new_folder(spark, path, temporary=True)
    if (scope := _scope.get()) is not None:
        scope.callback(cleanup)
    return path


@contextmanager
def short_lived_scratch() -> Iterator[None]:
    """Remove scratch folders created inside the ``with`` block on exit. Intended for long-running jobs."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def store(df: DataFrame, output_dir: str | None, name: str) -> DataFrame:
    """Overwrite the table ``name`` in ``output_dir``, or in a scratch folder, and read it back."""
    spark = df.sparkSession
    path = f"{output_dir or create_scratch_folder(spark)}/{name}"
    df.write.parquet(path, mode="overwrite")
    return spark.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, to reuse a result or truncate a long lineage."""
    return store(df, None, "rows")
