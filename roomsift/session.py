"""Spark session setup and tuning. Job results do not depend on this configuration."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager, suppress

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

SESSION_OPTIONS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A single job generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every column expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    name: str = "roomsift", options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and partition counts come from the cluster config."""
    settings = {**SESSION_OPTIONS, **(options or {})}
    return SparkSession.builder.appName(name).config(map=settings).getOrCreate()


def create_session_with_split_size(
    spark: SparkSession, split_bytes: int
) -> SparkSession:
    """Create a session with ``spark``'s config that scans ``split_bytes`` per task, regardless of cluster size."""
    session = spark.newSession()
    for name, value in spark.conf.getAll.items() - session.conf.getAll.items():
        # Static configs cannot be changed at runtime.
        with suppress(AnalysisException):
            session.conf.set(name, value)
    # The per-file open cost limits each task to about a thousand files.
    split_settings = {
        "maxPartitionBytes": split_bytes,
        "openCostInBytes": split_bytes // 1000,
        "minPartitionNum": 1,
    }
    for name, value in split_settings.items():
        session.conf.set(f"spark.sql.files.{name}", value)
    return session


@contextmanager
def changed_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings for queries started inside the ``with`` block."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)
