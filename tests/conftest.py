"""Shared Spark session and data directory fixtures."""

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from roomsift.functions.rules import Rules
from roomsift.operators.groups import SPLIT_SETTING
from roomsift.session import build_session
from tests.odd_rows import EDGE_CASE_RULES, generate_edge_case_tables
from tests.support import create_session_with_options, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a local session in a time zone with daylight saving time, which must not affect results."""
    session = build_session(
        "roomsift tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.log.level": "ERROR",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def crowded_spark(spark: SparkSession) -> SparkSession:
    """Return a session that forces the query plans used for large, skewed data."""
    return create_session_with_options(
        spark,
        {
            SPLIT_SETTING: "always",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "4",
        },
    )


@pytest.fixture(scope="session")
def odd_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a data directory of small tables with nulls, ties, duplicates and orphaned references."""
    return write_tables(
        tmp_path_factory.mktemp("odd"),
        EDGE_CASE_RULES,
        **generate_edge_case_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a data directory of empty tables."""
    return write_tables(tmp_path_factory.mktemp("empty"), Rules())
