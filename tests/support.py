"""Test helpers for building small input tables and comparing results."""

import csv
import os
from collections import Counter
from collections.abc import Iterable, Mapping
from contextlib import redirect_stdout
from datetime import datetime
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roomsift.functions.rules import RULE_KINDS, Rules
from roomsift.sources.tables import SCHEMAS

NOON = datetime(2025, 3, 10, 12)

# All names, phrases and contacts in the tests are synthetic.
RULES = Rules(
    agent_name=("acme homes",),
    name_fragment=("real ty",),
    owner_phrase=("no agent", "owner post", "เจ้าของ"),
    agent_phrase=("agent", "co-broke"),
    profile_phrase=("brokerage",),
)

# Defaults for non-nullable columns that a test leaves unspecified.
COLUMN_DEFAULTS = {
    "run_id": 1,
    "campaign_id": 1,
    "group_id": "g",
    "job": "portal",
    "stored_as": "fields",
    "url": "u",
    "group_url": "https://social.example/groups/g",
    "page_seq": 1,
    "has_detail": True,
    "is_dir": False,
    **dict.fromkeys(
        ("started_at", "fetched_at", "received_at", "saved_at", "exported_at"), NOON
    ),
    **dict.fromkeys(("created_at", "modified_at", "attempted_at"), NOON),
}
AUTO_INCREMENT_COLUMNS = ("sheet_row", "row_id", "fetch_id", "file_id", "seq")

DUCKDB_TYPES = {
    "string": "VARCHAR",
    "array<string>": "VARCHAR[]",
    "timestamp_ntz": "TIMESTAMP",
}


def get_test_data_dir(scale_factor: str) -> str:
    """Return the directory of the shared test tables for the given scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def create_session_with_options(
    spark: SparkSession, options: Mapping[str, str]
) -> SparkSession:
    """Create a new session on the same SparkContext with the given config overrides."""
    session = spark.newSession()
    for key, value in options.items():
        session.conf.set(key, value)
    return session


def evaluate(
    spark: SparkSession, expression: Column, texts: Iterable[str | None]
) -> dict:
    """Evaluate an expression over the ``text`` column and return the results keyed by input text."""
    df = spark.createDataFrame(pa.table({"text": pa.array(list(texts), pa.string())}))
    return dict(df.select("text", expression).collect())


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan, which is the final adaptive plan if ``df`` has been collected."""
    with redirect_stdout(StringIO()) as stdout:
        df.explain()
    return stdout.getvalue().split("== Initial Plan ==")[0]


def offer(text: str) -> str:
    """Pad the text so that it is long enough to be classified as an offer."""
    return text.ljust(151, ".")


def make_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an input table from partial rows. Ids auto-increment from 1; other nullable columns default to null."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    complete_rows = [
        {**COLUMN_DEFAULTS, **dict.fromkeys(AUTO_INCREMENT_COLUMNS, i), **row}
        for i, row in enumerate(rows, 1)
    ]
    return pa.Table.from_pylist(complete_rows, schema)


def make_dataframe(
    spark: SparkSession, table_name: str, rows: Iterable[Mapping]
) -> DataFrame:
    """Build an input DataFrame from partial rows, with the same defaults as ``make_arrow_table``."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), StructType.fromDDL(SCHEMAS[table_name])
    )


def write_tables(
    folder: Path, rules: Rules = RULES, **tables: Iterable[Mapping]
) -> str:
    """Write the input tables to ``folder`` as Parquet and return its path. Omitted tables are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    tables["rule_sheet"] = [
        {kind: term} for kind in RULE_KINDS for term in getattr(rules, kind)
    ]
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def connect_duckdb(data_dir: str, **overrides: pa.Table) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table, read from ``data_dir`` unless overridden."""
    connection = duckdb.connect()
    for name in set(SCHEMAS) - set(overrides):
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    for name, table in overrides.items():
        connection.register(name, table)
    return connection


def records(data_dir: str, table_name: str) -> list[dict]:
    """Read an input table as a list of dicts."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def read_csv_rows(folder: Path) -> list[dict]:
    """Read the rows of all CSV part files in file order, using the Excel dialect."""
    rows = []
    for part_file in sorted(folder.glob("part-*.csv")):
        with part_file.open(newline="", encoding="utf-8") as file:
            rows.extend(csv.DictReader(file))
    return rows


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns in sorted order, as tuples or, for a single column, as scalars."""
    rows = df.select(*columns).orderBy(*columns).collect()
    return [tuple(row) if len(columns) > 1 else row[0] for row in rows]


def assert_same_rows(actual: Iterable, expected: Iterable) -> None:
    """Assert that two collections have the same rows and duplicate counts, ignoring order."""
    actual_counts = Counter(map(_normalize_value, actual))
    expected_counts = Counter(map(_normalize_value, expected))
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not extra and not missing
    ), f"{len(extra)} unexpected, such as {extra[:3]}; {len(missing)} missing, such as {missing[:3]}"


def assert_matches_sql(
    df: DataFrame, sql: str, data_dir: str, **overrides: pa.Table
) -> None:
    """Assert that a DataFrame's column names, types and rows match those of a DuckDB query."""
    with connect_duckdb(data_dir, **overrides) as connection:
        expected = connection.sql(sql)
        actual_schema = [
            (name, DUCKDB_TYPES.get(dtype, dtype.upper())) for name, dtype in df.dtypes
        ]
        assert actual_schema == list(zip(expected.columns, map(str, expected.types)))
        assert_same_rows(df.collect(), expected.fetchall())


def _normalize_value(value):
    if isinstance(value, float):
        return f"{value:.9g}"
    if isinstance(value, (list, tuple)):
        return tuple(map(_normalize_value, value))
    return value
