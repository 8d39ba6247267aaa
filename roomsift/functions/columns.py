"""Helpers for aliasing and adding columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def alias_columns(**columns: Column | str) -> list[Column]:
    """Alias each column to its keyword name. Strings are parsed as SQL expressions."""
    return [
        (
            F.expr(f"{column} AS `{name}`")
            if isinstance(column, str)
            else column.alias(name)
        )
        for name, column in columns.items()
    ]


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    Catalyst's predicate pushdown inlines a column's expression at every reference in a filter.
    Wrapping the columns in a single-row generator prevents this.
    """
    return rows.select("*", F.inline(F.array(F.struct(*alias_columns(**columns)))))


def append_null_row(rows: DataFrame) -> DataFrame:
    """Append an all-null row so that reports with a fixed set of rows still emit them on empty input."""
    return rows.unionByName(
        rows.sparkSession.range(1, numPartitions=1).select(), allowMissingColumns=True
    )
