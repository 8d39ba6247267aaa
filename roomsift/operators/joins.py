"""Skew-tolerant joins."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomsift.functions.text import to_sql_literal

# Maximum number of keys in an IN list. Larger key sets fall back to a range predicate.
MAX_IN_LIST_KEYS = 2_000


def lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup table with few rows per key.

    Spark broadcasts the lookup table if it is small enough. Otherwise, AQE splits the skewed
    partition, but only when both sides come directly from the join's own shuffle and no downstream
    operator relies on its partitioning. A table just grouped by the same keys violates the first
    condition. Adding a hash to the join keys satisfies both, and lets the sort compare eight bytes
    instead of URLs with a long common prefix.
    """
    key_hash = F.xxhash64(*keys)
    left = df.withColumn("_key_hash", key_hash)
    right = lookup_df.withColumn("_key_hash", key_hash)
    return left.join(right, ["_key_hash", *keys], how).drop("_key_hash")


def semi_join(df: DataFrame, other_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` whose key exists in ``other_df``."""
    return lookup(df, other_df.select(*keys).distinct(), keys, "left_semi")


def build_pushdown_predicate(
    df: DataFrame, key: str, max_in_list_keys: int = MAX_IN_LIST_KEYS
) -> Column:
    """Build an IN predicate from an integer or string column's values, or a range if there are too many.

    The predicate is pushed down to the Parquet reader, which skips non-matching row groups and pages.
    """
    key_values = [
        value
        for (value,) in df.select(key).dropna().distinct().take(max_in_list_keys + 1)
    ]
    if not key_values:
        return F.lit(False)
    if len(key_values) > max_in_list_keys:
        return F.col(key).between(*df.agg(F.min(key), F.max(key)).first())
    literals = (
        to_sql_literal(value) if isinstance(value, str) else f"{value}L"
        for value in key_values
    )
    return F.expr(f"{key} IN ({', '.join(literals)})")


def build_key_filter(
    df: DataFrame, keys: Sequence[str], max_in_list_keys: int = MAX_IN_LIST_KEYS
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that filters a large history table to the keys in ``df``.

    If the table is stored sorted by the first key, predicate pushdown skips most of the other data.
    """
    predicate = build_pushdown_predicate(df, keys[0], max_in_list_keys)
    return lambda history: semi_join(history.filter(predicate), df, keys)
