"""Deduplication and aggregation helpers.

These use aggregates rather than windows, so each task partially aggregates its rows before the shuffle and a skewed
key costs no more than any other. They also work on streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    isnull,
    lit,
    max_by,
    min_by,
    struct,
    when,
    xxhash64,
)

from vouchmark.operators.reshape import union_all


def dedupe_rows(df: DataFrame, order: str, count_as: str | None = None) -> DataFrame:
    """Deduplicate on all columns except ``order``, keeping the minimum ``order`` value."""
    dedupe_columns = [name for name in df.columns if name != order]
    count_exprs = [count("*").alias(count_as)] if count_as else []
    return df.groupBy(*dedupe_columns).agg(F.min(order).alias(order), *count_exprs)


def row_hash(columns: Sequence[str]) -> Column:
    """Return a 64-bit hash of the columns. ``xxhash64`` skips nulls, so null indicators are hashed as well."""
    return xxhash64(*columns, *map(isnull, columns))


def nulls_last_sort_key(column: str, *tiebreakers: str) -> Column:
    """Return a struct of the given columns that sorts by ``column`` with nulls last, then by the tiebreakers."""
    return struct(isnull(column).alias("missing"), column, *tiebreakers)


def last_present(value: Column, order: Column) -> Column:
    """Aggregate to the last non-null value in the given order."""
    return max_by(value, when(value.isNotNull(), order))


def first_present(value: Column, order: Column) -> Column:
    """Aggregate to the first non-null value in the given order."""
    return min_by(value, when(value.isNotNull(), order))


def any_true(flag: Column | str) -> Column:
    """Aggregate to whether any value is true. Gives false rather than null when there are no non-null values."""
    return coalesce(bool_or(flag), lit(False))


def find_shared_keys(df: DataFrame, key: str, value_column: str) -> DataFrame:
    """Return the keys with multiple distinct ``value_column`` values, avoiding a distinct count's extra shuffle."""
    value_hash = xxhash64(value_column)
    return (
        df.groupBy(key)
        .agg((F.min(value_hash) < F.max(value_hash)).alias("shared"))
        .where("shared")
        .select(key)
    )


def flag_key_membership(
    dfs_by_name: Mapping[str, DataFrame], keys: Sequence[str]
) -> DataFrame:
    """Return one row per key found in any input, with a boolean column per input indicating whether it has the key."""
    tagged_df = union_all(
        df.select(*keys, lit(name).alias("part")) for name, df in dfs_by_name.items()
    )
    return tagged_df.groupBy(*keys).agg(
        *(bool_or(col("part") == name).alias(name) for name in dfs_by_name)
    )


def last_non_null_per_key(
    df: DataFrame, key: str, order: Column, columns: Sequence[str]
) -> DataFrame:
    """Return the last non-null value of each column per non-null key. The values may come from different rows."""
    latest_values = [last_present(col(name), order).alias(name) for name in columns]
    return df.where(col(key).isNotNull()).groupBy(key).agg(*latest_values)
