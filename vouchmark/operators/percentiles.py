"""Exact percentiles for groups too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, when

from vouchmark.operators.ordered import add_running_measures, sum_after, sum_before


def compute_distribution(
    df: DataFrame, keys: Sequence[str], value_column: str
) -> DataFrame:
    """Return the ``count`` of each non-null value per group, and the group's row counts ``below`` and ``above`` it."""
    counts_df = df.where(isnotnull(value_column)).groupBy(*keys, value_column).count()
    return add_running_measures(
        counts_df,
        keys,
        [value_column],
        below=sum_before(col("count")),
        above=sum_after(col("count")),
    )


def percentile(value: Column, percent: int) -> Column:
    """Aggregate ``compute_distribution`` output to the lowest value with at least ``percent``% of rows at or below it."""
    cumulative_count = col("below") + col("count")
    return F.min(
        when(
            cumulative_count * 100 >= (cumulative_count + col("above")) * percent, value
        )
    )
