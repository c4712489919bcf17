"""Mergeable quantile sketches as DataFrames (DDSketch: Masson, Rim and Lee, 2019).

A sketch is a histogram of non-negative values with geometrically growing bucket bounds. It has a few hundred rows
regardless of input size, is merged by summing counts, and does not depend on row order or partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, isnotnull, lit, log, struct, when

from vouchmark.llm.corpus import join_lookup

RELATIVE_ERROR = 0.01

_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def sketch(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Build one sketch per key as ``bucket, count`` rows. Zeros go in the null bucket, and null values are ignored."""
    bucket = when(col(value_col) > 0, ceil(log(_BUCKET_GROWTH_FACTOR, value_col)))
    return df.where(isnotnull(value_col)).groupBy(*keys, bucket.alias("bucket")).count()


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches that have the same values for ``keys``."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("count").alias("count"))


def merge_with_parent(
    sketches: DataFrame, keys: Sequence[str], parents: DataFrame, weight: int
) -> DataFrame:
    """Merge each sketch with its parent, matched on ``keys[:-1]`` and scaled to a total count of ``weight``."""
    parent_window = Window.partitionBy(*keys[:-1])
    cumulative_count = F.sum("count").over(parent_window.orderBy("bucket"))
    total = F.sum("count").over(parent_window)
    scaled_count = F.round(cumulative_count * weight / total) - F.round(
        (cumulative_count - col("count")) * weight / total
    )
    parent_key = struct(*keys[:-1]).alias("parent")
    priors = parents.select(
        parent_key, "bucket", scaled_count.cast("long").alias("count")
    ).where(col("count") > 0)
    child_priors = join_lookup(
        sketches.select(*keys, parent_key).distinct(),
        priors,
        "parent",
        "inner",
        keys[-1],
    )
    return merge(sketches.unionByName(child_priors.drop("parent")), keys)


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], **probabilities: float
) -> DataFrame:
    """Return each key's value ``count`` and one column per named quantile, accurate to within ``RELATIVE_ERROR``."""
    key_window = Window.partitionBy(*keys)
    cdf = F.sum("count").over(key_window.orderBy("bucket")) / F.sum("count").over(
        key_window
    )
    bucket_value = coalesce(
        2 * F.pow(lit(_BUCKET_GROWTH_FACTOR), "bucket") / (_BUCKET_GROWTH_FACTOR + 1),
        lit(0.0),
    )
    quantile_cols = [
        F.min(when(col("reached") >= p, bucket_value)).alias(name)
        for name, p in probabilities.items()
    ]
    return (
        sketches.withColumn("reached", cdf)
        .groupBy(*keys)
        .agg(F.sum("count").alias("count"), *quantile_cols)
    )
