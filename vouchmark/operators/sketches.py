"""Mergeable sketches for approximate aggregation without shuffling every value."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    floor,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    spark_partition_id,
)

from vouchmark.operators.reshape import union_all

# 2**14 registers give a standard error of 0.8 percent in at most 16 KiB.
_REGISTER_BITS = 14
_MERGE_FAN_IN = 500


def group_by_partition_range(df: DataFrame) -> GroupedData:
    """Group by ranges of partition IDs, so that sketches are merged in two levels rather than by a single task."""
    return df.groupBy(floor(spark_partition_id() / _MERGE_FAN_IN).alias("_task_group"))


def distinct_sketch(column: str) -> Column:
    """Aggregate the non-null values into a HyperLogLog sketch.

    The values are hashed first, because the sketch supports few types and would skip empty strings.
    """
    return expr(
        f"hll_sketch_agg(nvl2(`{column}`, xxhash64(`{column}`), NULL), {_REGISTER_BITS})"
    )


def estimate_distinct_count(sketch_column: str) -> Column:
    """Aggregate ``distinct_sketch`` results into the estimated distinct count of their union."""
    return hll_sketch_estimate(hll_union_agg(sketch_column))


def find_heavy_hitters(df: DataFrame, min_share: float) -> DataFrame:
    """Return the values that account for at least ``min_share`` of their column's non-null rows.

    Values below half that share are never reported, and those in between may be. A frequent-items sketch
    that tracks k values has an error of at most 3.5/k of the rows, so k is sized for a quarter of ``min_share``.
    """
    top_k = math.ceil(2 / min_share)
    max_items_tracked = math.ceil(3.5 * 4 / min_share)

    def build_column_sketches(name: str) -> DataFrame:
        return group_by_partition_range(df.select(name).dropna()).agg(
            lit(name).alias("column_name"),
            count("*").alias("filled_rows"),
            expr(f"approx_top_k_accumulate(`{name}`, {max_items_tracked})").alias(
                "sketch"
            ),
        )

    frequent_items = expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {top_k})"
    )
    return (
        union_all(map(build_column_sketches, df.columns))
        .groupBy("column_name")
        .agg(
            F.sum("filled_rows").alias("filled_rows"), frequent_items.alias("frequent")
        )
        .select(
            "column_name",
            "filled_rows",
            inline("frequent").alias("value", "approx_rows"),
        )
        .where(col("approx_rows") >= 0.75 * min_share * col("filled_rows"))
        .select("column_name", "value", "filled_rows", "approx_rows")
    )
