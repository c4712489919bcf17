"""Profiles of the raw source tables, before any cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, lit

from vouchmark.functions.numbers import is_true, total
from vouchmark.functions.times import (
    month_label,
    month_index,
    month_start,
    parse_timestamp,
)
from vouchmark.operators import profiling
from vouchmark.operators.reshape import union_all
from vouchmark.operators.sketches import find_heavy_hitters
from vouchmark.sources.schemas import SOURCE_TABLES
from vouchmark.sources.sinks import publish_csv
from vouchmark.sources.tables import Source, Tables
from vouchmark.workspace import resolve_output_folder

# Join and grouping keys that have shown heavy skew toward a single value.
MONITORED_KEYS = {
    "user_referrals": ("referrer_id", "referee_phone", "transaction_id"),
    "user_referral_logs": ("user_referral_id",),
    "user_logs": ("user_id",),
}


def column_profiles(spark: SparkSession, source: Source) -> DataFrame:
    """Return every source column's type, null count and exact distinct count, without writing any output."""
    return profiling.profile(_load_raw_tables(spark, source))


def table_profiles(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Profile every source column and publish one CSV per table in ``profiles/table_name=<table>``."""
    return publish_profiles(
        _load_raw_tables(spark, source), resolve_output_folder(spark, output_dir)
    )


def publish_profiles(tables: dict[str, DataFrame], folder: str) -> DataFrame:
    """Profile the given tables and write the results to ``<folder>/profiles``, partitioned by table name."""
    profiles = (
        profiling.profile(tables)
        .repartition("table_name")
        .sortWithinPartitions("table_name", "position")
    )
    return publish_csv(profiles, f"{folder}/profiles", partition_by=["table_name"])


def column_null_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count the nulls in every source column. Unlike a full profile, this does not shuffle the rows."""
    return profiling.count_nulls(_load_raw_tables(spark, source))


def column_distinct_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Return the exact count of distinct non-null values in every source column."""
    return column_profiles(spark, source).drop("null_count")


def approx_table_profiles(spark: SparkSession, source: Source) -> DataFrame:
    """Profile the source tables using sketches, for when exact distinct counts are too expensive."""
    return profiling.approximate_profile(_load_raw_tables(spark, source))


def column_top_values(spark: SparkSession, source: Source, limit: int = 5) -> DataFrame:
    """List each string column's most frequent values to expose placeholders, spelling variants and hot keys."""
    string_tables = {
        name: df.select(
            *(column for column, data_type in df.dtypes if data_type == "string")
        )
        for name, df in _load_raw_tables(spark, source).items()
    }
    return profiling.top_values(string_tables, limit)


def approx_heavy_keys(
    spark: SparkSession, source: Source, min_share: float = 0.005
) -> DataFrame:
    """Find heavy hitters using sketches, e.g. a promotion account, placeholder phone or referral stuck in retries."""
    tables = Tables(spark, source)
    return union_all(
        find_heavy_hitters(tables.raw(name).select(*keys), min_share).select(
            lit(name).alias("table_name"), "*"
        )
        for name, keys in MONITORED_KEYS.items()
    )


def monthly_profile_drift(
    spark: SparkSession, source: Source, jump_percent: int = 5
) -> DataFrame:
    """Profile referrals by UTC month and flag jumps in a column's null rate, which can indicate a broken export."""
    referrals = Tables(spark, source).raw("user_referrals").drop("row_no").distinct()
    profiled_columns = [
        name for name in referrals.columns if name not in ("referral_id", "referral_at")
    ]
    month = month_start(parse_timestamp(col("referral_at")))
    monthly_stats = (
        referrals.select(
            month.alias("month"),
            *(col(name).cast("string") for name in profiled_columns),
        )
        .where(isnotnull("month"))
        .unpivot("month", profiled_columns, "column_name", "value")
        .groupBy("month", "column_name", "value")
        .count()
        .groupBy("month", "column_name")
        .agg(
            F.sum("count").alias("row_count"),
            total("count", isnull("value")).alias("null_count"),
            count("value").alias("distinct_count"),
        )
    )
    prev_month_window = (
        Window.partitionBy("column_name")
        .orderBy(month_index("month"))
        .rangeBetween(-1, -1)
    )
    null_count = col("null_count")
    row_count = col("row_count")
    prev_null_count = F.max(null_count).over(prev_month_window)
    prev_row_count = F.max(row_count).over(prev_month_window)
    # Compare the null rates as cross-multiplied decimals, so a change exactly equal to the threshold is not flagged.
    decimal_type = "decimal(16,0)"
    scaled_change = F.abs(
        null_count.cast(decimal_type) * prev_row_count.cast(decimal_type)
        - prev_null_count.cast(decimal_type) * row_count.cast(decimal_type)
    )
    return monthly_stats.select(
        month_label(col("month")).alias("referral_month"),
        "column_name",
        "row_count",
        "null_count",
        "distinct_count",
        (null_count / row_count).alias("null_share"),
        (prev_null_count / prev_row_count).alias("previous_null_share"),
        is_true(
            scaled_change * 100
            > row_count.cast(decimal_type)
            * prev_row_count.cast(decimal_type)
            * jump_percent
        ).alias("jumped"),
    )


def _load_raw_tables(spark: SparkSession, source: Source) -> dict[str, DataFrame]:
    tables = Tables(spark, source)
    return {name: tables.raw(name) for name in SOURCE_TABLES}
