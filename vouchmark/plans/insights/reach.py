"""Referral program reach, estimated from mergeable daily distinct-count sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    date_add,
    explode,
    isnotnull,
    lit,
    sequence,
)

from vouchmark.operators.sketches import estimate_distinct_count, distinct_sketch
from vouchmark.sources.sinks import publish_parquet
from vouchmark.sources.tables import Source, Tables
from vouchmark.workspace import resolve_output_folder


def build_daily_summaries(referrals: DataFrame) -> DataFrame:
    """Aggregate parsed referrals per UTC day into a count and sketches of referrers and referee phones.

    Duplicates don't affect a sketch, so the sketches are built during the scan, where a task sees only a few days.
    """
    by_day = referrals.where(isnotnull("referral_at")).groupBy(
        col("referral_at").cast("date").alias("day")
    )
    sketches = by_day.agg(
        distinct_sketch("referrer_id").alias("referrers"),
        distinct_sketch("referee_phone").alias("phones"),
    )
    return by_day.agg(count_distinct("referral_id").alias("referrals")).join(
        sketches, "day"
    )


def compute_trailing_reach(summaries: DataFrame, span_days: int) -> DataFrame:
    """Merge daily summaries over a trailing window of ``span_days``, for each day that has a summary."""
    return (
        summaries.withColumn(
            "days_later", explode(sequence(lit(0), lit(span_days - 1)))
        )
        .groupBy(date_add("day", "days_later").alias("referral_day"))
        .agg(
            F.min("days_later").alias("quiet_days"),
            F.sum("referrals").alias("referrals"),
            estimate_distinct_count("referrers").alias("approx_referrers"),
            estimate_distinct_count("phones").alias("approx_phones"),
        )
        .where(col("quiet_days") == 0)
        .drop("quiet_days")
    )


def approx_referee_reach(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    span_days: int = 28,
) -> DataFrame:
    """Estimate distinct referrers and referee phones over a trailing window ending on each day with referrals.

    The daily summaries are written to ``daily_reach``, and a window of any length can be computed from them alone.
    """
    referrals = Tables(spark, source).parsed("user_referrals")
    summaries = publish_parquet(
        build_daily_summaries(referrals),
        f"{resolve_output_folder(spark, output_dir)}/daily_reach",
    )
    return compute_trailing_reach(summaries, span_days)
