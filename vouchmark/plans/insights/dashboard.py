"""Dashboard aggregates of the audit report: totals, drill-downs and trends."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_from_unix_date,
    date_sub,
    explode,
    grouping_id,
    isnotnull,
    lead,
    lit,
    sequence,
    try_divide,
    unix_date,
    when,
)

from vouchmark.functions.numbers import total
from vouchmark.functions.times import month_label
from vouchmark.operators.reshape import explode_records, create_literal_df
from vouchmark.plans.audit.report import build_verdict_rows
from vouchmark.plans.audit.verdicts import IS_VALID_COLUMN
from vouchmark.sources.sinks import publish_csv
from vouchmark.sources.tables import Source, Tables
from vouchmark.workspace import resolve_output_folder

DIMENSIONS = (
    "referral_status",
    "referral_source",
    "referral_source_category",
    "referrer_homeclub",
    "transaction_location",
    "transaction_type",
    "referral_month",
)


def summarize_report(
    report: DataFrame, dimensions: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """Aggregate a report's row counts and reward days, overall and by each dimension, in a single pass."""
    overall = {"dimension": "all", "dimension_value": lit(None).cast("string")}
    groups = [
        overall,
        *({"dimension": name, "dimension_value": col(name)} for name in dimensions),
    ]
    exploded = _add_referral_month(report).select(
        explode_records(groups), IS_VALID_COLUMN, "num_reward_days"
    )
    # A placeholder row with a null verdict affects no metric, but ensures an empty report still has an "all" row.
    placeholder = create_literal_df(
        report.sparkSession, [{"dimension": "all"}], "dimension string"
    )
    return (
        exploded.unionByName(placeholder, allowMissingColumns=True)
        .groupBy("dimension", "dimension_value")
        .agg(
            count(IS_VALID_COLUMN).alias("report_rows"),
            count_if(IS_VALID_COLUMN).alias("valid_rows"),
            _count_invalid_rows(),
            total("num_reward_days").alias("reward_days"),
            total("num_reward_days", ~col(IS_VALID_COLUMN)).alias(
                "invalid_reward_days"
            ),
        )
    )


def report_summary(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Write the dashboard's valid and invalid row counts and reward days as CSV to ``report_summary``."""
    return publish_summary(
        build_verdict_rows(Tables(spark, source), with_channel=True),
        resolve_output_folder(spark, output_dir),
    )


def publish_summary(report: DataFrame, folder: str) -> DataFrame:
    """Summarize a report and write the result as CSV to ``report_summary`` under ``folder``."""
    return publish_csv(summarize_report(report), f"{folder}/report_summary")


def report_cube(spark: SparkSession, source: Source) -> DataFrame:
    """Build a cube over club, source category and month, with exact distinct referrer counts.

    ``rolled_up`` is the grouping ID, which distinguishes subtotals from null dimension values. It is a bitmask
    of the rolled-up dimensions: 4 for club, 2 for category and 1 for month.
    """
    dimensions = ["referrer_homeclub", "referral_source_category", "referral_month"]
    return (
        _add_referral_month(
            build_verdict_rows(Tables(spark, source), with_channel=True)
        )
        .cube(*dimensions)
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            count("*").alias("report_rows"),
            _count_invalid_rows(),
            count_distinct("referrer_id").alias("referrers"),
            total("num_reward_days").alias("reward_days"),
        )
        .select(
            "rolled_up",
            *dimensions,
            "report_rows",
            "invalid_rows",
            "referrers",
            "reward_days",
        )
    )


def daily_referral_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each club's daily referral counts and rolling 7-day invalid rate, zero-filling missing dates."""
    club_col = "referrer_homeclub"
    day_col = "referral_day"
    daily_counts = (
        build_verdict_rows(Tables(spark, source))
        .dropna(subset=[club_col, "referral_at"])
        .groupBy(club_col, col("referral_at").cast("date").alias("busy_day"))
        .agg(count("*").alias("report_rows"), _count_invalid_rows())
    )
    # Each club now has at most one row per day, so window partition size is bounded by the date range.
    next_active_day = lead("busy_day").over(
        Window.partitionBy(club_col).orderBy("busy_day")
    )
    is_active_day = col(day_col) == col("busy_day")
    counts = [
        when(is_active_day, col(name)).otherwise(0).alias(name)
        for name in ("report_rows", "invalid_rows")
    ]
    gap_filled = (
        daily_counts.withColumn(
            "quiet_until", coalesce(date_sub(next_active_day, 1), "busy_day")
        )
        .withColumn(
            day_col, explode(sequence(unix_date("busy_day"), unix_date("quiet_until")))
        )
        .withColumn(day_col, date_from_unix_date(day_col))
        .select(club_col, day_col, *counts)
    )
    window_7d = Window.partitionBy(club_col).orderBy(day_col).rowsBetween(-6, 0)
    rows_7d = F.sum("report_rows").over(window_7d)
    return gap_filled.withColumns(
        {
            "rows_7d": rows_7d,
            "invalid_rate_7d": try_divide(
                F.sum("invalid_rows").over(window_7d), rows_7d
            ),
        }
    )


def referral_funnel(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the conversion funnel per channel, from referral creation to reward grant."""
    stages = {
        "with_transaction": col("has_transaction"),
        "payment_found": isnotnull("payment_order"),
        "paid_new": col("is_paid") & col("is_new"),
        "successful": col("is_successful"),
        "rewarded": col("has_reward"),
        "granted": col("is_reward_granted"),
    }
    stages_passed = coalesce(
        *(when(~condition, i) for i, condition in enumerate(stages.values())),
        lit(len(stages)),
    )
    channel_cols = ["referral_source", "referral_source_category"]
    return (
        build_verdict_rows(
            Tables(spark, source), with_reward_log=True, with_channel=True
        )
        .groupBy(*channel_cols, "referral_id")
        .agg(F.max(stages_passed).alias("passed"))
        .groupBy(*channel_cols)
        .agg(
            count("*").alias("referred"),
            *(count_if(col("passed") > i).alias(name) for i, name in enumerate(stages)),
        )
        .withColumn("conversion", col("granted") / col("referred"))
    )


def _add_referral_month(report: DataFrame) -> DataFrame:
    return report.withColumn("referral_month", month_label(col("referral_at")))


def _count_invalid_rows() -> Column:
    return count_if(~col(IS_VALID_COLUMN)).alias("invalid_rows")
