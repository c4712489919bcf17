"""Audit results aggregated per referrer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, count_if, desc, isnotnull

from vouchmark.functions.numbers import total
from vouchmark.functions.times import month_label, month_index, month_start
from vouchmark.operators.ordered import top_n_per_group
from vouchmark.plans.audit.report import build_verdict_rows, aggregate_per_referral
from vouchmark.sources.tables import Source, Tables
from vouchmark.workspace import materialize


def build_scorecards(tables: Tables) -> DataFrame:
    """Build one scorecard row per referrer, including those with no member record.

    Each referral is counted once, and is invalid if any of its rows is invalid.
    """
    referrer_cols = ["referrer_id", "referrer_name", "referrer_homeclub"]
    verdict_rows = build_verdict_rows(tables).where(isnotnull("referrer_id"))
    is_invalid = ~col("valid")
    return (
        aggregate_per_referral(
            verdict_rows,
            *referrer_cols,
            "is_successful",
            "num_reward_days",
            "referral_at",
        )
        .groupBy(*referrer_cols)
        .agg(
            count("*").alias("referrals"),
            count_if("is_successful").alias("successful"),
            count_if(is_invalid).alias("invalid"),
            (count_if(is_invalid) / count("*")).alias("invalid_rate"),
            total("num_reward_days").alias("reward_days"),
            total("num_reward_days", is_invalid).alias("invalid_reward_days"),
            F.min("referral_at").alias("first_referral_at"),
            F.max("referral_at").alias("last_referral_at"),
        )
    )


def referrer_scorecard(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize the audit per referrer: volume, successes, invalid referrals and reward days at risk."""
    return build_scorecards(Tables(spark, source)).drop("referrer_name")


def top_suspects_per_club(
    spark: SparkSession, source: Source, limit: int = 10
) -> DataFrame:
    """Return each club's top referrers by reward days on invalid referrals, with their share of the club total."""
    club_col = "referrer_homeclub"
    invalid_days = col("invalid_reward_days")
    output_cols = ["referrer_id", "referrer_name", "invalid", "invalid_reward_days"]
    scorecards = build_scorecards(Tables(spark, source))
    suspects = materialize(
        scorecards.where(isnotnull(club_col) & (invalid_days > 0)).select(
            club_col, *output_cols
        )
    )
    top_suspects = top_n_per_group(
        suspects,
        [club_col],
        [invalid_days.desc(), desc("invalid"), asc("referrer_id")],
        limit,
        "place",
    )
    club_totals = suspects.groupBy(club_col).agg(F.sum(invalid_days).alias("club_days"))
    share = invalid_days / col("club_days")
    return top_suspects.join(club_totals, club_col).select(
        club_col, "place", *output_cols, share.alias("club_share")
    )


def referrer_cohorts(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly referrer retention, with cohorts defined by the UTC month of the first referral."""
    referrals = (
        Tables(spark, source)
        .distinct("user_referrals", "referrer_id", "referral_at")
        .dropna()
    )
    # Pre-aggregate by month to keep window partitions small, even for the highest-volume referrer.
    monthly_counts = referrals.groupBy(
        "referrer_id", month_start(col("referral_at")).alias("month")
    ).count()
    cohort_activity = (
        monthly_counts.withColumn(
            "cohort", F.min("month").over(Window.partitionBy("referrer_id"))
        )
        .groupBy("cohort", "month")
        .agg(count("*").alias("active_referrers"), F.sum("count").alias("referrals"))
    )
    cohort_size = F.max("active_referrers").over(Window.partitionBy("cohort"))
    return cohort_activity.select(
        month_label(col("cohort")).alias("cohort_month"),
        (month_index("month") - month_index("cohort")).alias("months_since"),
        cohort_size.alias("cohort_size"),
        "active_referrers",
        "referrals",
        (col("active_referrers") / cohort_size).alias("retention"),
    )
