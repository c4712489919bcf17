"""Valid reward totals per member and between clubs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    date_diff,
    expr,
    greatest,
    isnotnull,
    least,
    when,
)

from vouchmark.functions.numbers import total
from vouchmark.functions.text import normalize_club_name
from vouchmark.operators.ordered import count_before, add_running_measures, sum_before
from vouchmark.plans.audit.report import build_verdict_rows, aggregate_per_referral
from vouchmark.plans.audit.verdicts import IS_VALID_COLUMN
from vouchmark.sources.tables import Source, Tables


def membership_reward_ledger(spark: SparkSession, source: Source) -> DataFrame:
    """Build a ledger of valid reward days per member, with a running total and the resulting membership expiry.

    An expiry that would fall after the year 9999 is null.
    """
    rewarded_rows = build_verdict_rows(Tables(spark, source)).where("has_reward")
    rewards = aggregate_per_referral(
        rewarded_rows,
        "referrer_id",
        "referral_at",
        "num_reward_days",
        "membership_expired_date",
    )
    reward_days = col("num_reward_days")
    expiry = col("membership_expired_date").cast("date")
    entries = add_running_measures(
        rewards.where("valid"),
        ["referrer_id"],
        ["referral_at", "referral_id"],
        earlier_entries=count_before(),
        earlier_days=sum_before(reward_days),
    )
    running_days = col("earlier_days") + reward_days
    is_within_date_range = running_days <= date_diff(expr("DATE '9999-12-31'"), expiry)
    return entries.select(
        "referral_id",
        "referrer_id",
        (col("earlier_entries") + 1).alias("entry_no"),
        "referral_at",
        reward_days.alias("reward_days"),
        running_days.alias("running_days"),
        when(is_within_date_range, date_add(expiry, running_days.cast("int"))).alias(
            "extended_expiry"
        ),
    )


def cross_club_payments(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate paid referrals by home club and payment club, so reward days can be charged to the club that was paid."""
    flows = (
        build_verdict_rows(Tables(spark, source))
        .where(
            col("is_paid")
            & isnotnull("referrer_homeclub")
            & isnotnull("transaction_location")
        )
        .groupBy(
            normalize_club_name("referrer_homeclub").alias("from_club"),
            normalize_club_name("transaction_location").alias("to_club"),
        )
        .agg(
            count("*").alias("report_rows"),
            total("num_reward_days", col(IS_VALID_COLUMN)).alias("valid_reward_days"),
        )
    )
    days = col("valid_reward_days")
    club_pair_window = Window.partitionBy(
        least("from_club", "to_club"), greatest("from_club", "to_club")
    )
    reverse_days = when(col("from_club") == col("to_club"), days).otherwise(
        F.sum(days).over(club_pair_window) - days
    )
    return flows.withColumns(
        {
            "net_reward_days": days - reverse_days,
            "share": col("report_rows")
            / F.sum("report_rows").over(Window.partitionBy("from_club")),
        }
    )
