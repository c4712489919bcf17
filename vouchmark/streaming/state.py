"""Stateful streaming aggregations that reuse the batch transformations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull

from vouchmark.functions.times import floor_to_minutes
from vouchmark.plans.audit.snapshots import latest_members, aggregate_reward_log
from vouchmark.sources.tables import parse_rows, title_case_columns
from vouchmark.streaming.job import StreamJob


class RewardLogState(StreamJob):
    """Maintain the latest reward state for each referral from a stream of log entries."""

    inputs = ("user_referral_logs",)
    key = ("user_referral_id",)

    def transform(self, logs_df: DataFrame) -> DataFrame:
        return aggregate_reward_log(parse_rows(logs_df, "user_referral_logs")).drop(
            "latest_created_at", "log_rows"
        )


class MemberSnapshot(StreamJob):
    """Maintain the latest member snapshot from a stream of member rows, merging column by column.

    The state stores the sort key of each column's source row, so late-arriving rows do not overwrite newer values.
    """

    inputs = ("user_logs",)
    key = ("user_id",)

    def transform(self, logs_df: DataFrame) -> DataFrame:
        return latest_members(
            title_case_columns(parse_rows(logs_df, "user_logs"), "user_logs")
        )


class HourlyReferrals(StreamJob):
    """Count referrals per UTC hour and source for a live dashboard, deduplicating by referral ID."""

    inputs = ("user_referrals",)
    key = ("hour_start", "referral_source")

    def transform(self, referrals_df: DataFrame) -> DataFrame:
        return (
            parse_rows(referrals_df, "user_referrals")
            .where(isnotnull("referral_at"))
            .select(
                "referral_id",
                "referral_at",
                "referral_source",
                "referral_reward_id",
                "referrer_id",
            )
            .dropDuplicates(["referral_id"])
            .groupBy(
                floor_to_minutes(col("referral_at"), 60).alias("hour_start"),
                "referral_source",
            )
            .agg(
                count("*").alias("referrals"),
                count("referral_reward_id").alias("with_reward_id"),
                count_if(isnull("referrer_id")).alias("without_referrer"),
            )
        )
