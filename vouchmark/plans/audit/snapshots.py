"""Snapshots that reduce each history log to one row per key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, when

from vouchmark.operators.reduce import (
    any_true,
    last_present,
    last_non_null_per_key,
    nulls_last_sort_key,
)
from vouchmark.sources.schemas import SOURCE_TABLES
from vouchmark.sources.tables import FILE_ORDER, Source, Tables, localize_timestamps


def latest_members(member_log: DataFrame) -> DataFrame:
    """Return each member's record as of their latest local expiry date, from a batch or stream of normalized rows."""
    return _build_snapshot(member_log, "user_logs")


def get_latest_leads(lead_log: DataFrame) -> DataFrame:
    """Return each lead's record as of their latest local timestamp, from a batch or stream of normalized rows."""
    return _build_snapshot(lead_log, "lead_log")


def aggregate_reward_log(reward_log: DataFrame) -> DataFrame:
    """Aggregate the reward log to one row per referral. Only ``log_rows`` is affected by duplicate rows."""
    created_at = col("created_at")
    is_granted = col("is_reward_granted")
    return (
        reward_log.where(isnotnull("user_referral_id"))
        .groupBy("user_referral_id")
        .agg(
            F.max("id").alias("last_id"),
            last_present(created_at, col(FILE_ORDER)).alias("created_at"),
            F.max(created_at).alias("latest_created_at"),
            any_true(is_granted).alias("is_reward_granted"),
            F.min(when(is_granted, created_at)).alias("first_granted_at"),
            count("*").alias("log_rows"),
        )
    )


def get_referrer_clubs(tables: Tables) -> DataFrame:
    """Return each member's current ``homeclub``, keyed by ``referrer_id``."""
    return latest_members(tables.parsed("user_logs")).select(
        col("user_id").alias("referrer_id"), "homeclub"
    )


def get_review_labels(tables: Tables) -> DataFrame:
    """Return each reviewed referral's ``label``: the last non-null ``is_fraud`` value from the staff reviews."""
    latest_reviews_df = last_non_null_per_key(
        tables.raw("referral_reviews"), "referral_id", col("id"), ["is_fraud"]
    )
    return latest_reviews_df.withColumnRenamed("is_fraud", "label")


def member_snapshot(spark: SparkSession, source: Source) -> DataFrame:
    """Reduce the member history to one current record per member, as used by the audit."""
    return latest_members(Tables(spark, source).normalized("user_logs"))


def lead_snapshot(spark: SparkSession, source: Source) -> DataFrame:
    """Reduce the sales-lead history to one current record per lead."""
    return get_latest_leads(Tables(spark, source).normalized("lead_log"))


def reward_log_state(spark: SparkSession, source: Source) -> DataFrame:
    """Return each referral's last reward-log timestamp in file order, its latest timestamp and its granted flag."""
    reward_log = Tables(spark, source).distinct(
        "user_referral_logs",
        FILE_ORDER,
        "user_referral_id",
        "created_at",
        "is_reward_granted",
    )
    return aggregate_reward_log(reward_log).drop("last_id", "first_granted_at")


def _build_snapshot(log_df: DataFrame, table_name: str) -> DataFrame:
    """Return each column's last non-null value per key, by local time and then file order. Null times sort last."""
    spec = SOURCE_TABLES[table_name]
    value_columns = [
        column for column in spec.columns if column not in (spec.order, spec.join_key)
    ]
    return last_non_null_per_key(
        localize_timestamps(log_df, table_name),
        spec.join_key,
        nulls_last_sort_key(spec.main_time, FILE_ORDER),
        value_columns,
    )
