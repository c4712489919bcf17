"""Velocity check that detects bursts of referrals from a single referrer."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from vouchmark.operators.joins import (
    find_skewed_keys,
    materialize_skewed_keys,
    lookup_join,
)
from vouchmark.operators.timeline import count_trailing_events
from vouchmark.sources.tables import Source, Tables


def referral_bursts(
    spark: SparkSession, source: Source, min_referrals: int = 5
) -> DataFrame:
    """Flag each referral whose referrer made at least ``min_referrals`` referrals in the hour up to and including it."""
    tables = Tables(spark, source)
    join_keys = ["referrer_id", "referral_at"]
    referrals_df = tables.distinct("user_referrals", *join_keys).dropna()
    bursts_df = (
        count_trailing_events(
            referrals_df, "referrer_id", "referral_at", timedelta(hours=1)
        )
        .where(col("events") >= min_referrals)
        .withColumnsRenamed({"events": "referrals_in_hour", "first": "hour_first_at"})
    )
    skewed_keys = materialize_skewed_keys(
        find_skewed_keys(tables.parsed("user_referrals"), join_keys, "referral_id")
    )
    return lookup_join(
        referrals_df, bursts_df, join_keys, "inner", "referral_id", skewed_keys
    )
