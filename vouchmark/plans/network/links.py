"""Edge lists for the referral graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, min_by

from vouchmark.operators.reduce import nulls_last_sort_key
from vouchmark.sources.tables import Tables


def get_referral_edges(tables: Tables) -> DataFrame:
    """Return the parsed referrals whose referrer and referee ids are non-null and different. Duplicates are kept."""
    return tables.parsed("user_referrals").where(
        col("referrer_id") != col("referee_id")
    )


def get_sponsors(tables: Tables) -> DataFrame:
    """Return each referee and their sponsor (the referrer of their earliest referral) as ``node, parent``."""
    sponsor = min_by("referrer_id", nulls_last_sort_key("referral_at", "referral_id"))
    return (
        get_referral_edges(tables)
        .groupBy(col("referee_id").alias("node"))
        .agg(sponsor.alias("parent"))
    )
