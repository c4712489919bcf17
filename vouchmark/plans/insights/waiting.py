"""Referral latency metrics: time to payment, time to reward and aging of pending referrals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    lit,
    percentile_approx,
    when,
)

from vouchmark.functions.numbers import total
from vouchmark.functions.times import DAY_MS, millis_between, month_label
from vouchmark.operators.percentiles import compute_distribution, percentile
from vouchmark.plans.audit.cleaning import is_paid
from vouchmark.plans.audit.enrichment import join_status
from vouchmark.plans.audit.snapshots import get_referrer_clubs
from vouchmark.plans.audit.verdicts import STATUS_PENDING
from vouchmark.sources.tables import Source, Tables

PERCENTILES = {"p50_ms": 50, "p90_ms": 90, "p99_ms": 99}

# Maps each age band to its inclusive lower bound, in days.
AGE_BANDS = {"91+": 91, "31-90": 31, "8-30": 8, "0-7": 0}


def payment_delay_percentiles(spark: SparkSession, source: Source) -> DataFrame:
    """Compute exact percentiles of the time from referral to first completed payment, per referral source."""
    tables = Tables(spark, source)
    referrals = tables.distinct(
        "user_referrals", "referral_source", "transaction_id", "referral_at"
    )
    first_payments = (
        tables.parsed("paid_transactions")
        .where(is_paid())
        .groupBy("transaction_id")
        .agg(F.min("transaction_at").alias("paid_at"))
    )
    delays = tables.join_to_referrals(
        referrals, first_payments, "transaction_id", "inner"
    ).select(
        "referral_source",
        millis_between(col("referral_at"), col("paid_at")).alias("delay"),
    )
    delay, count = col("delay"), col("count")
    return (
        compute_distribution(delays, ["referral_source"], "delay")
        .groupBy("referral_source")
        .agg(
            F.sum(count).alias("referrals"),
            total(count, delay < 0).alias("paid_before"),
            *(
                percentile(delay, percent).alias(name)
                for name, percent in PERCENTILES.items()
            ),
            (
                F.sum(delay.cast("decimal(18,0)") * count).cast("double") / F.sum(count)
            ).alias("mean_ms"),
        )
    )


def approx_grant_wait_percentiles(
    spark: SparkSession, source: Source, accuracy: int = 2_000
) -> DataFrame:
    """Estimate percentiles of the time from referral to first reward grant, per UTC month and overall.

    The relative rank error within each group is at most ``1 / accuracy``.
    """
    tables = Tables(spark, source)
    first_grants = (
        tables.parsed("user_referral_logs")
        .where("is_reward_granted")
        .groupBy(col("user_referral_id").alias("referral_id"))
        .agg(F.min("created_at").alias("granted_at"))
    )
    referrals = (
        tables.parsed("user_referrals")
        .groupBy("referral_id")
        .agg(F.min("referral_at").alias("made_at"))
    )
    referred_at = col("made_at")
    wait_times = (
        referrals.join(first_grants, "referral_id")
        .dropna()
        .select(
            explode(array(month_label(referred_at), lit("all"))).alias(
                "referral_month"
            ),
            millis_between(referred_at, col("granted_at")).alias("wait"),
        )
    )
    estimates = percentile_approx(
        "wait", [percent / 100 for percent in PERCENTILES.values()], accuracy
    )
    return wait_times.groupBy("referral_month").agg(
        F.count("*").alias("referrals"),
        *(estimates[i].alias(name) for i, name in enumerate(PERCENTILES)),
    )


def pending_referral_aging(spark: SparkSession, source: Source) -> DataFrame:
    """Count pending referrals per club and age band as of the latest referral, and how many are already paid."""
    tables = Tables(spark, source)
    referrals = tables.distinct(
        "user_referrals",
        "user_referral_status_id",
        "referrer_id",
        "transaction_id",
        "referral_at",
    )
    pending = join_status(referrals, tables).where(
        col("referral_status") == STATUS_PENDING
    )
    pending_with_club = tables.join_to_referrals(
        pending, get_referrer_clubs(tables), "referrer_id"
    )
    payments = (
        tables.raw("paid_transactions")
        .where(is_paid())
        .select("transaction_id", lit(True).alias("paid"))
    )
    as_of = tables.parsed("user_referrals").agg(F.max("referral_at")).scalar()
    age = col("age")
    band = coalesce(
        *(when(age >= min_age, name) for name, min_age in AGE_BANDS.items()),
        lit("unknown"),
    )
    return (
        tables.join_to_referrals(
            pending_with_club, payments.distinct(), "transaction_id"
        )
        .withColumn("age", floor(millis_between(col("referral_at"), as_of) / DAY_MS))
        .groupBy("homeclub", band.alias("age_band"))
        .agg(
            F.count("*").alias("pending"),
            count_if("paid").alias("already_paid"),
            F.max(age).alias("oldest_days"),
        )
    )
