"""Unsupervised anomaly detection for referrers. No audit rules, verdicts or review labels are used."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    broadcast,
    col,
    cos,
    count,
    count_if,
    greatest,
    hour,
    isnotnull,
    length,
    lit,
    log,
    log1p,
    minute,
    percentile_approx,
    sin,
    struct,
    weekday,
    when,
    zeroifnull,
)

from vouchmark.functions.text import comparable_name
from vouchmark.functions.times import (
    MINUTE_MS,
    floor_to_minutes,
    millis_between,
    to_local_time,
)
from vouchmark.operators.reshape import explode_records
from vouchmark.plans.audit.snapshots import latest_members
from vouchmark.sources.tables import Source, Tables
from vouchmark.workspace import materialize

# Interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349
# Absolute z-scores up to this threshold are considered normal and do not contribute to the anomaly score.
_Z_SCORE_THRESHOLD = 2.0


def referrer_anomaly_scores(
    spark: SparkSession, source: Source, max_evidence: int = 20
) -> DataFrame:
    """Score referrers by the two-sided deviation of their timing, referee and payment features from the median.

    Each referrer's feature means are converted to z-scores against the median across referrers. The variance covers
    both sampling error, which is large with few referrals, and real variation between referrers. Because legitimate
    referrers also vary, the effective sample size never exceeds ``max_evidence``, however many referrals there are.
    ``anomaly_score`` combines the deviations. ``main_measure`` names the feature with the largest one, and
    ``main_value`` and ``typical_value`` hold the referrer's mean and the median for that feature.
    """
    referrals = materialize(_build_referral_features(Tables(spark, source)))
    feature_stats = materialize(
        _aggregate_feature_stats(referrals).unionByName(
            _aggregate_repeat_stats(referrals)
        )
    )
    n, mean = col("n"), col("total") / col("n")
    global_mean = F.sum("total") / F.sum("n")
    baselines = feature_stats.groupBy("measure").agg(
        percentile_approx(mean, [0.25, 0.5, 0.75]).alias("quartiles"),
        (F.sum("squares") / F.sum("n") - global_mean**2).alias("variance"),
    )
    q1, median, q3 = (col("quartiles")[i] for i in range(3))
    variance = greatest(col("variance"), ((q3 - q1) / _NORMAL_IQR) ** 2, lit(1e-9))
    excess = greatest(
        (mean - median) ** 2 / (variance * (1 / n + 1 / max_evidence))
        - _Z_SCORE_THRESHOLD**2,
        lit(0.0),
    )
    top_feature = F.max(
        when(
            excess > 0,
            struct(excess, "measure", mean.alias("value"), median.alias("typical")),
        )
    )
    # Log scaling prevents a single outlier in a sparse feature from outweighing deviations across several features.
    return (
        feature_stats.join(broadcast(baselines), "measure")
        .groupBy("referrer_id")
        .agg(
            F.max("n").alias("referrals"),
            F.sum(log1p(excess)).alias("anomaly_score"),
            top_feature["measure"].alias("main_measure"),
            top_feature["value"].alias("main_value"),
            top_feature["typical"].alias("typical_value"),
        )
    )


def _build_referral_features(tables: Tables) -> DataFrame:
    """Enrich referrals that have a referrer with the referrer's time zone and details, payment time and reward log counts."""
    logs = tables.distinct(
        "user_referral_logs", "user_referral_id", "is_reward_granted"
    )
    log_counts = logs.groupBy(col("user_referral_id").alias("referral_id")).agg(
        count("*").alias("log_rows"), count_if("is_reward_granted").alias("grants")
    )
    members = latest_members(tables.parsed("user_logs"))
    referrers = members.select(
        col("user_id").alias("referrer_id"), "timezone_homeclub", "phone_number", "name"
    )
    paid_at = F.min("transaction_at").alias("paid_at")
    payments = tables.parsed("paid_transactions").groupBy("transaction_id").agg(paid_at)
    referrals = tables.deduplicated("user_referrals").where(isnotnull("referrer_id"))
    for lookup in (log_counts, referrers, payments):
        referrals = tables.join_to_referrals(referrals, lookup, lookup.columns[0])
    return referrals


def _aggregate_feature_stats(referrals: DataFrame) -> DataFrame:
    """Aggregate per-referral features into ``referrer_id, measure, n, total, squares`` rows."""
    local_time = to_local_time("referral_at", "timezone_homeclub")
    referee_name = comparable_name("referee_name")
    identity_matches = (
        col("referee_id") == col("referrer_id"),
        col("referee_phone") == col("phone_number"),
        referee_name == comparable_name("name"),
    )
    features = {
        **_encode_cyclical_feature("hour_of_day", hour(local_time) / 24),
        **_encode_cyclical_feature("minute_of_hour", minute(local_time) / 60),
        **_encode_cyclical_feature("day_of_week", weekday(local_time) / 7),
        "minutes_to_update": _log_minutes_until("updated_at"),
        "minutes_to_payment": _log_minutes_until("paid_at"),
        "referee_name_length": log(length(referee_name)),
        "referee_details_given": sum(
            isnotnull(column).cast("int")
            for column in ("referee_id", "referee_phone", referee_name)
        ),
        "likeness_to_referee": sum(
            zeroifnull(is_match.cast("int")) for is_match in identity_matches
        ),
        "payments_cited": isnotnull("transaction_id"),
        "payments_found": when(isnotnull("transaction_id"), isnotnull("paid_at")),
        "reward_log_rows": log1p(zeroifnull("log_rows")),
        "grants": zeroifnull("grants"),
    }
    feature_values = explode_records(
        dict(measure=name, value=value.cast("double"))
        for name, value in features.items()
    )
    by_feature = (
        referrals.select("referrer_id", feature_values)
        .dropna()
        .groupBy("referrer_id", "measure")
    )
    return by_feature.agg(
        count("*").alias("n"),
        F.sum("value").alias("total"),
        F.sum(F.pow("value", 2)).alias("squares"),
    )


def _aggregate_repeat_stats(referrals: DataFrame) -> DataFrame:
    """Count duplicate values across each referrer's referrals, in the schema of ``_aggregate_feature_stats``."""
    features = {
        "repeated_half_hours": floor_to_minutes(col("referral_at"), 30).cast("string"),
        "repeated_referees": col("referee_id"),
        "repeated_phones": col("referee_phone"),
        "repeated_names": comparable_name("referee_name"),
        "repeated_payments": col("transaction_id"),
    }
    feature_values = explode_records(
        dict(measure=name, value=value) for name, value in features.items()
    )
    value_counts = (
        referrals.select("referrer_id", feature_values)
        .dropna()
        .groupBy("referrer_id", "measure", "value")
        .count()
    )
    duplicate_count = F.sum(col("count") - 1.0)
    return value_counts.groupBy("referrer_id", "measure").agg(
        F.sum("count").alias("n"),
        duplicate_count.alias("total"),
        duplicate_count.alias("squares"),
    )


def _encode_cyclical_feature(name: str, cycle_fraction: Column) -> dict[str, Column]:
    """Encode a cyclical value as cosine and sine. Their mean lies far from the origin if the value barely varies."""
    return {
        f"{name}_cosine": cos(2 * math.pi * cycle_fraction),
        f"{name}_sine": sin(2 * math.pi * cycle_fraction),
    }


def _log_minutes_until(timestamp_col: str) -> Column:
    return asinh(millis_between(col("referral_at"), col(timestamp_col)) / MINUTE_MS)
