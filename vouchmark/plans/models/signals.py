"""Per-referral risk signals and the context features needed to interpret them, computed without labels."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    floor,
    greatest,
    hour,
    isnotnull,
    isnull,
    lit,
    log2,
    minute,
    unix_date,
    zeroifnull,
)

from vouchmark.operators.joins import find_skewed_keys, lookup_join, salted_join
from vouchmark.operators.reduce import flag_key_membership
from vouchmark.operators.sieve import BloomFilter
from vouchmark.plans.audit.enrichment import (
    join_referrer,
    join_via_keys,
    join_fan_out_lookups,
    convert_to_local_times,
)
from vouchmark.plans.audit.verdicts import IS_VALID_COLUMN, add_verdict
from vouchmark.plans.fraud.identities import find_self_referral_matches
from vouchmark.sources.tables import REFERRAL_KEY, Tables, encode_referral_key
from vouchmark.workspace import materialize

RISK_SIGNALS = (
    "fails_rules",
    "in_burst",
    "made_at_night",
    "self_referral",
    "shared_phone",
    "own_phone_again",
    "repeat_referee",
    "referee_already_refers",
    "inside_chain",
    "shared_payment",
    "payment_missing",
    "paid_beforehand",
    "granted_twice",
)
# Not suspicious on their own, but they affect how the risk signals should be interpreted.
CONTEXT_FEATURES = (
    "has_reward",
    "is_successful",
    "referrer_on_file",
    "phone_uses",
    "phone_referrers",
)

_SLOTS_PER_DAY = 48
_PASSTHROUGH_COLUMNS = (
    "referrer_id",
    "referee_id",
    "referee_name",
    "referee_phone",
    "transaction_id",
    "has_reward",
    "is_successful",
)


def build_referral_signals(tables: Tables) -> DataFrame:
    """Return one row per referral with ``referrer_id``, ``made_at`` (UTC), the risk signals and context features."""
    referrals = materialize(_compute_row_level_signals(tables))
    cross_row_flags = flag_key_membership(
        _compute_cross_row_signals(referrals, tables), ["referral_id"]
    )
    flagged = (
        referrals.join(cross_row_flags, "referral_id", "left")
        .join(compute_phone_signals(referrals), "referral_id")
        .fillna(False)
    )
    return flagged.select(
        "referral_id", "referrer_id", "made_at", *RISK_SIGNALS, *CONTEXT_FEATURES
    )


def compute_phone_signals(referrals: DataFrame) -> DataFrame:
    """Flag referrals whose referee phone is reused, both overall and by the same referrer.

    ``phone_uses`` and ``phone_referrers`` are the floored log2 of the phone's referral and referrer counts. They let a
    model distinguish a phone that one member reuses from a placeholder that many members enter.
    """
    pair_keys = ["referee_phone", "referrer_id"]
    pair_counts = referrals.dropna(subset="referee_phone").groupBy(*pair_keys).count()
    phone_counts = pair_counts.groupBy("referee_phone").agg(
        F.sum("count").alias("uses"), F.count("*").alias("referrers")
    )
    shared_phones = materialize(phone_counts.where(col("uses") > 1))
    bloom_filter = BloomFilter(shared_phones.select("referee_phone"))
    referral_phones = referrals.select("referral_id", *pair_keys)
    joined = salted_join(
        bloom_filter.passing(referral_phones),
        shared_phones,
        "referee_phone",
        "left",
        "referral_id",
    )
    repeated_pairs = (
        bloom_filter.passing(referral_phones)
        .groupBy(*pair_keys)
        .count()
        .where(col("count") > 1)
    )
    joined = lookup_join(
        joined,
        repeated_pairs,
        pair_keys,
        "left",
        "referral_id",
        find_skewed_keys(referrals, pair_keys, "referral_id"),
    )
    return joined.unionByName(
        bloom_filter.failing(referral_phones), allowMissingColumns=True
    ).select(
        "referral_id",
        isnotnull("uses").alias("shared_phone"),
        isnotnull("count").alias("own_phone_again"),
        *(
            zeroifnull(floor(log2(name))).alias(f"phone_{name}")
            for name in ("uses", "referrers")
        ),
    )


def _compute_cross_row_signals(
    referrals: DataFrame, tables: Tables
) -> dict[str, DataFrame]:
    """Map each cross-row signal to the referrals that trigger it. Each check shuffles only its own key columns."""

    def semi_join(keys: DataFrame, df: DataFrame = referrals) -> DataFrame:
        skewed_keys = find_skewed_keys(referrals, keys.columns, "referral_id")
        return lookup_join(
            df, keys, keys.columns, "left_semi", "referral_id", skewed_keys
        )

    def bloom_semi_join(keys: DataFrame) -> DataFrame:
        keys = materialize(keys.dropna())
        return semi_join(keys, BloomFilter(keys).passing(referrals))

    def find_keys_by_count(column: str, count_condition: Column) -> DataFrame:
        return referrals.groupBy(column).count().where(count_condition).select(column)

    count = col("count")
    referrers = referrals.groupBy(col("referrer_id").alias("referee_id")).agg(
        F.min("made_at").alias("refers_since")
    )
    referrals_to_referrers = tables.join_to_referrals(
        referrals, referrers, "referee_id", "inner"
    )
    referee_ids = referrals.select(col("referee_id").alias("referrer_id")).distinct()
    return {
        "in_burst": bloom_semi_join(_detect_bursts(referrals)),
        "self_referral": find_self_referral_matches(referrals, tables.raw("user_logs")),
        "shared_payment": bloom_semi_join(
            find_keys_by_count("transaction_id", count > 1)
        ),
        "repeat_referee": bloom_semi_join(find_keys_by_count("referee_id", count > 1)),
        "referee_already_refers": referrals_to_referrers.where(
            col("refers_since") < col("made_at") + timedelta(days=1)
        ),
        "inside_chain": semi_join(referee_ids, referrals_to_referrers),
    }


def _compute_row_level_signals(tables: Tables) -> DataFrame:
    """Compute the signals that need no comparison with other referrals."""
    made_at = col("referral_at_utc")
    epoch_day = unix_date(made_at.cast("date"))
    half_hour_slot = (
        epoch_day * _SLOTS_PER_DAY + hour(made_at) * 2 + floor(minute(made_at) / 30)
    )
    grants = (
        tables.raw("user_referral_logs")
        .where("is_reward_granted")
        .dropna(subset="user_referral_id")
        .groupBy(encode_referral_key("user_referral_id").alias(REFERRAL_KEY))
        .agg((F.min("id") < F.max("id")).alias("granted_twice"))
    )
    parsed_referrals = tables.parsed("user_referrals")
    enriched = join_fan_out_lookups(
        join_via_keys(
            tables.referrals(), parsed_referrals, "referrer_id", join_referrer, tables
        ),
        parsed_referrals,
        tables,
    )
    return (
        add_verdict(convert_to_local_times(enriched))
        .groupBy(
            REFERRAL_KEY,
            "referral_id",
            *_PASSTHROUGH_COLUMNS,
            made_at.alias("made_at"),
            half_hour_slot.alias("slot"),
        )
        .agg(
            bool_or(~col(IS_VALID_COLUMN)).alias("fails_rules"),
            bool_or(hour("referral_at") < 5).alias("made_at_night"),
            bool_or(isnotnull("referrer_homeclub")).alias("referrer_on_file"),
            bool_or(col("has_transaction") & isnull("payment_order")).alias(
                "payment_missing"
            ),
            bool_or(col("transaction_at_utc") < made_at).alias("paid_beforehand"),
        )
        .join(grants.where("granted_twice"), REFERRAL_KEY, "left")
        .drop(REFERRAL_KEY)
    )


def _detect_bursts(referrals: DataFrame) -> DataFrame:
    """Return the half-hour slots around which a referrer made at least three referrals, far above their baseline rate."""
    referrer_window = Window.partitionBy("referrer_id")
    rolling_count = F.sum("count").over(
        referrer_window.orderBy("slot").rangeBetween(-1, 1)
    )
    active_slots = greatest(
        F.max("slot").over(referrer_window) - F.min("slot").over(referrer_window),
        lit(30 * _SLOTS_PER_DAY),
    )
    expected_count = 3 * F.sum("count").over(referrer_window) / active_slots
    slot_counts = referrals.groupBy("referrer_id", "slot").count().dropna()
    in_burst = (rolling_count >= 3) & (rolling_count > 20 * expected_count)
    return (
        slot_counts.withColumn("in_burst", in_burst)
        .where("in_burst")
        .select("referrer_id", "slot")
    )
