"""Identity fraud checks: shared phone numbers, duplicate accounts, near-duplicate names and self-referrals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, isnotnull, isnull, min_by

from vouchmark.functions.numbers import is_true
from vouchmark.functions.text import comparable_name
from vouchmark.functions.times import millis_between
from vouchmark.operators.joins import (
    find_skewed_keys,
    materialize_skewed_keys,
    lookup_join,
    salted_join,
)
from vouchmark.operators.ordered import add_sequential_id
from vouchmark.operators.reduce import flag_key_membership, nulls_last_sort_key
from vouchmark.operators.similarity import count_one_edit_neighbours
from vouchmark.sources.tables import Source, Tables


def shared_referee_phones(spark: SparkSession, source: Source) -> DataFrame:
    """Find phone numbers shared by multiple distinct referees, a sign of fake identities."""
    tables = Tables(spark, source)
    shared_phones = (
        tables.parsed("user_referrals")
        .where(isnotnull("referee_phone"))
        .groupBy("referee_phone")
        .agg(
            count_distinct("referral_id").alias("referrals"),
            count_distinct("referee_id").alias("referees"),
            count_distinct("referrer_id").alias("referrers"),
            F.min("referral_at").alias("first_at"),
            F.max("referral_at").alias("last_at"),
        )
        .where(col("referees") > 1)
    )
    account_counts = (
        tables.raw("user_logs")
        .groupBy(col("phone_number").alias("referee_phone"))
        .agg(count_distinct("user_id").alias("member_accounts"))
    )
    return shared_phones.join(account_counts, "referee_phone", "left").fillna(
        {"member_accounts": 0}
    )


def self_referrals(spark: SparkSession, source: Source) -> DataFrame:
    """Find members who referred themselves, matching on their ID or any current or past phone number or name."""
    tables = Tables(spark, source)
    return find_self_referral_matches(
        tables.raw("user_referrals"), tables.raw("user_logs")
    )


def find_self_referral_matches(
    referrals: DataFrame, member_log: DataFrame
) -> DataFrame:
    """Return referrals whose referee matches the referrer's current or past details.

    The ``same_id``, ``same_phone`` and ``same_name`` flags indicate which details match.
    """
    normalized_referrals = referrals.withColumn(
        "plain_name", comparable_name("referee_name")
    )
    member_history = member_log.select(
        col("user_id").alias("referrer_id"),
        col("phone_number").alias("referee_phone"),
        comparable_name("name").alias("plain_name"),
    )

    def find_matches_on(column: str) -> DataFrame:
        history_keys = member_history.select("referrer_id", column).distinct()
        return salted_join(
            normalized_referrals,
            history_keys,
            history_keys.columns,
            "left_semi",
            "referral_id",
        )

    matches = {
        "same_id": referrals.where(col("referee_id") == col("referrer_id")),
        "same_phone": find_matches_on("referee_phone"),
        "same_name": find_matches_on("plain_name"),
    }
    return flag_key_membership(matches, ["referral_id", "referrer_id"])


def duplicate_member_accounts(spark: SparkSession, source: Source) -> DataFrame:
    """List member accounts that have ever used the same phone number, with each account's referral count."""
    tables = Tables(spark, source)
    phone_accounts = (
        tables.raw("user_logs")
        .dropna(subset=["phone_number", "user_id"])
        .groupBy("phone_number", "user_id")
        .agg(F.min("id").alias("first_id"))
    )
    shared_phones = (
        phone_accounts.groupBy("phone_number")
        .agg(
            count("*").alias("accounts"),
            min_by("user_id", "first_id").alias("first_user_id"),
        )
        .where(col("accounts") > 1)
    )
    referral_counts = (
        tables.raw("user_referrals")
        .groupBy(col("referrer_id").alias("user_id"))
        .agg(count_distinct("referral_id").alias("referrals"))
    )
    skewed_keys = tables.crowded("user_logs", "phone_number")
    duplicates = lookup_join(
        phone_accounts.drop("first_id"),
        shared_phones,
        "phone_number",
        "inner",
        "user_id",
        skewed_keys,
    )
    return lookup_join(duplicates, referral_counts, "user_id").fillna({"referrals": 0})


def repeat_referee_credit(spark: SparkSession, source: Source) -> DataFrame:
    """Attribute each referee who was referred more than once to the referrer of the earliest referral."""
    tables = Tables(spark, source)
    referrals = tables.distinct(
        "user_referrals", "referee_id", "referrer_id", "referral_at"
    )
    earliest_referral = F.min(
        nulls_last_sort_key("referral_at", "referral_id", "referrer_id")
    )
    repeat_referees = (
        referrals.groupBy("referee_id")
        .agg(count("*").alias("claims"), earliest_referral.alias("first"))
        .where(col("claims") > 1)
        .select(
            "referee_id",
            col("first.referrer_id").alias("credited_referrer_id"),
            col("first.referral_at").alias("first_at"),
        )
    )
    claims = tables.join_to_referrals(referrals, repeat_referees, "referee_id", "inner")
    claims = claims.withColumn("undated", isnull("referral_at"))
    return add_sequential_id(
        claims,
        "claim_no",
        ["undated", "referral_at", "referral_id"],
        keys=["referee_id"],
    ).select(
        "referral_id",
        "referee_id",
        "referrer_id",
        "claim_no",
        "credited_referrer_id",
        is_true(col("referrer_id") != col("credited_referrer_id")).alias(
            "other_referrer"
        ),
        millis_between(col("first_at"), col("referral_at")).alias("ms_after_first"),
    )


def similar_referee_names(spark: SparkSession, source: Source) -> DataFrame:
    """Find near-duplicate referee names (edit distance 1) submitted by the same referrer."""
    referrals = Tables(spark, source).raw("user_referrals")
    referee_names = referrals.select(
        "referral_id", "referrer_id", comparable_name("referee_name").alias("name")
    )
    similar_names = count_one_edit_neighbours(referee_names, "referrer_id", "name")
    skewed_keys = materialize_skewed_keys(
        find_skewed_keys(referee_names, ["referrer_id", "name"], "referral_id")
    )
    return (
        lookup_join(
            referee_names,
            similar_names,
            ["referrer_id", "name"],
            "inner",
            "referral_id",
            skewed_keys,
        )
        .groupBy(*similar_names.columns)
        .agg(count_distinct("referral_id").alias("referrals"))
        .select(
            "referrer_id",
            "name",
            "referrals",
            col("neighbours").alias("similar_names"),
            col("first_neighbour").alias("first_similar"),
        )
    )
