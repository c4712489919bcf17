"""Referential integrity and consistency checks across the source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from vouchmark.functions.numbers import is_true, total
from vouchmark.functions.text import normalize_club_name
from vouchmark.operators.reshape import explode_records, create_literal_df, union_all
from vouchmark.plans.audit.cleaning import payment_versions
from vouchmark.sources.schemas import SOURCE_TABLES
from vouchmark.sources.tables import FILE_ORDER, Source, Tables

# The report's joins, as (referral column, referenced table, referenced column).
FOREIGN_KEYS = {
    "status": ("user_referral_status_id", "user_referral_statuses", "id"),
    "reward": ("referral_reward_id", "referral_rewards", "id"),
    "referrer": ("referrer_id", "user_logs", "user_id"),
    "transaction": ("transaction_id", "paid_transactions", "transaction_id"),
    "reward_log": ("referral_id", "user_referral_logs", "user_referral_id"),
    "lead": ("referee_id", "lead_log", "lead_id"),
}

CLUB_COLUMNS = {
    "user_logs": "homeclub",
    "paid_transactions": "transaction_location",
    "lead_log": "preferred_location",
}


def join_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Count the referrals with matched, null and orphaned keys for each of the report's six joins.

    No join is executed: both sides of all six relationships are counted per key in a single aggregation.
    """
    tables = Tables(spark, source)
    key_columns = [key for key, _, _ in FOREIGN_KEYS.values() if key != "referral_id"]
    referral_keys = tables.distinct("user_referrals", *key_columns).select(
        explode_records(
            {
                "link": link,
                "key": col(key).cast("string"),
                "referrals": 1,
                "on_file": False,
            }
            for link, (key, _, _) in FOREIGN_KEYS.items()
        )
    )
    lookup_keys = (
        tables.raw(table)
        .select(lit(link), col(key).cast("string"), lit(0), lit(True))
        .toDF(*referral_keys.columns)
        for link, (_, table, key) in FOREIGN_KEYS.items()
    )
    # A placeholder row keeps each relationship in the result even when both of its tables are empty.
    placeholders = create_literal_df(
        spark, ({"link": link} for link in FOREIGN_KEYS), "link string"
    )
    key_counts = (
        union_all([referral_keys, *lookup_keys])
        .unionByName(placeholders, allowMissingColumns=True)
        .groupBy("link", "key")
        .agg(F.sum("referrals").alias("referrals"), bool_or("on_file").alias("on_file"))
    )
    has_key = isnotnull("key")
    in_lookup = col("on_file")
    return key_counts.groupBy("link").agg(
        total("referrals", ~has_key).alias("null_keys"),
        total("referrals", has_key & in_lookup).alias("matched"),
        total("referrals", has_key & ~in_lookup).alias("orphans"),
        count_if(has_key & (col("referrals") == 0)).alias("unused_keys"),
    )


def payment_key_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """List the payment ids with conflicting rows and count the extra report rows caused by the join fan-out."""
    tables = Tables(spark, source)
    conflicts = (
        payment_versions(tables.normalized("paid_transactions"))
        .where(isnotnull("transaction_id"))
        .groupBy("transaction_id")
        .agg(
            count("*").alias("versions"),
            min_by("transaction_status", FILE_ORDER).alias("first_status"),
            max_by("transaction_status", FILE_ORDER).alias("last_status"),
        )
        .where(col("versions") > 1)
    )
    referrals_by_transaction = tables.distinct(
        "user_referrals", "transaction_id"
    ).groupBy("transaction_id")
    return (
        conflicts.join(
            referrals_by_transaction.agg(count("*").alias("referrals")),
            "transaction_id",
            "left",
        )
        .fillna({"referrals": 0})
        .withColumn("extra_report_rows", col("referrals") * (col("versions") - 1))
    )


def club_zone_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """Check that each club has one time zone across members, payments and leads, and count the rows that differ."""
    tables = Tables(spark, source)

    def select_club_zones(table_name: str, club_column: str) -> DataFrame:
        zone_column = SOURCE_TABLES[table_name].zone
        df = tables.distinct(table_name, club_column, zone_column)
        return df.select(
            normalize_club_name(club_column).alias("club"),
            col(zone_column).alias("zone_name"),
        )

    zone_counts = (
        union_all(
            select_club_zones(table_name, club_column)
            for table_name, club_column in CLUB_COLUMNS.items()
        )
        .where(col("club") != "")
        .groupBy("club", "zone_name")
        .agg(count("*").alias("row_count"))
    )
    frequency_sort_key = when(
        isnotnull("zone_name"), struct(-col("row_count"), "zone_name")
    )
    return zone_counts.withColumn(
        "usual_zone",
        min_by("zone_name", frequency_sort_key).over(Window.partitionBy("club")),
    ).withColumn("is_conflict", is_true(col("zone_name") != col("usual_zone")))
