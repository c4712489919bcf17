"""Enrich referrals with data from the other source tables. No join drops a referral."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when, xxhash64

from vouchmark.functions.text import extract_number
from vouchmark.functions.times import to_local_time
from vouchmark.operators.joins import fan_out_join, lookup_join
from vouchmark.operators.sieve import BloomFilter
from vouchmark.plans.audit.cleaning import payment_versions
from vouchmark.plans.audit.options import DEFAULT_OPTIONS, AuditOptions
from vouchmark.plans.audit.snapshots import (
    get_latest_leads,
    latest_members,
    aggregate_reward_log,
)
from vouchmark.sources.tables import (
    FILE_ORDER,
    REFERRAL_KEY,
    Tables,
    encode_referral_key,
)

# Maps each referral source to its category. Referrals from a lead use the lead's category instead.
SOURCE_CATEGORIES = {"User Sign Up": "Online", "Draft Transaction": "Offline"}
LEAD_SOURCE = "Lead"
UNKNOWN_CATEGORY = "Unknown"

JoinFunction = Callable[[DataFrame, Tables], DataFrame]


def get_referrer_records(tables: Tables) -> DataFrame:
    """Return each member's latest record, using the report's referrer column names."""
    return latest_members(tables.normalized("user_logs")).withColumnsRenamed(
        {
            "user_id": "referrer_id",
            "name": "referrer_name",
            "phone_number": "referrer_phone_number",
            "homeclub": "referrer_homeclub",
        }
    )


def join_status(referrals: DataFrame, tables: Tables) -> DataFrame:
    """Add ``referral_status``."""
    statuses_df = tables.deduplicated("user_referral_statuses").select(
        col("id").alias("user_referral_status_id"),
        col("description").alias("referral_status"),
        col(FILE_ORDER).alias("status_order"),
    )
    return lookup_join(
        referrals, statuses_df, "user_referral_status_id", spread_by=tables.referral_key
    )


def join_reward(referrals: DataFrame, tables: Tables) -> DataFrame:
    """Add ``reward_value`` and the ``num_reward_days`` parsed from it."""
    rewards_df = tables.deduplicated("referral_rewards").select(
        col("id").alias("referral_reward_id"),
        "reward_value",
        extract_number("reward_value").alias("num_reward_days"),
        col(FILE_ORDER).alias("reward_order"),
    )
    return lookup_join(
        referrals, rewards_df, "referral_reward_id", spread_by=tables.referral_key
    )


def join_referrer(referrals: DataFrame, tables: Tables) -> DataFrame:
    """Add the referrer's latest record, regardless of the referral date."""
    return tables.join_to_referrals(
        referrals, get_referrer_records(tables), "referrer_id"
    )


def join_payment(
    referrals: DataFrame, tables: Tables, among: BloomFilter | None = None
) -> DataFrame:
    """Add the referenced payment. A payment with conflicting versions fans the referral out to one row per version.

    If the referrals were filtered by a Bloom filter of payment IDs, pass it as ``among`` to prefilter the payments too.
    """
    normalized_df = tables.normalized("paid_transactions")
    payments_df = (
        payment_versions(among.passing(normalized_df) if among else normalized_df)
        .drop("copies")
        .withColumnsRenamed(
            {"transaction_at": "transaction_at_utc", FILE_ORDER: "payment_order"}
        )
    )
    skewed_keys_df = tables.crowded("user_referrals", "transaction_id")
    return fan_out_join(
        referrals,
        payments_df,
        "transaction_id",
        tables.referral_key,
        skewed_keys_df,
        tables.lazy,
    )


def join_reward_log(referrals: DataFrame, tables: Tables) -> DataFrame:
    """Add the timestamps of the last-arriving and newest log entries, and whether any entry granted the reward."""
    log_lookup_df = _build_reward_log_lookup(
        tables.normalized("user_referral_logs"), "referral_id"
    )
    return tables.join_to_referrals(referrals, log_lookup_df, "referral_id").fillna(
        {"is_reward_granted": False}
    )


def join_lead(referrals: DataFrame, tables: Tables) -> DataFrame:
    """Add ``lead_category`` from the referee's latest sales lead record."""
    leads_df = get_latest_leads(tables.normalized("lead_log")).select(
        col("lead_id").alias("referee_id"),
        col("source_category").alias("lead_category"),
    )
    return tables.join_to_referrals(referrals, leads_df, "referee_id")


def add_source_category(rows: DataFrame) -> DataFrame:
    """Add ``referral_source_category`` to the output of ``join_lead``."""
    source = col("referral_source")
    category = when(source == LEAD_SOURCE, col("lead_category"))
    for source_name, category_name in SOURCE_CATEGORIES.items():
        category = category.when(source == source_name, category_name)
    return rows.withColumn(
        "referral_source_category", coalesce(category, lit(UNKNOWN_CATEGORY))
    )


def convert_to_local_times(
    rows: DataFrame, options: AuditOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Fill null time zones and deletion flags, and convert timestamps to local time. ``*_utc`` columns stay in UTC.

    With the ``shown`` time basis, a payment timestamp is converted to its own time zone, if it has one, and the
    result is converted again as though it were UTC. This matches how published reports have always shown it.
    """
    home_timezone = coalesce("timezone_homeclub", lit(options.default_timezone))
    payment_timezone = coalesce("timezone_transaction", lit(options.default_timezone))
    paid_at = col("transaction_at_utc")
    if options.time_basis == "shown":
        paid_at = to_local_time(paid_at, "timezone_transaction")
    return rows.withColumns(
        {
            "is_deleted": coalesce("is_deleted", lit(False)),
            "timezone_homeclub": home_timezone,
            "timezone_transaction": payment_timezone,
            "referral_at_utc": col("referral_at"),
            "referral_at": to_local_time("referral_at", home_timezone),
            "updated_at": to_local_time("updated_at", home_timezone),
            "transaction_at": to_local_time(paid_at, payment_timezone),
        }
    )


def add_verdict_inputs(
    referrals: DataFrame, tables: Tables, options: AuditOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Add the columns the standard rules need, with local times. The payment join can fan out, so it runs last."""
    for join_fn in (join_status, join_reward, join_referrer, join_payment):
        referrals = join_fn(referrals, tables)
    return convert_to_local_times(referrals, options)


def add_channel(rows: DataFrame, tables: Tables) -> DataFrame:
    """Join the lead and add ``referral_source_category``."""
    return add_source_category(join_lead(rows, tables))


def join_via_keys(
    rows: DataFrame,
    sent: DataFrame,
    foreign_key: str,
    join_fn: JoinFunction,
    tables: Tables,
) -> DataFrame:
    """Run ``join_fn`` on key columns only, then join the results back to ``rows``, which need a ``referral_handle``.

    The referral key and ``foreign_key`` are read from ``sent``, which holds the same referrals, possibly duplicated.
    Results are joined back on the handle, so any number of lookups share one shuffle of the wide rows.
    """
    keys_df = sent.select(tables.referral_key, foreign_key).dropna(subset=foreign_key)
    joined_df = join_fn(keys_df, tables).withColumns(
        {"_asker": tables.handle(), "_asked": xxhash64(foreign_key)}
    )
    lookup_df = joined_df.drop(*keys_df.columns).repartition("_asker").distinct()
    # Distinguish different rows that share an ID. A plain equality would become a join key and add a shuffle.
    foreign_key_matches = xxhash64(foreign_key).bitwiseXOR(col("_asked")) == 0
    return rows.join(
        lookup_df, (col(REFERRAL_KEY) == col("_asker")) & foreign_key_matches, "left"
    ).drop("_asker", "_asked")


def has_high_payment_fan_out(tables: Tables) -> bool:
    """Return whether a payment may have too many rows for one referral's matches to be processed in a single task."""
    return tables.crowded("paid_transactions", "transaction_id") is not None


def join_to_one_lookups(rows: DataFrame, sent: DataFrame, tables: Tables) -> DataFrame:
    """Join the lookups that cannot fan out: the reward log, source category and referrer."""
    if tables.referral_key == "referral_id":
        log_df = tables.normalized("user_referral_logs").dropna(
            subset="user_referral_id"
        )
        log_lookup_df = _build_reward_log_lookup(
            log_df.withColumn(
                "user_referral_id", encode_referral_key("user_referral_id")
            ),
            REFERRAL_KEY,
        )
        rows = rows.join(log_lookup_df, REFERRAL_KEY, "left")
    else:
        rows = join_via_keys(rows, sent, "referral_id", join_reward_log, tables)
    rows = join_via_keys(
        rows,
        sent.where(col("referral_source") == LEAD_SOURCE),
        "referee_id",
        join_lead,
        tables,
    )
    rows = join_via_keys(
        add_source_category(rows), sent, "referrer_id", join_referrer, tables
    )
    return rows.fillna({"is_reward_granted": False})


def join_fan_out_lookups(rows: DataFrame, sent: DataFrame, tables: Tables) -> DataFrame:
    """Join the lookups that can fan out: the status, reward and payment."""
    if has_high_payment_fan_out(tables):
        return join_payment(join_reward(join_status(rows, tables), tables), tables)
    return join_reward(
        join_status(
            join_via_keys(rows, sent, "transaction_id", join_payment, tables), tables
        ),
        tables,
    )


def enrich_referrals(
    referrals: DataFrame,
    tables: Tables,
    options: AuditOptions = DEFAULT_OPTIONS,
    sent: DataFrame | None = None,
) -> DataFrame:
    """Add all six lookups and the ``referral_handle`` to distinct, normalized referrals, shuffling them only once.

    Foreign keys are re-read for each lookup. Passing the rows before deduplication as ``sent`` avoids deduplicating
    them each time. Otherwise the keys are read from ``referrals``, which should then be materialized.
    """
    sent = referrals if sent is None else sent
    df = (
        referrals
        if REFERRAL_KEY in referrals.columns
        else referrals.withColumn(REFERRAL_KEY, tables.handle())
    )
    df = join_fan_out_lookups(join_to_one_lookups(df, sent, tables), sent, tables)
    return add_reward_granted_at(convert_to_local_times(df, options), options)


def enrich_all_referrals(tables: Tables) -> DataFrame:
    """Apply ``enrich_referrals`` to every referral in the source tables."""
    return enrich_referrals(
        tables.referrals(), tables, sent=tables.parsed("user_referrals")
    )


def add_reward_granted_at(rows: DataFrame, options: AuditOptions) -> DataFrame:
    """Add ``reward_granted_at``. Requires the columns from ``join_reward_log`` and ``convert_to_local_times``."""
    log_time_column = (
        "last_log_at_utc" if options.log_pick == "arrival" else "newest_log_at_utc"
    )
    return rows.withColumn(
        "reward_granted_at", to_local_time(log_time_column, "timezone_homeclub")
    )


def _build_reward_log_lookup(log_df: DataFrame, key: str) -> DataFrame:
    return aggregate_reward_log(log_df).select(
        col("user_referral_id").alias(key),
        col("created_at").alias("last_log_at_utc"),
        col("latest_created_at").alias("newest_log_at_utc"),
        "is_reward_granted",
    )
