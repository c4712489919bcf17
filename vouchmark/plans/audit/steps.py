"""Individual audit steps, each showing its input alongside its output.

Use these to trace an unexpected report value to the step that produced it. They call the same code as the report.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, unix_millis, when

from vouchmark.functions.text import title_case
from vouchmark.functions.times import (
    parse_date,
    parse_timestamp,
    strip_timezone,
    to_local_time,
)
from vouchmark.operators.ordered import add_sequential_id
from vouchmark.plans.audit import enrichment
from vouchmark.plans.audit.cleaning import clean_table
from vouchmark.plans.audit.explain import CHECKS
from vouchmark.plans.audit.options import DEFAULT_OPTIONS
from vouchmark.plans.audit.report import audit, get_content_columns, build_verdict_rows
from vouchmark.plans.audit.snapshots import aggregate_reward_log
from vouchmark.plans.audit.verdicts import IS_VALID_COLUMN
from vouchmark.sources.sinks import publish_csv
from vouchmark.sources.tables import REFERRAL_KEY, Source, Tables, localize_timestamps
from vouchmark.workspace import resolve_output_folder

PERSONAL_COLUMNS = (
    "referrer_name",
    "referrer_phone_number",
    "referee_name",
    "referee_phone",
)


def parsed_log_times(spark: SparkSession, source: Source) -> DataFrame:
    """Show the raw and parsed timestamp of every reward-log row."""
    reward_log_df = Tables(spark, source).raw("user_referral_logs")
    return reward_log_df.select(
        "id", "created_at", parse_timestamp(col("created_at")).alias("parsed")
    )


def parsed_expiry_dates(spark: SparkSession, source: Source) -> DataFrame:
    """Show the raw and parsed expiry date of every member row."""
    members_df = Tables(spark, source).raw("user_logs")
    return members_df.select(
        "id",
        "membership_expired_date",
        parse_date(col("membership_expired_date")).alias("parsed"),
    )


def titled_referee_names(spark: SparkSession, source: Source) -> DataFrame:
    """Show every referee's name as entered and in title case."""
    referrals_df = Tables(spark, source).raw("user_referrals")
    return referrals_df.select(
        "referral_id", "referee_name", title_case("referee_name").alias("titled")
    )


def local_lead_times(spark: SparkSession, source: Source) -> DataFrame:
    """Show the timestamp of every lead row in UTC and in its club's time zone."""
    leads_df = Tables(spark, source).parsed("lead_log")
    local_time = to_local_time("created_at", "timezone_location")
    return leads_df.select(
        "id", "created_at", "timezone_location", local_time.alias("local_time")
    )


def payment_instants(spark: SparkSession, source: Source) -> DataFrame:
    """Show every payment's timestamp as epoch milliseconds and as UTC wall-clock time."""
    raw_timestamp = col("transaction_at")
    instant = when(
        parse_timestamp(raw_timestamp).isNotNull(), raw_timestamp.try_cast("timestamp")
    )
    payments_df = (
        Tables(spark, source)
        .raw("paid_transactions")
        .select("row_no", instant.alias("instant"))
    )
    return payments_df.select(
        "row_no",
        unix_millis("instant").alias("epoch_ms"),
        strip_timezone("instant").alias("utc"),
    )


def referral_reward_wording(spark: SparkSession, source: Source) -> DataFrame:
    """Show every referral's reward text and the number of days parsed from it."""
    return _apply_step(
        enrichment.join_reward,
        spark,
        source,
        "referral_reward_id",
        "reward_value",
        "num_reward_days",
    )


def distinct_referrals(spark: SparkSession, source: Source) -> DataFrame:
    """Return the cleaned, deduplicated referrals."""
    return clean_table(Tables(spark, source), "user_referrals")


def exported_referrals(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Publish the cleaned referrals as CSV in ``referrals``."""
    return publish_csv(
        distinct_referrals(spark, source),
        f"{resolve_output_folder(spark, output_dir)}/referrals",
    )


def members_in_snapshot_order(spark: SparkSession, source: Source) -> DataFrame:
    """Return the member rows in snapshot order: by local expiry date, nulls last, then by id."""
    members_df = Tables(spark, source).distinct(
        "user_logs", "user_id", "membership_expired_date", "timezone_homeclub"
    )
    return localize_timestamps(members_df, "user_logs").orderBy(
        asc_nulls_last("membership_expired_date"), "id"
    )


def last_log_times(spark: SparkSession, source: Source) -> DataFrame:
    """Show the timestamp of each referral's last reward-log entry in file order."""
    return aggregate_reward_log(
        Tables(spark, source).parsed("user_referral_logs")
    ).select("user_referral_id", "created_at")


def granted_flags(spark: SparkSession, source: Source) -> DataFrame:
    """Show for each referral in the reward log whether any entry granted its reward."""
    reward_states_df = aggregate_reward_log(
        Tables(spark, source).parsed("user_referral_logs")
    )
    return reward_states_df.select("user_referral_id", "is_reward_granted")


def referrer_directory(spark: SparkSession, source: Source) -> DataFrame:
    """Return the member records with the report's referrer column names."""
    return enrichment.get_referrer_records(Tables(spark, source))


def referral_statuses(spark: SparkSession, source: Source) -> DataFrame:
    """Show the status that each referral is joined to."""
    return _apply_step(
        enrichment.join_status,
        spark,
        source,
        "user_referral_status_id",
        "referral_status",
    )


def referral_reward_days(spark: SparkSession, source: Source) -> DataFrame:
    """Show the reward days that each referral is joined to."""
    return _apply_step(
        enrichment.join_reward, spark, source, "referral_reward_id", "num_reward_days"
    )


def referral_referrers(spark: SparkSession, source: Source) -> DataFrame:
    """Show the member record that each referral is joined to."""
    referrer_columns = (
        "referrer_id",
        "referrer_name",
        "referrer_phone_number",
        "referrer_homeclub",
    )
    membership_columns = ("timezone_homeclub", "membership_expired_date", "is_deleted")
    return _apply_step(
        enrichment.join_referrer, spark, source, *referrer_columns, *membership_columns
    )


def referral_payments(spark: SparkSession, source: Source) -> DataFrame:
    """Show the payment rows that each referral is joined to."""
    payment_columns = ("transaction_id", "transaction_status", "transaction_type")
    time_and_location_columns = (
        "transaction_at_utc",
        "transaction_location",
        "timezone_transaction",
    )
    return _apply_step(
        enrichment.join_payment,
        spark,
        source,
        *payment_columns,
        *time_and_location_columns,
    )


def referral_reward_logs(spark: SparkSession, source: Source) -> DataFrame:
    """Show the reward-log state that each referral is joined to."""
    return _apply_step(
        enrichment.join_reward_log,
        spark,
        source,
        "last_log_at_utc",
        "is_reward_granted",
    )


def referral_leads(spark: SparkSession, source: Source) -> DataFrame:
    """Show the lead that each referral's referee is joined to, regardless of the referral's source."""
    return _apply_step(
        enrichment.join_lead, spark, source, "referee_id", "lead_category"
    )


def referral_channels(spark: SparkSession, source: Source) -> DataFrame:
    """Show each referral's source and the category derived from it."""
    return _apply_step(
        enrichment.add_channel,
        spark,
        source,
        "referral_source",
        "lead_category",
        "referral_source_category",
    )


def referral_defaults(spark: SparkSession, source: Source) -> DataFrame:
    """Show the five columns that are filled with a default when the joins leave them null."""
    timezone_columns = ("timezone_homeclub", "timezone_transaction")
    flag_columns = ("is_deleted", "is_reward_granted")
    enriched_df = enrichment.enrich_all_referrals(Tables(spark, source))
    return enriched_df.select(
        "referral_id", *timezone_columns, "referral_source_category", *flag_columns
    )


def enriched_referrals(spark: SparkSession, source: Source) -> DataFrame:
    """Return the enriched referrals with all rule inputs, before any rule is applied."""
    report_columns = [
        name
        for name in get_content_columns()
        if name not in ("referral_id", IS_VALID_COLUMN)
    ]
    internal_columns = ("membership_expired_date", "is_deleted", "is_reward_granted")
    return enrichment.enrich_all_referrals(Tables(spark, source)).select(
        "referral_id", *report_columns, *internal_columns
    )


def payment_months(spark: SparkSession, source: Source) -> DataFrame:
    """Show whether each payment falls in its referral's month, using the timestamps as displayed in the report."""
    return build_verdict_rows(Tables(spark, source)).select(
        "referral_id", "referral_at", "transaction_at", "same_month"
    )


def referral_checks(spark: SparkSession, source: Source) -> DataFrame:
    """Show the twelve checks of every report row."""
    return build_verdict_rows(Tables(spark, source), with_reward_log=True).select(
        "referral_id", *CHECKS
    )


def referral_verdicts(spark: SparkSession, source: Source) -> DataFrame:
    """Show the deciding rule and the verdict of every report row."""
    return build_verdict_rows(Tables(spark, source)).select(
        "referral_id", "rule", IS_VALID_COLUMN
    )


def unnumbered_report(spark: SparkSession, source: Source) -> DataFrame:
    """Return the report without row ids. Building it runs no Spark job, and referral filters push down to the scan."""
    tables = Tables(spark, source, lazy=True)
    source_referrals_df = tables.normalized("user_referrals")
    # Full-row deduplication allows predicate pushdown. Partitioning by the referral key shares the lookups' shuffle.
    referrals_df = (
        source_referrals_df.withColumn(REFERRAL_KEY, tables.handle())
        .repartition(REFERRAL_KEY)
        .distinct()
    )
    return audit(referrals_df, tables, sent=source_referrals_df).select(
        *get_content_columns()
    )


def anonymous_report(spark: SparkSession, source: Source) -> DataFrame:
    """Return the report without row ids, names and phone numbers, for consumers who don't need them."""
    return unnumbered_report(spark, source).drop(*PERSONAL_COLUMNS)


def numbered_referrals(spark: SparkSession, source: Source) -> DataFrame:
    """Number the referrals in file order, as the report would if no payment had conflicting rows."""
    referrals_df = Tables(spark, source).distinct("user_referrals", "row_no")
    return add_sequential_id(
        referrals_df,
        "referral_no",
        ["row_no", "referral_id"],
        start=DEFAULT_OPTIONS.first_id,
    )


def _apply_step(
    step: Callable[[DataFrame, Tables], DataFrame],
    spark: SparkSession,
    source: Source,
    *columns: str,
) -> DataFrame:
    tables = Tables(spark, source)
    return step(tables.deduplicated("user_referrals"), tables).select(
        "referral_id", *columns
    )
