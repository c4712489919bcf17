"""The referral report: every referral with its enriched attributes and a verdict."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bool_and, col, isnotnull, lit

from vouchmark.operators.joins import lookup_join
from vouchmark.operators.ordered import add_sequential_id
from vouchmark.operators.profiling import describe
from vouchmark.operators.sieve import BloomFilter
from vouchmark.plans.audit import enrichment
from vouchmark.plans.audit.enrichment import (
    add_channel,
    add_verdict_inputs,
    enrich_referrals,
    join_reward_log,
)
from vouchmark.plans.audit.options import DEFAULT_OPTIONS, AuditOptions
from vouchmark.plans.audit.verdicts import IS_VALID_COLUMN, add_verdict
from vouchmark.plans.quality.faults import validate_times_and_zones
from vouchmark.sources.csv_exports import CsvLoad
from vouchmark.sources.sinks import publish_csv, publish_parquet
from vouchmark.sources.tables import (
    FILE_ORDER,
    REFERRAL_KEY,
    DEFAULT_INPUT_OPTIONS,
    InputOptions,
    Source,
    Tables,
    open_tables,
)
from vouchmark.workspace import resolve_output_folder, scratch_scope

ROW_ID = "referral_details_id"

# Report columns in output order, with their business descriptions.
REPORT_COLUMNS = {
    "referral_details_id": "Running number of the report row, following the order of the referral export.",
    "referral_id": "Code of the referral; it repeats only when the cited payment has contradicting rows.",
    "referral_source": "Route by which the referral entered the system, as the export spells it.",
    "referral_source_category": "Whether that route is Online or Offline, or Unknown if it can't be told.",
    "referral_at": "When the referral was made, on the clock of the referrer's club.",
    "referrer_id": "Account of the member who brought the newcomer in.",
    "referrer_name": "Name on the referrer's current member record.",
    "referrer_phone_number": "Phone on the referrer's current member record.",
    "referrer_homeclub": "Club that the referrer currently belongs to.",
    "referee_id": "Code under which the newcomer is known as a lead or member.",
    "referee_name": "Name that was entered for the newcomer.",
    "referee_phone": "Phone that was entered for the newcomer.",
    "referral_status": "Where the referral stands: Berhasil (won), Menunggu (open) or Tidak Berhasil (lost).",
    "num_reward_days": "Free membership days attached to the referral, read from the reward's wording.",
    "transaction_id": "Payment that the referral cites, shown even if no such payment is on file.",
    "transaction_status": "State of the cited payment; only Paid can earn a reward.",
    "transaction_at": "When the cited payment was taken, with its club's offset from UTC applied twice.",
    "transaction_location": "Club that took the cited payment.",
    "transaction_type": "What the cited payment bought; only New, a first membership, can earn a reward.",
    "updated_at": "When the referral last changed, on the clock of the referrer's club.",
    "reward_granted_at": "Time of the referral's last reward-log entry, whether or not that entry granted anything.",
    "is_business_logic_valid": "True if the referral passes the reward rules, false if someone should look at it.",
}
_INSTANT_BASIS_DESCRIPTIONS = {
    "transaction_at": "When the cited payment was taken, on the clock of the club that took it."
}

_ROW_ORDER = [
    FILE_ORDER,
    "referral_id",
    "status_order",
    "reward_order",
    "payment_order",
]
_FAN_OUT_KEYS = ["user_referral_status_id", "referral_reward_id", "transaction_id"]


def audit(
    referrals_df: DataFrame,
    tables: Tables,
    options: AuditOptions = DEFAULT_OPTIONS,
    sent: DataFrame | None = None,
) -> DataFrame:
    """Enrich deduplicated, normalized referrals and add verdicts. The result has every report column but the row id."""
    return add_verdict(enrich_referrals(referrals_df, tables, options, sent), options)


def audit_all_referrals(tables: Tables) -> DataFrame:
    """Run ``audit`` on every referral in the source tables."""
    return audit(tables.referrals(), tables, sent=tables.parsed("user_referrals"))


def build_verdict_rows(
    tables: Tables, with_reward_log: bool = False, with_channel: bool = False
) -> DataFrame:
    """Return the report rows with their check flags and verdict, for downstream jobs.

    The default verdict needs neither the reward log nor the leads, so they are read only on request.
    """
    referrals_df = tables.deduplicated("user_referrals")
    if with_reward_log:
        referrals_df = join_reward_log(referrals_df, tables)
    if with_channel:
        referrals_df = add_channel(referrals_df, tables)
    return add_verdict(add_verdict_inputs(referrals_df, tables))


def aggregate_per_referral(verdicts_df: DataFrame, *columns: str) -> DataFrame:
    """Return one row per referral, ``valid`` if all its report rows are. ``columns`` must not be payment columns."""
    return verdicts_df.groupBy("referral_id", *columns).agg(
        bool_and(IS_VALID_COLUMN).alias("valid")
    )


def add_row_ids(
    verdicts_df: DataFrame, *columns: str, first_id: int = DEFAULT_OPTIONS.first_id
) -> DataFrame:
    """Return ``referral_details_id``, a sequential id assigned in file order, followed by the given columns."""
    projected_df = verdicts_df.select(*dict.fromkeys([*columns, *_ROW_ORDER]))
    return add_sequential_id(projected_df, ROW_ID, _ROW_ORDER, start=first_id).select(
        ROW_ID, *columns
    )


def get_content_columns() -> list[str]:
    """Return the report's column names, excluding the row id."""
    return [name for name in REPORT_COLUMNS if name != ROW_ID]


def build_report(
    tables: Tables,
    options: AuditOptions = DEFAULT_OPTIONS,
    only: Column | None = None,
    **further: Column,
) -> DataFrame:
    """Build the report, optionally filtered to referrals matching ``only``. Rows keep their ids from the full report.

    Row ids depend on the joins that can fan out. Those joins run on the referral keys alone, so only narrow rows are
    sorted and materialized. The wide rows are shuffled once. Each column carries its description as a comment, which
    Parquet and catalogs preserve. ``further`` defines extra columns computed from the normalized referrals.
    """
    referrals_df = tables.referrals()
    source_referrals_df = tables.parsed("user_referrals")
    lookup_tables = tables
    if only is not None:
        referrals_df = tables.referrals(only)
        source_referrals_df = tables.normalized("user_referrals").where(only)
        lookup_tables = tables.seen_from(source_referrals_df)
    wide_df = enrichment.join_to_one_lookups(
        referrals_df.withColumns(further), source_referrals_df, lookup_tables
    )
    numbered_df = _number_fan_out_rows(tables, options.first_id, only)
    if enrichment.has_high_payment_fan_out(tables):
        joined_df = lookup_join(numbered_df, wide_df, REFERRAL_KEY, "inner")
    else:
        joined_df = wide_df.join(numbered_df, REFERRAL_KEY)
    localized_df = enrichment.add_reward_granted_at(
        enrichment.convert_to_local_times(joined_df, options), options
    )
    return _add_column_comments(add_verdict(localized_df, options), options, *further)


@scratch_scope()
def referral_report(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    strict: bool = False,
    options: AuditOptions = DEFAULT_OPTIONS,
    reading: InputOptions = DEFAULT_INPUT_OPTIONS,
    in_order: bool = False,
) -> DataFrame:
    """Audit every referral and publish the report as CSV in ``referral_report``.

    A missing table or column fails the run. An unparseable timestamp or unknown time zone is treated as missing or, in
    ``strict`` mode, fails the run before anything is written. ``in_order`` sorts the output by row id at the cost of
    one extra shuffle.
    """
    tables = open_tables(spark, source, reading)
    return publish_report(
        tables, resolve_output_folder(spark, output_dir), strict, options, in_order
    )


@scratch_scope()
def referral_report_from_csv(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    strict: bool = False,
    options: AuditOptions = DEFAULT_OPTIONS,
    reading: InputOptions = DEFAULT_INPUT_OPTIONS,
    in_order: bool = False,
) -> DataFrame:
    """Audit a folder of raw CSV exports and publish the report as CSV.

    Lines that can't be loaded are quarantined in ``rejected_lines`` with their file, position and rejection reason. In
    ``strict`` mode, a rejected line fails the run, as does an unparseable timestamp or unknown time zone.
    """
    csv_load = CsvLoad.of_all_tables(spark, source, reading)
    return publish_loaded_report(
        csv_load, resolve_output_folder(spark, output_dir), strict, options, in_order
    )


def data_dictionary(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Publish each report column's name, type, description and a sample value as CSV in ``data_dictionary``."""
    verdicts_df = audit_all_referrals(Tables(spark, source))
    # Every non-empty report contains the first id, so it can serve as the sample value without numbering the rows.
    report_df = verdicts_df.withColumn(
        ROW_ID, lit(DEFAULT_OPTIONS.first_id).cast("bigint")
    )
    return publish_data_dictionary(report_df, resolve_output_folder(spark, output_dir))


def publish_report(
    tables: Tables,
    output_folder: str,
    strict: bool,
    options: AuditOptions,
    in_order: bool,
) -> DataFrame:
    """Write the report to ``referral_report`` and return it as written."""
    if strict:
        validate_times_and_zones(tables)
    report_df = build_report(tables, options)
    output_df = report_df.orderBy(ROW_ID) if in_order else report_df
    return publish_csv(
        output_df,
        f"{output_folder}/referral_report",
        fraction_digits=tables.reading.fraction_digits,
    )


def publish_loaded_report(
    csv_load: CsvLoad,
    output_folder: str,
    strict: bool,
    options: AuditOptions,
    in_order: bool = False,
) -> DataFrame:
    """Publish the report from a CSV load's accepted lines and write the remaining lines to ``rejected_lines``."""
    if strict:
        csv_load.require_all_accepted()
    report_df = publish_report(
        csv_load.tables(), output_folder, strict, options, in_order
    )
    publish_parquet(csv_load.rejected(), f"{output_folder}/rejected_lines")
    return report_df


def publish_data_dictionary(
    report_df: DataFrame, output_folder: str, options: AuditOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Write a report's data dictionary, one row per column, as a single file in ``data_dictionary``."""
    dictionary_df = (
        describe(_add_column_comments(report_df, options))
        .repartition(1)
        .sortWithinPartitions("position")
    )
    return publish_csv(dictionary_df, f"{output_folder}/data_dictionary")


def _number_fan_out_rows(
    tables: Tables, first_id: int, only: Column | None
) -> DataFrame:
    """Return the row id, ``referral_handle``, status, reward and payment of each selected report row."""
    is_selected = (lit(True) if only is None else only).alias("wanted")
    narrow_df = tables.deduplicated("user_referrals").select(
        FILE_ORDER, "referral_id", *_FAN_OUT_KEYS, is_selected
    )
    narrow_df = enrichment.join_reward(
        enrichment.join_status(narrow_df, tables), tables
    )
    if only is None:
        narrow_df = enrichment.join_payment(narrow_df, tables)
    else:
        # Unselected referrals only affect the numbering, so their payment is needed only if it has multiple rows.
        duplicate_ids_df = (
            tables.raw("paid_transactions")
            .groupBy("transaction_id")
            .count()
            .where(col("count") > 1)
        )
        referenced_ids_df = (
            tables.normalized("user_referrals").where(only).select("transaction_id")
        )
        bloom_filter = BloomFilter(
            referenced_ids_df.union(duplicate_ids_df.drop("count")).dropna()
        )
        with_payment_df = enrichment.join_payment(
            bloom_filter.passing(narrow_df), tables, bloom_filter
        )
        narrow_df = with_payment_df.unionByName(
            bloom_filter.failing(narrow_df), allowMissingColumns=True
        )
    numbered_df = add_sequential_id(
        narrow_df.drop(*_FAN_OUT_KEYS), ROW_ID, _ROW_ORDER, start=first_id
    )
    selected_df = numbered_df.where(col("wanted") & isnotnull(tables.referral_key))
    return selected_df.withColumn(REFERRAL_KEY, tables.handle()).drop(
        *_ROW_ORDER, "wanted"
    )


def _add_column_comments(
    df: DataFrame, options: AuditOptions, *further: str
) -> DataFrame:
    comments = REPORT_COLUMNS | (
        _INSTANT_BASIS_DESCRIPTIONS if options.time_basis == "instant" else {}
    )
    return df.select(
        *(
            col(name).alias(name, metadata={"comment": comment})
            for name, comment in comments.items()
        ),
        *further,
    )
