"""Publish the report partitioned by month, as ``report_by_month/referral_month=<yyyy-MM>``."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_overlap,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    xxhash64,
)

from vouchmark.functions.times import month_label
from vouchmark.plans.audit.options import DEFAULT_OPTIONS, AuditOptions
from vouchmark.plans.audit.report import ROW_ID, build_report
from vouchmark.plans.audit.verdicts import IS_VALID_COLUMN
from vouchmark.sources.files import Location
from vouchmark.sources.sinks import publish_parquet
from vouchmark.sources.tables import Source, Tables
from vouchmark.workspace import compressed_writer, resolve_output_folder, scratch_scope

MONTH_COLUMN = "referral_month"
UNKNOWN_MONTH = "unknown"


def list_complete_months(spark: SparkSession, folder: str) -> list[str]:
    """Return the months whose partitions are marked complete."""
    names = Location(spark, folder).complete_children()
    return [
        name.removeprefix(f"{MONTH_COLUMN}=")
        for name in names
        if name.startswith(f"{MONTH_COLUMN}=")
    ]


def publish_months(
    report_df: DataFrame,
    folder: str,
    months: Sequence[str] | None = None,
    redo: bool = False,
) -> list[str]:
    """Write the selected month partitions (default: all) in one pass and return the months written.

    Complete months are skipped unless ``redo`` is set. Each partition is fully overwritten and then marked complete,
    so an interrupted run leaves it either complete or pending a rewrite. Other partitions are left untouched.
    """
    spark = report_df.sparkSession
    output_df, complete_months = report_df.withColumn(
        MONTH_COLUMN, _month_partition_value(col("referral_at"))
    ), list_complete_months(spark, folder)
    if months is not None:
        output_df = output_df.where(col(MONTH_COLUMN).isin(list(months)))
        complete_months = [month for month in complete_months if month in months]
    if not redo:
        output_df = output_df.where(~col(MONTH_COLUMN).isin(complete_months))
    observation = Observation()
    writer = compressed_writer(
        output_df.observe(observation, collect_set(MONTH_COLUMN).alias("months"))
    ).partitionBy(MONTH_COLUMN)
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(folder)
    # Dynamic partition overwrite skips reprocessed months that are now empty, so clear their stale rows explicitly.
    emptied_months = [
        month
        for month in complete_months
        if redo and month not in observation.get["months"]
    ]
    for month in emptied_months:
        publish_parquet(report_df.limit(0), f"{folder}/{MONTH_COLUMN}={month}")
    written_months = sorted([*observation.get["months"], *emptied_months])
    for month in written_months:
        Location(spark, f"{folder}/{MONTH_COLUMN}={month}").mark_complete()
    return written_months


def compute_month_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return row counts and ID ranges for each complete month partition."""
    schema = f"{ROW_ID} bigint, referral_id string, {IS_VALID_COLUMN} boolean, {MONTH_COLUMN} string"
    return (
        spark.read.schema(schema)
        .parquet(folder)
        .where(col(MONTH_COLUMN).isin(list_complete_months(spark, folder)))
        .groupBy(MONTH_COLUMN)
        .agg(
            count("*").alias("report_rows"),
            count_distinct("referral_id").alias("referrals"),
            count_if(~col(IS_VALID_COLUMN)).alias("invalid_rows"),
            F.min(ROW_ID).alias("min_details_id"),
            F.max(ROW_ID).alias("max_details_id"),
        )
    )


@scratch_scope()
def report_monthly_backfill(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    months: Sequence[str] | None = None,
    redo: bool = False,
    options: AuditOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Backfill the report by month, so an interrupted run can resume and a single month can be reprocessed.

    Row IDs match those in the full report, but only referrals in or near the pending months are audited. The audit
    is skipped if no month is pending. Returns statistics for every complete month.
    """
    folder = f"{resolve_output_folder(spark, output_dir)}/report_by_month"
    tables = Tables(spark, source)
    complete_months = list_complete_months(spark, folder)
    empty_months_file = Location(spark, f"{folder}/_found_empty.txt")
    # A month that produced no rows is reprocessed only when the fingerprint of its candidate referrals changes.
    referrals_by_month = (
        tables.parsed("user_referrals")
        .withColumn(MONTH_COLUMN, explode(_candidate_months()))
        .groupBy(MONTH_COLUMN)
    )
    fingerprints = referrals_by_month.agg(
        F.sum(xxhash64("referral_at", "referrer_id").cast("decimal(38)"))
    ).collect()
    month_labels, empty_labels = {
        month: f"{month}:{fingerprint}" for month, fingerprint in fingerprints
    }, empty_months_file.read_text().split()
    unprocessed_months = [
        month
        for month in month_labels
        if month not in complete_months and month_labels[month] not in empty_labels
    ]
    pending_months = [
        month
        for month in ({*month_labels, *complete_months} if redo else unprocessed_months)
        if months is None or month in months
    ]
    if pending_months:
        report_df = build_report(
            tables,
            options,
            only=arrays_overlap(_candidate_months(), lit(pending_months)),
        )
        written_months = publish_months(report_df, folder, pending_months, redo)
        empty_labels += [
            month_labels[month]
            for month in pending_months
            if month not in written_months
        ]
    empty_months_file.write_text("\n".join(sorted(set(empty_labels))))
    return compute_month_stats(spark, folder)


def _candidate_months() -> Column:
    """Return the months that the UTC ``referral_at`` could fall in after conversion to any time zone."""
    return array_distinct(
        array(
            *(
                _month_partition_value(col("referral_at") + timedelta(days=days))
                for days in (-1, 1)
            )
        )
    )


def _month_partition_value(timestamp: Column) -> Column:
    return coalesce(month_label(timestamp), lit(UNKNOWN_MONTH))
