"""Incrementally refresh the report from the daily exports, auditing only changed referrals."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct, when

from vouchmark.operators.joins import lookup_join
from vouchmark.operators.sieve import BloomFilter
from vouchmark.plans.audit.enrichment import add_verdict_inputs
from vouchmark.plans.audit.options import DEFAULT_OPTIONS, AuditOptions
from vouchmark.plans.audit.report import (
    REPORT_COLUMNS,
    ROW_ID,
    audit,
    build_report,
    get_content_columns,
    add_row_ids,
)
from vouchmark.plans.audit.verdicts import IS_VALID_COLUMN, add_verdict
from vouchmark.plans.upkeep.versions import (
    VERSION_COLUMNS,
    get_initial_versions,
    find_pending_exports,
    get_superseding_updates,
    get_update_versions,
    get_updates_for_days,
)
from vouchmark.sources.files import Location
from vouchmark.sources.store import KeyedTable
from vouchmark.sources.tables import BatchTables, Source, Tables, title_case_columns
from vouchmark.workspace import (
    materialize,
    materialize_with_count,
    resolve_output_folder,
    scratch_scope,
)


@scratch_scope()
def report_incremental_refresh(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    options: AuditOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Maintain the report in the stored table ``report_table`` by applying referral exports incrementally.

    The first run writes the full report. Every run then reads the exports not yet listed in ``report_exports.txt``,
    audits the referrals that have a newer version than the stored one, and replaces all their rows in one batch with
    new IDs. Other rows keep their IDs and are never shuffled. An interrupted run commits nothing, and reruns are
    idempotent.
    """
    tables = Tables(spark, source)
    folder = resolve_output_folder(spark, output_dir)
    report_table = KeyedTable(spark, f"{folder}/report_table", key=["referral_id"])
    checkpoint_file = Location(spark, f"{folder}/report_exports.txt")
    applied_labels = (
        checkpoint_file.read_text().split() if report_table.labels() else []
    )
    if not report_table.labels():
        version = struct("updated_at", lit(None).cast("bigint").alias("update_no"))
        report_table.add("load", build_report(tables, options, version=version))

    if pending_exports := find_pending_exports(tables, applied_labels):
        updates_df = get_updates_for_days(tables, pending_exports)
        existing_df = report_table.read(
            only=BloomFilter(updates_df.select("referral_id")).passing
        )
        changed_df, changed_count = materialize_with_count(
            get_superseding_updates(
                updates_df, existing_df.select("referral_id", "version.*")
            )
        )
        if changed_count:
            next_id = (
                report_table.read_newest().agg(F.max(ROW_ID) + 1).first()[0]
                or options.first_id
            )
            refreshed_df = _build_report_rows(
                changed_df,
                BatchTables(spark, source, changed_df),
                replace(options, first_id=next_id),
            )
            report_table.add(f"refresh-{next_id}", refreshed_df)
        checkpoint_file.write_text(
            "\n".join([*applied_labels, *pending_exports.values()])
        )
    return report_table.read().select(*REPORT_COLUMNS)


def report_verdict_changes(spark: SparkSession, source: Source) -> DataFrame:
    """Return the referrals that the exports added, and those whose status, reward or verdict they changed.

    Only updated referrals are audited, with their old and new versions processed in a single pass.
    """
    tables = Tables(spark, source)
    initial_df = get_initial_versions(tables)
    new_df = materialize(
        get_superseding_updates(get_update_versions(tables), initial_df)
    )
    old_df = lookup_join(
        initial_df, new_df.select("referral_id"), "referral_id", "left_semi"
    )
    combined_df = materialize(
        old_df.dropDuplicates(["referral_id"]).unionByName(new_df)
    )
    audited_df = add_verdict(
        add_verdict_inputs(combined_df, BatchTables(spark, source, combined_df))
    )

    side_filters = {"old": isnull("update_no"), "new": isnotnull("update_no")}
    # Status and reward days are constant within a version. The min of the verdicts is true only if all rows are valid.
    compared_columns = {
        "status": "referral_status",
        "reward_days": "num_reward_days",
        "valid": IS_VALID_COLUMN,
    }
    comparison_df = audited_df.groupBy("referral_id").agg(
        *(
            F.min(when(side_filter, col(column))).alias(f"{side}_{name}")
            for name, column in compared_columns.items()
            for side, side_filter in side_filters.items()
        )
    )
    old_state, new_state = (
        struct(*(col(f"{side}_{name}").alias(name) for name in compared_columns))
        for side in side_filters
    )
    change_type = (
        when(isnull("old_valid"), "added")
        .when(col("old_valid") & ~col("new_valid"), "became_invalid")
        .when(~col("old_valid") & col("new_valid"), "became_valid")
        .otherwise("edited")
    )
    return comparison_df.where(old_state != new_state).select(
        "referral_id", change_type.alias("change"), *comparison_df.columns[1:]
    )


def _build_report_rows(
    versions_df: DataFrame, tables: Tables, options: AuditOptions
) -> DataFrame:
    """Build report rows with row IDs, each tagged with the ``version`` of its source referral."""
    referrals_df = title_case_columns(versions_df, "user_referrals").withColumn(
        "version", struct(*VERSION_COLUMNS)
    )
    return add_row_ids(
        audit(referrals_df, tables, options),
        *get_content_columns(),
        "version",
        first_id=options.first_id,
    )
