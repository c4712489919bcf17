"""Detect referrals that failed the audit and were edited until they passed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count

from vouchmark.functions.numbers import is_true
from vouchmark.operators.ordered import count_before, max_before, add_running_measures
from vouchmark.operators.reduce import row_hash
from vouchmark.plans.audit.enrichment import add_verdict_inputs
from vouchmark.plans.audit.verdicts import IS_VALID_COLUMN, add_verdict
from vouchmark.plans.upkeep.versions import (
    VERSION_COLUMNS,
    get_initial_versions,
    get_update_versions,
)
from vouchmark.sources.schemas import TABLES
from vouchmark.sources.tables import (
    FILE_ORDER,
    BatchTables,
    Source,
    Tables,
    title_case_columns,
)
from vouchmark.workspace import materialize

_OUTPUT_COLUMNS = ["copies", "referral_status", "num_reward_days", "transaction_id"]


class _VersionTables(BatchTables):
    """Batch tables that partition joins by version, to avoid skew from heavily edited referrals."""

    referral_key = FILE_ORDER


def referral_version_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Audit every version of every referral to flag those that failed and were edited until they passed.

    Initial-load and export rows that are identical after cleaning are deduplicated into one version and counted in
    ``copies``. Versions are numbered from oldest to latest and audited independently. ``passed_after_edit`` is true
    when all of a version's report rows are valid and an earlier version has at least one invalid row.
    """
    versions_df = materialize(_deduplicate_versions(Tables(spark, source)))
    with_utc_df = versions_df.withColumn("updated_at_utc", col("updated_at"))
    audited_df = add_verdict(
        add_verdict_inputs(with_utc_df, _VersionTables(spark, source, versions_df))
    )
    verdicts_df = audited_df.groupBy(
        "referral_id",
        col("updated_at_utc").alias("updated_at"),
        "update_no",
        FILE_ORDER,
        *_OUTPUT_COLUMNS,
    ).agg(count("*").alias("report_rows"), bool_and(IS_VALID_COLUMN).alias("is_valid"))
    running_measures = {
        "earlier": count_before(),
        "failed_before": max_before(~col("is_valid")),
    }
    return add_running_measures(
        materialize(verdicts_df),
        ["referral_id"],
        [*VERSION_COLUMNS, FILE_ORDER],
        **running_measures,
    ).select(
        "referral_id",
        (col("earlier") + 1).alias("version_no"),
        *("updated_at", *_OUTPUT_COLUMNS, "report_rows", "is_valid"),
        (col("is_valid") & is_true(col("failed_before"))).alias("passed_after_edit"),
    )


def _deduplicate_versions(tables: Tables) -> DataFrame:
    """Deduplicate versions, using a content hash as the file order since the two tables number rows independently."""
    content_columns = list(TABLES["user_referrals"].exported_columns)
    combined_df = title_case_columns(
        get_initial_versions(tables).unionByName(get_update_versions(tables)),
        "user_referrals",
    )
    versions_df = combined_df.groupBy(*content_columns).agg(
        count("*").alias("copies"), F.max("update_no").alias("update_no")
    )
    return versions_df.withColumn(FILE_ORDER, row_hash(content_columns))
