"""Referral versioning and upserts into the table that stores each referral's latest version.

The latest version has the greatest ``updated_at``, with unparseable timestamps treated as oldest. On a tie, an
update takes precedence over the initial load, and a later update over an earlier one. The result is independent of
processing order, which makes replays and restarts idempotent.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, coalesce, col, isnull, lit, max_by, struct

from vouchmark.operators.reduce import row_hash
from vouchmark.sources.schemas import ROW_NUMBER, TABLES
from vouchmark.sources.store import KeyedTable
from vouchmark.sources.tables import Source, Tables
from vouchmark.workspace import (
    materialize_partitioned,
    resolve_output_folder,
    scratch_scope,
)

# ``update_no`` is an update's row number, or null for rows from the initial load. Nulls sort first.
VERSION_COLUMNS = ("updated_at", "update_no")

_UNDATED_LABEL = "undated"


def get_initial_versions(tables: Tables) -> DataFrame:
    """Return the parsed rows of the initial load, aligned with the update schema."""
    return tables.parsed("user_referrals").withColumns(
        {"export_date": lit(None).cast("date"), "update_no": lit(None).cast("bigint")}
    )


def get_update_versions(tables: Tables) -> DataFrame:
    """Return the parsed rows of the daily exports."""
    return tables.parsed("referral_updates").withColumn("update_no", col(ROW_NUMBER))


def get_latest_versions(versions_df: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Return the full latest record for each referral, optionally also grouped by the ``per`` columns."""
    group_keys = ["referral_id", *per]
    payload = struct(*(name for name in versions_df.columns if name not in group_keys))
    return (
        versions_df.groupBy(*group_keys)
        .agg(max_by(payload, struct(*VERSION_COLUMNS)).alias("winner"))
        .select(*group_keys, "winner.*")
    )


def get_superseding_updates(updates_df: DataFrame, current_df: DataFrame) -> DataFrame:
    """Return the latest update for each referral that is missing from ``current_df`` or has an older version there."""
    current_versions_df = current_df.select(
        col("referral_id").alias("held_id"),
        struct(*VERSION_COLUMNS).alias("held_version"),
    )
    is_stale = (col("referral_id") == col("held_id")) & (
        struct(*VERSION_COLUMNS) <= col("held_version")
    )
    return get_latest_versions(updates_df).join(
        current_versions_df.distinct(), is_stale, "left_anti"
    )


def referral_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the keyed table that stores the latest version of each referral."""
    return KeyedTable(
        spark,
        f"{output_dir}/referral_table",
        key=["referral_id"],
        version=VERSION_COLUMNS,
    )


def find_pending_exports(
    tables: Tables, applied_labels: Collection[str]
) -> dict[str, str]:
    """Map each export day to its batch label, in date order, excluding labels in ``applied_labels``.

    A label includes a fingerprint of the day's distinct rows. Duplicated or reordered rows leave it unchanged, while
    any new or modified row changes it.
    """
    raw_df = tables.raw("referral_updates")
    hashes_df = raw_df.select(
        export_day().alias("day"), row_hash(raw_df.columns).alias("content")
    ).distinct()
    daily_fingerprints = (
        hashes_df.groupBy("day").agg(F.hex(bit_xor("content"))).collect()
    )
    return {
        day: label
        for day, fingerprint in sorted(daily_fingerprints)
        if (label := f"export-{day}-{fingerprint}") not in applied_labels
    }


def export_day() -> Column:
    """Return an update's export date as a string, or ``undated`` if it is null."""
    return coalesce(col("export_date").cast("string"), lit(_UNDATED_LABEL))


def get_updates_for_days(tables: Tables, days: Collection[str]) -> DataFrame:
    """Return the updates for the given export days. The filter is pushed down, so date partitions are pruned."""
    dates = [lit(day).cast("date") for day in days if day != _UNDATED_LABEL]
    date_filter = col("export_date").isin(dates) | isnull("export_date") & (
        _UNDATED_LABEL in days
    )
    return get_update_versions(tables).where(date_filter)


@scratch_scope()
def referral_upsert(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Upsert the daily referral exports, one day at a time, into the stored table ``referral_table``.

    Each upsert writes only that day's latest versions. A rerun on the same folder processes only new or changed
    days, so the job resumes after an interruption and picks up new exports. Regardless of how many days are pending,
    the updates are scanned twice: once to find those days and once to deduplicate their rows.
    """
    tables = Tables(spark, source)
    target_table = referral_table(spark, resolve_output_folder(spark, output_dir))
    target_table.add("load", get_latest_versions(get_initial_versions(tables)))
    if pending_exports := find_pending_exports(tables, target_table.labels()):
        daily_latest_df = get_latest_versions(
            get_updates_for_days(tables, pending_exports).withColumn(
                "day", export_day()
            ),
            per=["day"],
        )
        read_partition = materialize_partitioned(
            daily_latest_df.hint("rebalance", "day"), "day"
        )
        for day, label in pending_exports.items():
            target_table.add(label, read_partition(day))
    return target_table.read().select(*TABLES["referral_updates"].exported_columns)
