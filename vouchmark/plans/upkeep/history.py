"""Slowly changing dimension (SCD Type 2) history for referrals and members."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    max_by,
    struct,
)

from vouchmark.operators.ordered import (
    OrderedRows,
    count_before,
    first_after,
    last_before,
    sum_before,
)
from vouchmark.plans.upkeep.versions import (
    VERSION_COLUMNS,
    get_initial_versions,
    get_update_versions,
)
from vouchmark.sources.sinks import publish_parquet
from vouchmark.sources.tables import Source, Tables
from vouchmark.workspace import resolve_output_folder, scratch_scope

TRACKED_MEMBER_COLUMNS = ("homeclub", "membership_expired_date", "is_deleted")


@scratch_scope()
def referral_status_history(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Write the validity periods of each referral's status and reward to ``referral_status_history``.

    Versions are ordered by ``updated_at``, so late-arriving ones are sequenced correctly. Versions with a null
    ``updated_at`` are dropped.
    """
    tables = Tables(spark, source)
    state = col("state")
    updated_at = col("updated_at")
    versions_df = (
        get_initial_versions(tables)
        .unionByName(get_update_versions(tables))
        .where(updated_at.isNotNull())
        .groupBy("referral_id", "updated_at")
        .agg(
            max_by(
                struct("user_referral_status_id", "referral_reward_id"),
                struct(*VERSION_COLUMNS),
            ).alias("state")
        )
    )
    state_changes = (
        OrderedRows.of(versions_df, keys=["referral_id"], order=["updated_at"])
        .scan(previous=last_before(state))
        .where(~state.eqNullSafe(col("previous")))
        .scan(earlier=count_before(), valid_to=first_after(updated_at))
    )
    periods_df = state_changes.rows.select(
        "referral_id",
        (col("earlier") + 1).alias("period_no"),
        "state.*",
        updated_at.alias("valid_from"),
        "valid_to",
    )
    return publish_parquet(
        periods_df,
        f"{resolve_output_folder(spark, output_dir)}/referral_status_history",
    )


def member_history(spark: SparkSession, source: Source) -> DataFrame:
    """Collapse the largely redundant member log into one version per change of club, expiry date or deletion flag.

    A null in the log means "unchanged", so it is forward-filled with the member's last non-null value.
    """
    log_df = (
        Tables(spark, source)
        .distinct("user_logs", "user_id", *TRACKED_MEMBER_COLUMNS)
        .where(isnotnull("user_id"))
        .withColumn(
            "membership_expired_date", col("membership_expired_date").cast("date")
        )
    )
    previous_values = {
        f"earlier_{name}": last_before(col(name))
        for name in ("id", *TRACKED_MEMBER_COLUMNS)
    }
    previous_state = struct(
        *(col(f"earlier_{name}").alias(name) for name in TRACKED_MEMBER_COLUMNS)
    )
    current_state = struct(
        *(
            coalesce(name, f"earlier_{name}").alias(name)
            for name in TRACKED_MEMBER_COLUMNS
        )
    )
    versioned_log = (
        OrderedRows.of(log_df, keys=["user_id"], order=["id"])
        .scan(**previous_values, later_id=first_after(col("id")))
        .with_columns(
            state=current_state,
            opens=(isnull("earlier_id") | (current_state != previous_state)).cast(
                "int"
            ),
        )
        .scan(opened=sum_before(col("opens")))
        .with_columns(version_no=col("opened") + col("opens"))
    )
    return (
        versioned_log.rows.select("user_id", "version_no", "state.*", "id", "later_id")
        .groupBy("user_id", "version_no", *TRACKED_MEMBER_COLUMNS)
        .agg(
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
            count("*").alias("log_rows"),
            bool_or(isnull("later_id")).alias("is_current"),
        )
    )
