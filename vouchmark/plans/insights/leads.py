"""Sales lead stage transitions and conversion rates for referred and unreferred leads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    try_divide,
)

from vouchmark.functions.times import HOUR_MS, millis_between
from vouchmark.operators.ordered import OrderedRows, last_before
from vouchmark.plans.audit.snapshots import get_latest_leads
from vouchmark.sources.tables import Source, Tables


def lead_stage_transitions(spark: SparkSession, source: Source) -> DataFrame:
    """Count lead transitions between sales stages, with the mean time spent in the previous stage."""
    lead_events = (
        Tables(spark, source)
        .distinct("lead_log", "lead_id", "current_status", "created_at")
        .dropna()
    )
    status = col("current_status")
    created_at = col("created_at")
    status_changes = (
        OrderedRows.of(lead_events, keys=["lead_id"], order=["created_at", "id"])
        .scan(from_status=last_before(status))
        .where(~status.eqNullSafe(col("from_status")))
        .scan(entered_at=last_before(created_at))
    )
    return (
        status_changes.rows.where(isnotnull("from_status"))
        .groupBy("from_status", status.alias("to_status"))
        .agg(
            count("*").alias("moves"),
            count_distinct("lead_id").alias("leads"),
            (avg(millis_between(col("entered_at"), created_at)) / HOUR_MS).alias(
                "mean_hours"
            ),
        )
        .withColumn(
            "share",
            col("moves") / F.sum("moves").over(Window.partitionBy("from_status")),
        )
    )


def referred_lead_conversion(spark: SparkSession, source: Source) -> DataFrame:
    """Compare the win rates of referred and unreferred leads, per club and source category."""
    tables = Tables(spark, source)
    referees = tables.raw("user_referrals").select("referee_id").distinct()
    won_count, lost_count = (
        count_if(col("current_status") == outcome) for outcome in ("Won", "Lost")
    )
    return (
        get_latest_leads(tables.parsed("lead_log"))
        .join(referees, col("lead_id") == col("referee_id"), "left")
        .groupBy(
            "preferred_location",
            "source_category",
            isnotnull("referee_id").alias("referred"),
        )
        .agg(
            count("*").alias("leads"),
            won_count.alias("won"),
            lost_count.alias("lost"),
            try_divide(won_count, won_count + lost_count).alias("win_rate"),
        )
    )
