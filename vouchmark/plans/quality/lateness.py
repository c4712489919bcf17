"""Detection of late-arriving rows, whose file order differs from their event-time order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, isnotnull, lit, when

from vouchmark.functions.times import DAY_MS, HOUR_MS, MINUTE_MS, millis_between
from vouchmark.operators.ordered import max_before, add_running_measures
from vouchmark.operators.reshape import union_all
from vouchmark.sources.schemas import SOURCE_TABLES
from vouchmark.sources.tables import FILE_ORDER, Source, Tables

EVENT_TABLES = ("user_referrals", "paid_transactions", "user_referral_logs")

# Inclusive upper bound of each lag band, in milliseconds.
LAG_BANDS = {
    "in_order": 0,
    "minute": MINUTE_MS,
    "hour": HOUR_MS,
    "day": DAY_MS,
    "week": 7 * DAY_MS,
}


def late_row_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Count each export's rows by their lag behind the maximum preceding event time, to help choose a watermark."""
    tables = Tables(spark, source)

    def select_events(table_name: str) -> DataFrame:
        time_column = SOURCE_TABLES[table_name].main_time
        df = tables.distinct(table_name, FILE_ORDER, time_column).where(
            isnotnull(time_column)
        )
        return df.select(
            lit(table_name).alias("table_name"),
            FILE_ORDER,
            col(time_column).alias("time"),
        )

    # Break file-order ties by ascending event time, so tied rows can't make each other look late.
    with_running_max = add_running_measures(
        union_all(map(select_events, EVENT_TABLES)),
        ["table_name"],
        [FILE_ORDER, "time"],
        newest=max_before(col("time")),
    )
    lag = col("lag_ms")
    band = coalesce(
        *(when(lag <= limit, name) for name, limit in LAG_BANDS.items()), lit("longer")
    )
    return (
        with_running_max.withColumn(
            "lag_ms", greatest(millis_between(col("time"), col("newest")), lit(0))
        )
        .groupBy("table_name", band.alias("band"))
        .agg(count("*").alias("row_count"), F.max(lag).alias("max_lag_ms"))
    )


def late_reward_logs(spark: SparkSession, source: Source) -> DataFrame:
    """Find reward log entries that arrived after a newer entry for the same referral, making its timestamp stale."""
    entries = (
        Tables(spark, source)
        .distinct("user_referral_logs", "user_referral_id", "created_at")
        .dropna()
    )
    event_time = col("created_at")
    previous_max_time = col("newest_before")
    with_running_max = add_running_measures(
        entries, ["user_referral_id"], ["id"], newest_before=max_before(event_time)
    )
    return with_running_max.where(event_time < previous_max_time).withColumn(
        "late_ms", millis_between(event_time, previous_max_time)
    )
