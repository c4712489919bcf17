"""Streaming alerts that can be corrected by late-arriving rows."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lag,
    lit,
    struct,
)

from vouchmark.functions.numbers import is_true
from vouchmark.functions.times import floor_to_minutes
from vouchmark.operators.joins import salted_join
from vouchmark.sources.store import KeyedTable
from vouchmark.sources.tables import parse_rows
from vouchmark.streaming.job import StreamJob, build_batch_day_filter

SESSION_GAP_MINUTES = 10
MIN_BURST_REFERRALS = 3

_SESSION_GAP = timedelta(minutes=SESSION_GAP_MINUTES)
_REFERRER_DAY_KEYS = ["referrer_id", "day"]


class ReferrerSessions(StreamJob):
    """Alert on bursts: three or more referrals by one member, each within ten minutes of the previous one.

    Referrals in the same ten-minute slot always share a session, so the stream keeps only each slot's first timestamp,
    last timestamp and count. The number of slots per referrer is bounded by the time range, regardless of volume. After
    each batch, only the changed referrer-days are read and sessionized, and the results replace those days' alerts.
    A session near midnight is stored regardless of its size and merged with the adjacent day's session on read.
    """

    inputs = ("user_referrals",)
    key = ("referrer_id", "day", "slot")
    cluster_by = "day"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.alerts = KeyedTable(spark, f"{folder}/alerts", key=_REFERRER_DAY_KEYS)

    def transform(self, referrals: DataFrame) -> DataFrame:
        event_time = col("referral_at")
        slot = floor_to_minutes(event_time, SESSION_GAP_MINUTES)
        return (
            parse_rows(referrals, "user_referrals")
            .select("referral_id", "referrer_id", event_time)
            .dropna()
            .dropDuplicates(["referral_id"])
            .groupBy(
                "referrer_id", event_time.cast("date").alias("day"), slot.alias("slot")
            )
            .agg(
                F.min(event_time).alias("first_at"),
                F.max(event_time).alias("last_at"),
                count("*").alias("referrals"),
            )
        )

    def store(self, label: str, batch: DataFrame) -> None:
        super().store(label, batch)
        changed_keys = self.table.read_newest().select(*_REFERRER_DAY_KEYS)
        day_filter = build_batch_day_filter(changed_keys)
        slots = self.table.read(
            only=lambda df: df.where(day_filter).join(
                changed_keys, _REFERRER_DAY_KEYS, "left_semi"
            )
        )
        near_midnight = (col("first_at") - _SESSION_GAP).cast("date") != (
            col("last_at") + _SESSION_GAP
        ).cast("date")
        self.alerts.add(
            label,
            _sessionize(slots, _REFERRER_DAY_KEYS).where(_is_burst() | near_midnight),
        )

    def result(self) -> DataFrame:
        return _sessionize(self.alerts.read(), ["referrer_id"]).where(_is_burst())


class TransactionReuse(StreamJob):
    """Alert as soon as a second referral references a payment, no matter how long after the first.

    A payment's owner is its first referral in file order. Owners are kept in the streaming state, so no batch has to
    read earlier batches. Each alert identifies a reused payment and its owner, and is upserted when an earlier owner
    arrives. The result lists the non-owner referrals for each alert.
    """

    inputs = ("user_referrals",)
    key = ("transaction_id", "referral_id")

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.alerts = KeyedTable(spark, f"{folder}/alerts", key=["transaction_id"])

    def transform(self, referrals: DataFrame) -> DataFrame:
        """Return one row per payment and referral, plus a rollup row per payment with a null ``referral_id``."""
        reference = struct("row_no", "referral_id", "referrer_id").alias("citation")
        rollup_key = explode(array("referral_id", lit(None))).alias("referral_id")
        return (
            referrals.where(isnotnull("transaction_id"))
            .select("transaction_id", reference, rollup_key)
            .groupBy(*self.key)
            .agg(
                F.min("citation").alias("first"),
                (F.min("citation") < F.max("citation")).alias("reused"),
            )
        )

    def store(self, label: str, batch: DataFrame) -> None:
        super().store(label, batch)
        reused_df = self.table.read_newest().where(
            col("reused") & isnull("referral_id")
        )
        self.alerts.add(
            label, reused_df.select("transaction_id", col("first").alias("owner"))
        )

    def result(self) -> DataFrame:
        references_df = self.table.read(
            only=lambda df: df.where(isnotnull("referral_id"))
        )
        return (
            salted_join(
                references_df,
                self.alerts.read(),
                "transaction_id",
                "inner",
                "referral_id",
            )
            .where(col("referral_id") != col("owner.referral_id"))
            .select(
                "referral_id",
                "transaction_id",
                col("owner.referral_id").alias("owner_referral_id"),
                is_true(col("first.referrer_id") == col("owner.referrer_id")).alias(
                    "same_referrer"
                ),
            )
        )


def _is_burst() -> Column:
    return col("referrals") >= MIN_BURST_REFERRALS


def _sessionize(intervals: DataFrame, keys: list[str]) -> DataFrame:
    """Merge each key's non-overlapping ``first_at, last_at, referrals`` intervals into sessions."""
    window = Window.partitionBy(*keys).orderBy("first_at")
    return (
        intervals.withColumn(
            "opens", col("first_at") - lag("last_at").over(window) > _SESSION_GAP
        )
        .withColumn("session", count_if("opens").over(window))
        .groupBy(*keys, "session")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("referrals").alias("referrals"),
        )
        .drop("session")
    )
