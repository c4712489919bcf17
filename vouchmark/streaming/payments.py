"""Match a stream of referrals with a stream of payments."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, lit

from vouchmark.operators.joins import salted_join
from vouchmark.plans.audit.cleaning import is_paid
from vouchmark.sources.store import AppendTable
from vouchmark.sources.tables import parse_rows
from vouchmark.streaming.job import StreamJob, build_batch_day_filter

PAYMENT_WINDOW = timedelta(days=30)


class PaymentMatch(StreamJob):
    """Match referrals with completed payments that follow within thirty days, regardless of arrival order.

    The stream only deduplicates and stores both row types; payments are the rows with a null ``referral_id``. Each
    batch is then joined with the stored rows for the days within its payment window. Unlike a stream-stream join, this
    batch join can split a skewed payment id across as many tasks as needed.
    """

    inputs = ("user_referrals", "paid_transactions")
    cluster_by = "day"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.matches = AppendTable(spark, f"{folder}/matches")

    def transform(self, referrals: DataFrame, payments: DataFrame) -> DataFrame:
        referral_events = parse_rows(referrals, "user_referrals").selectExpr(
            "referral_id", "transaction_id", "referral_at AS at"
        )
        payment_events = parse_rows(payments, "paid_transactions").where(is_paid())
        payment_events = payment_events.selectExpr(
            "transaction_id", "transaction_at AS at"
        )
        events = referral_events.dropna().unionByName(
            payment_events.dropna(), allowMissingColumns=True
        )
        return events.distinct().withColumn("day", col("at").cast("date"))

    def store(self, label: str, batch: DataFrame) -> None:
        super().store(label, batch.withColumn("arrived_in", lit(label)))
        new_df = self.table.read_newest()
        in_window_df = self.table.read().where(
            build_batch_day_filter(new_df, PAYMENT_WINDOW.days, PAYMENT_WINDOW.days)
        )
        previous_df = in_window_df.where(col("arrived_in") != label)
        self.matches.add(
            label,
            _matches(new_df, in_window_df).unionByName(_matches(previous_df, new_df)),
        )

    def result(self) -> DataFrame:
        """Return one row per referral and matching payment timestamp, plus one row per unmatched referral."""
        matched_df = self.matches.read().withColumn("matched", lit(True))
        matched_ids = matched_df.select("referral_id").distinct()
        unmatched_df = _select_referrals(self.table.read()).join(
            matched_ids, "referral_id", "left_anti"
        )
        return matched_df.unionByName(
            unmatched_df.withColumn("matched", lit(False)), allowMissingColumns=True
        )

    def overdue(self, now_utc: datetime) -> DataFrame:
        """Return the referrals whose thirty-day window has expired without a matching payment."""
        cutoff = lit((now_utc - PAYMENT_WINDOW).isoformat()).cast("timestamp_ntz")
        return self.result().where(~col("matched") & (col("referral_at") < cutoff))


def _select_referrals(events: DataFrame) -> DataFrame:
    return events.where(isnotnull("referral_id")).selectExpr(
        "referral_id", "transaction_id", "at AS referral_at"
    )


def _matches(referral_source: DataFrame, payment_source: DataFrame) -> DataFrame:
    payments = payment_source.where(isnull("referral_id")).selectExpr(
        "transaction_id", "at AS transaction_at"
    )
    referral_at = col("referral_at")
    paid_at = col("transaction_at")
    joined_df = salted_join(
        _select_referrals(referral_source),
        payments,
        "transaction_id",
        "inner",
        "referral_id",
    )
    return joined_df.where(
        (paid_at > referral_at) & (paid_at <= referral_at + PAYMENT_WINDOW)
    )
