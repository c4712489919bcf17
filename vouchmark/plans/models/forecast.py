"""Multi-week forecast of daily referrals per club."""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    date_diff,
    explode,
    get,
    isnotnull,
    lit,
    sequence,
    upper,
    zeroifnull,
)

from vouchmark.functions.numbers import total
from vouchmark.plans.audit.snapshots import get_referrer_clubs
from vouchmark.sources.tables import Source, Tables
from vouchmark.workspace import materialize

_DAYS_PER_WEEK = 7
# Half-life of the exponentially decaying observation weights used to fit the trend.
_TREND_HALF_LIFE_DAYS = 120
# Smoothing prior: a club's weekday share gets 50% weight once the chain has this many referrals on that weekday.
_WEEKDAY_PRIOR = 20_000


def club_referral_forecast(
    spark: SparkSession,
    source: Source,
    learn_from: str = "2025-01-01",
    forecast_from: str = "2025-12-04",
    horizon: int = 28,
) -> DataFrame:
    """Forecast each club's referrals per UTC day, alongside the actual count and a daily-mean baseline.

    Small clubs are too noisy to model individually, so the forecast is top-down. The chain-wide total is modelled
    as a trend times weekly seasonality, then allocated to clubs by their smoothed historical share of each weekday.
    """
    tables = Tables(spark, source)
    start_date = lit(learn_from).cast("date")
    train_days = (
        date.fromisoformat(forecast_from) - date.fromisoformat(learn_from)
    ).days
    if train_days < 2 * _DAYS_PER_WEEK:
        raise ValueError("The forecast needs at least two weeks to learn from.")
    day, count = col("day"), col("count")
    referrals = tables.distinct("user_referrals", "referrer_id", "referral_at")
    daily_counts = materialize(
        tables.join_to_referrals(
            referrals, get_referrer_clubs(tables), "referrer_id", "inner"
        )
        .select(
            upper("homeclub").alias("club"),
            date_diff(col("referral_at").cast("date"), start_date).alias("day"),
        )
        .where(isnotnull("club") & day.between(0, train_days + horizon - 1))
        .groupBy("club", "day")
        .count()
    )

    train_counts = daily_counts.where(day < train_days)
    totals_by_day = dict(train_counts.groupBy(day).sum("count").collect())
    chain_totals = np.array(
        [totals_by_day.get(i, 0) for i in range(train_days)], dtype=float
    )
    chain_forecast = get(
        lit(extrapolate(chain_totals, horizon).tolist()), day - train_days
    )
    chain_weekday_total = get(
        lit(
            [
                float(chain_totals[i::_DAYS_PER_WEEK].sum())
                for i in range(_DAYS_PER_WEEK)
            ]
        ),
        day % _DAYS_PER_WEEK,
    )

    weekday_totals = array(
        *(total(count, day % _DAYS_PER_WEEK == i) for i in range(_DAYS_PER_WEEK))
    )
    club_totals = train_counts.groupBy("club").agg(
        F.sum(count).alias("referrals"), weekday_totals.alias("weekdays")
    )
    overall_share = col("referrals") / max(float(chain_totals.sum()), 1.0)
    smoothed_share = (
        get("weekdays", day % _DAYS_PER_WEEK) + _WEEKDAY_PRIOR * overall_share
    ) / (chain_weekday_total + _WEEKDAY_PRIOR)
    return (
        club_totals.withColumn(
            "day", explode(sequence(lit(train_days), lit(train_days + horizon - 1)))
        )
        .join(daily_counts, ["club", "day"], "left")
        .select(
            "club",
            date_add(start_date, day).alias("referral_day"),
            zeroifnull(count).alias("actual"),
            (col("referrals") / train_days).alias("baseline"),
            (chain_forecast * smoothed_share).alias("forecast"),
        )
    )


def extrapolate(daily_counts: np.ndarray, horizon: int) -> np.ndarray:
    """Forecast a daily series as a linear trend times weekly seasonality, fitted by recency-weighted least squares."""
    if not daily_counts.any():
        return np.zeros(horizon)
    days = np.arange(len(daily_counts) + horizon)
    seasonality = np.array(
        [daily_counts[i::_DAYS_PER_WEEK].mean() for i in range(_DAYS_PER_WEEK)]
    )[days % _DAYS_PER_WEEK]
    design_matrix = np.column_stack([seasonality, seasonality * days])
    x_train = design_matrix[: len(daily_counts)]
    x_future = design_matrix[len(daily_counts) :]
    sqrt_weights = 0.5 ** (
        days[: len(daily_counts)][::-1] / (2 * _TREND_HALF_LIFE_DAYS)
    )
    coefficients = np.linalg.lstsq(
        x_train * sqrt_weights[:, None], daily_counts * sqrt_weights, rcond=None
    )[0]
    return np.maximum(x_future @ coefficients, 0.0)
