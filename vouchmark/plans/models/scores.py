"""Scoring models that help staff prioritize referrals and referrers."""

from __future__ import annotations

from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, log, lower, trim, when, zeroifnull

from vouchmark.functions.numbers import is_true
from vouchmark.functions.text import normalize_club_name
from vouchmark.plans.audit.enrichment import join_status
from vouchmark.plans.audit.snapshots import get_referrer_clubs, get_review_labels
from vouchmark.plans.audit.verdicts import STATUS_FAILED, STATUS_SUCCESSFUL
from vouchmark.plans.models.classifier import (
    HOLD_OUT_FROM,
    is_held_out,
    train_and_score,
)
from vouchmark.plans.models.signals import (
    CONTEXT_FEATURES,
    RISK_SIGNALS,
    build_referral_signals,
)
from vouchmark.sources.tables import Source, Tables
from vouchmark.workspace import resolve_output_folder

# Additive smoothing: the pseudo-count added to each referrer's successes and failures.
_REFERRER_HISTORY_PRIOR = 3


def fraud_score_model(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    hold_out_from: str = HOLD_OUT_FROM,
) -> DataFrame:
    """Train a classifier on staff review labels and score every referral with a fraud probability.

    The model and its holdout metrics are saved to ``fraud_score``.
    """
    tables = Tables(spark, source)
    examples = (
        build_referral_signals(tables)
        .join(get_review_labels(tables), "referral_id", "left")
        .withColumn("held_out", is_held_out("made_at", hold_out_from))
    )
    assembler = VectorAssembler(
        inputCols=[*RISK_SIGNALS, *CONTEXT_FEATURES], outputCol="features"
    )
    return train_and_score(
        examples,
        assembler,
        "fraud_score",
        f"{resolve_output_folder(spark, output_dir)}/fraud_score",
    )


def referral_success_model(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    hold_out_from: str = HOLD_OUT_FROM,
) -> DataFrame:
    """Predict referral success from source, club and referrer, so staff can follow up on the most likely ones.

    To avoid target leakage, a referrer's track record excludes held-out referrals and the referral itself. The model
    and its holdout metrics are saved to ``success_score``.
    """
    tables = Tables(spark, source)
    distinct_referrals = tables.distinct(
        "user_referrals",
        "referral_at",
        "referral_source",
        "referrer_id",
        "user_referral_status_id",
    )
    status = col("referral_status")
    referrals = join_status(distinct_referrals, tables).withColumns(
        {
            "label": when(status == STATUS_SUCCESSFUL, True).when(
                status == STATUS_FAILED, False
            ),
            "held_out": is_held_out("referral_at", hold_out_from),
        }
    )
    train_success, train_failure = (
        is_true(~col("held_out") & outcome).cast("int")
        for outcome in (col("label"), ~col("label"))
    )
    outcome_counts = referrals.groupBy("referrer_id").agg(
        F.sum(train_success).alias("wins"), F.sum(train_failure).alias("losses")
    )
    referrers = outcome_counts.join(get_referrer_clubs(tables), "referrer_id", "left")
    odds = (col("wins") - train_success + _REFERRER_HISTORY_PRIOR) / (
        col("losses") - train_failure + _REFERRER_HISTORY_PRIOR
    )
    features = {
        "channel": lower(trim("referral_source")),
        "club": normalize_club_name("homeclub"),
        "has_referrer": isnotnull("referrer_id"),
        "track_record": F.round(zeroifnull(log(odds)), 2),
    }
    examples = tables.join_to_referrals(
        referrals, referrers, "referrer_id"
    ).withColumns(features)
    return train_and_score(
        examples.select("referral_id", "label", "held_out", *features),
        FeatureHasher(inputCols=list(features), outputCol="features", numFeatures=4096),
        "success_score",
        f"{resolve_output_folder(spark, output_dir)}/success_score",
    )
