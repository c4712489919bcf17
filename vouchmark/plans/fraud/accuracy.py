"""Precision and recall of the audit verdict and the fraud checks, measured against staff reviews."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, count_if, inline, lit, struct, try_divide

from vouchmark.operators.joins import lookup_join
from vouchmark.operators.reduce import flag_key_membership
from vouchmark.plans.audit.report import build_verdict_rows
from vouchmark.plans.audit.snapshots import get_review_labels
from vouchmark.plans.audit.verdicts import IS_VALID_COLUMN
from vouchmark.plans.fraud.bursts import referral_bursts
from vouchmark.plans.fraud.identities import self_referrals, shared_referee_phones
from vouchmark.plans.fraud.payments import reused_transactions
from vouchmark.plans.network.links import get_referral_edges
from vouchmark.plans.network.rings import referral_cycles
from vouchmark.sources.tables import Source, Tables


def fraud_check_accuracy(spark: SparkSession, source: Source) -> DataFrame:
    """Evaluate the verdict and fraud checks against the reviews: true positives, false negatives and false positives.

    Always returns one row per check, plus an ``any`` row for their union. Each referral counts once, labeled by its
    last non-null review decision; an unlabeled referral counts only toward ``flagged``. ``caught_alone`` counts the
    fraud that no other check flags, which would be missed if the check were removed. A ratio with a zero denominator
    is null.
    """
    tables = Tables(spark, source)
    flagged_by_check = _get_flagged_referrals_by_check(tables, source)
    labels_df = get_review_labels(tables)
    reference_dfs = {
        "on_file": tables.raw("user_referrals"),
        "fraud": labels_df.where("label"),
        "honest": labels_df.where("!label"),
    }
    referrals_df = flag_key_membership(
        flagged_by_check | reference_dfs, ["referral_id"]
    ).where("on_file")
    flag_count = sum(col(name).cast("int") for name in flagged_by_check)
    checks = {name: col(name) for name in flagged_by_check} | {"any": flag_count > 0}
    check_counts = array(
        *(
            _aggregate_check_counts(name, flag, alone=flag_count == 1)
            for name, flag in checks.items()
        )
    )
    return (
        referrals_df.agg(check_counts.alias("tallies"))
        .select(inline("tallies"))
        .withColumns(
            {
                "precision": try_divide("caught", col("caught") + col("false_alarms")),
                "recall": try_divide("caught", col("caught") + col("missed")),
            }
        )
    )


def _get_flagged_referrals_by_check(
    tables: Tables, source: Source
) -> dict[str, DataFrame]:
    """Map each check name to a DataFrame of the referrals it flags, which may contain duplicates."""
    spark = tables.spark
    referrals_df = tables.raw("user_referrals")

    def get_matching_referrals(flagged_df: DataFrame, join_key: str) -> DataFrame:
        return tables.join_to_referrals(
            referrals_df, flagged_df.select(join_key), join_key, "left_semi"
        )

    return {
        "invalid": build_verdict_rows(tables).where(~col(IS_VALID_COLUMN)),
        "burst": referral_bursts(spark, source),
        "self": self_referrals(spark, source),
        "reused_payment": get_matching_referrals(
            reused_transactions(spark, source), "transaction_id"
        ),
        "shared_phone": get_matching_referrals(
            shared_referee_phones(spark, source), "referee_phone"
        ),
        "circle": _find_referrals_in_cycles(
            tables, referral_cycles(spark, source).select("person_id", "circle_id")
        ),
    }


def _find_referrals_in_cycles(tables: Tables, cycles_df: DataFrame) -> DataFrame:
    referrers_df = cycles_df.toDF("referrer_id", "circle_id")
    referees_df = cycles_df.toDF("referee_id", "circle_id")
    candidate_edges_df = tables.join_to_referrals(
        get_referral_edges(tables), referrers_df, "referrer_id", "inner"
    )
    skewed_keys = tables.crowded("user_referrals", "referee_id")
    return lookup_join(
        candidate_edges_df,
        referees_df,
        referees_df.columns,
        "left_semi",
        "referral_id",
        skewed_keys,
    )


def _aggregate_check_counts(
    check_name: str, is_flagged: Column, alone: Column
) -> Column:
    is_fraud = col("fraud")
    return struct(
        lit(check_name).alias("check_name"),
        count_if(is_flagged).alias("flagged"),
        count_if(is_flagged & is_fraud).alias("caught"),
        count_if(is_flagged & col("honest")).alias("false_alarms"),
        count_if(~is_flagged & is_fraud).alias("missed"),
        count_if(is_flagged & is_fraud & alone).alias("caught_alone"),
    )
