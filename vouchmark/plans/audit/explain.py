"""Explanations of the report's verdicts and what-if analysis of alternative rules on the same referrals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    get,
    inline,
    lit,
    struct,
)

from vouchmark.functions.numbers import total
from vouchmark.functions.times import to_local_time
from vouchmark.operators.rules import RuleChain
from vouchmark.plans.audit.report import build_verdict_rows, add_row_ids
from vouchmark.plans.audit.verdicts import (
    EARNED_REWARD_RULE,
    RULES,
    IS_VALID_COLUMN,
    build_timing_checks,
)
from vouchmark.sources.tables import Source, Tables

CHECKS = (
    "has_reward",
    "is_successful",
    "is_pending_or_failed",
    "has_transaction",
    "is_paid",
    "is_new",
    "is_not_deleted",
    "is_reward_granted",
    "membership_valid",
    "transaction_after_referral",
    "same_month",
    "transaction_before_referral",
)

POLICIES = {
    "current": RULES,
    "require_grant": RULES.amended(EARNED_REWARD_RULE.name, add=["is_reward_granted"]),
    "any_month": RULES.amended(EARNED_REWARD_RULE.name, drop=["same_month"]),
    "any_payment_type": RULES.amended(EARNED_REWARD_RULE.name, drop=["is_new"]),
    "any_referrer": RULES.amended(
        EARNED_REWARD_RULE.name, drop=["membership_valid", "is_not_deleted"]
    ),
}


def referral_rule_trace(spark: SparkSession, source: Source) -> DataFrame:
    """Return each report row's verdict with its twelve checks and the first matching rule."""
    verdicts_df = build_verdict_rows(Tables(spark, source), with_reward_log=True)
    return add_row_ids(verdicts_df, "referral_id", *CHECKS, "rule", IS_VALID_COLUMN)


def rule_overlap(spark: SparkSession, source: Source) -> DataFrame:
    """Show which rules are shadowed by earlier ones, such as valid referrals that also match an invalid rule."""
    rule_pairs_df = (
        build_verdict_rows(Tables(spark, source))
        .groupBy(RULES.fitting_rules().alias("fitting"))
        .count()
        .select(
            get("fitting", 0).alias("deciding_rule"),
            explode("fitting").alias("fitting_rule"),
            "count",
        )
        .groupBy("deciding_rule", "fitting_rule")
        .agg(F.sum("count").alias("report_rows"))
    )
    # A rule matches every row it decides, so its self-pair has the highest count, which equals the rule's total.
    decided_count = F.max("report_rows").over(Window.partitionBy("deciding_rule"))
    valid_rule_names = [rule.name for rule in RULES.rules if rule.verdict]
    invalid_rule_names = [rule.name for rule in RULES.rules if not rule.verdict]
    return rule_pairs_df.withColumns(
        {
            "share": col("report_rows") / decided_count,
            "hides_invalid": col("deciding_rule").isin(valid_rule_names)
            & col("fitting_rule").isin(invalid_rule_names),
        }
    )


def report_instant_time(spark: SparkSession, source: Source) -> DataFrame:
    """Rerun the audit on UTC instants, without the double offset on payment times, and flag changed verdicts."""
    comparison_df = (
        build_verdict_rows(Tables(spark, source))
        .withColumns(build_timing_checks("instant"))
        .withColumns(
            {
                "transaction_at": to_local_time(
                    "transaction_at_utc", "timezone_transaction"
                ),
                "reported_valid": col(IS_VALID_COLUMN),
                "instant_valid": RULES.verdict(),
            }
        )
    )
    numbered_df = add_row_ids(
        comparison_df,
        "referral_id",
        "referral_at",
        "transaction_at",
        "reported_valid",
        "instant_valid",
    )
    return numbered_df.withColumn(
        "verdict_changed", col("reported_valid") != col("instant_valid")
    )


def verdict_policy_comparison(
    spark: SparkSession, source: Source, policies: dict[str, RuleChain] | None = None
) -> DataFrame:
    """Compute the impact of each reward rule variant on verdicts and reward days in a single pass."""

    def build_policy_metrics(name: str, rules: RuleChain) -> Column:
        is_valid = rules.verdict()
        is_reported_valid = col(IS_VALID_COLUMN)
        return struct(
            lit(name).alias("policy"),
            count_if(is_valid).alias("valid_rows"),
            count_if(is_valid & ~is_reported_valid).alias("newly_valid"),
            count_if(~is_valid & is_reported_valid).alias("newly_invalid"),
            total("num_reward_days", is_valid).alias("valid_reward_days"),
        )

    policy_metrics = array(
        *(
            build_policy_metrics(name, rules)
            for name, rules in (policies or POLICIES).items()
        )
    )
    verdicts_df = build_verdict_rows(Tables(spark, source), with_reward_log=True)
    return verdicts_df.agg(policy_metrics.alias("effects")).select(inline("effects"))
