"""The checks and rules that decide whether a referral is valid."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull

from vouchmark.functions.numbers import is_true
from vouchmark.functions.times import same_month, to_local_time
from vouchmark.operators.rules import RuleChain, Rule
from vouchmark.plans.audit.options import DEFAULT_OPTIONS, AuditOptions

# Referral statuses (in Indonesian), and the title-cased status and type of a payment that earns a reward.
STATUS_SUCCESSFUL = "Berhasil"
STATUS_PENDING = "Menunggu"
STATUS_FAILED = "Tidak Berhasil"
PAID = "Paid"
NEW_MEMBERSHIP = "New"

IS_VALID_COLUMN = "is_business_logic_valid"

EARNED_REWARD_RULE = Rule(
    "V1",
    verdict=True,
    needs=(
        "has_reward",
        "is_successful",
        "has_transaction",
        "is_paid",
        "is_new",
        "transaction_after_referral",
        "same_month",
        "membership_valid",
        "is_not_deleted",
    ),
)

RULES = RuleChain(
    rules=(
        EARNED_REWARD_RULE,
        Rule(
            "V2", verdict=True, needs=("is_pending_or_failed",), forbids=("has_reward",)
        ),
        Rule("I1", verdict=False, needs=("has_reward",), forbids=("is_successful",)),
        Rule("I2", verdict=False, needs=("has_reward",), forbids=("has_transaction",)),
        Rule(
            "I3",
            verdict=False,
            needs=("has_transaction", "is_paid", "transaction_after_referral"),
            forbids=("has_reward",),
        ),
        Rule("I4", verdict=False, needs=("is_successful",), forbids=("has_reward",)),
        Rule(
            "I5",
            verdict=False,
            needs=("has_transaction", "transaction_before_referral"),
        ),
    ),
    default=Rule("D", verdict=False),
)


def build_timing_checks(time_basis: str) -> dict[str, Column]:
    """Build the checks that compare the payment and referral timestamps on the given time basis."""
    if time_basis == "shown":
        paid_at = col("transaction_at")
        referred_at = col("referral_at")
        paid_at_local = paid_at
    else:
        paid_at = col("transaction_at_utc")
        referred_at = col("referral_at_utc")
        paid_at_local = to_local_time(paid_at, "timezone_homeclub")
    return {
        "transaction_after_referral": is_true(paid_at > referred_at),
        "same_month": is_true(same_month(paid_at_local, "referral_at")),
        "transaction_before_referral": is_true(paid_at < referred_at),
    }


def add_checks(
    enriched_df: DataFrame, options: AuditOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Add the boolean flags used by the rules to enriched rows. A flag with a null operand is false."""
    status = col("referral_status")
    checks = {
        "has_reward": col("num_reward_days") > 0,
        "is_successful": status == STATUS_SUCCESSFUL,
        "is_pending_or_failed": status.isin(STATUS_PENDING, STATUS_FAILED),
        "has_transaction": isnotnull("transaction_id"),
        "is_paid": col("transaction_status") == PAID,
        "is_new": col("transaction_type") == NEW_MEMBERSHIP,
        "is_not_deleted": ~col("is_deleted"),
        "membership_valid": col("membership_expired_date") > col("referral_at"),
    }
    flags = {name: is_true(check) for name, check in checks.items()}
    return enriched_df.withColumns({**flags, **build_timing_checks(options.time_basis)})


def add_verdict(
    enriched_df: DataFrame, options: AuditOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Add the check flags, the deciding ``rule`` and ``is_business_logic_valid`` to enriched rows."""
    rules = RULES
    if options.require_reward_granted:
        rules = RULES.amended(EARNED_REWARD_RULE.name, add=["is_reward_granted"])
    return add_checks(enriched_df, options).withColumns(
        {"rule": rules.deciding_rule(), IS_VALID_COLUMN: rules.verdict()}
    )
