"""Registry of batch and streaming jobs, keyed by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from vouchmark import plans
from vouchmark.streaming.alerts import ReferrerSessions, TransactionReuse
from vouchmark.streaming.audit import CsvIngest, ReferralAudit
from vouchmark.streaming.job import StreamJob
from vouchmark.streaming.payments import PaymentMatch
from vouchmark.streaming.state import HourlyReferrals, MemberSnapshot, RewardLogState

STREAM_JOBS: dict[str, type[StreamJob]] = {
    "stream_referral_audit": ReferralAudit,
    "stream_csv_ingest": CsvIngest,
    "stream_reward_log_state": RewardLogState,
    "stream_member_snapshot": MemberSnapshot,
    "stream_hourly_referrals": HourlyReferrals,
    "stream_payment_match": PaymentMatch,
    "stream_referrer_sessions": ReferrerSessions,
    "stream_transaction_reuse": TransactionReuse,
}


def discover_batch_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in ``vouchmark.plans`` whose first parameters are ``spark, source``, by name."""
    jobs = {}
    for module in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}."):
        for name, function in inspect.getmembers(
            importlib.import_module(module.name), inspect.isfunction
        ):
            is_job = list(inspect.signature(function).parameters)[:2] == [
                "spark",
                "source",
            ]
            if (
                is_job
                and function.__module__ == module.name
                and not name.startswith("_")
            ):
                jobs[name] = function
    return jobs
