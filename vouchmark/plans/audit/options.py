"""Audit configuration options."""

from __future__ import annotations

from dataclasses import dataclass

OPTION_CHOICES = {"time_basis": ("shown", "instant"), "log_pick": ("arrival", "latest")}


@dataclass(frozen=True)
class AuditOptions:
    """Audit settings. The defaults reproduce the legacy report; the other values correct its known quirks.

    ``default_timezone``
        Fallback for a referrer or payment with no time zone.
    ``first_id``
        The ``referral_details_id`` of the first row.
    ``time_basis``
        ``shown`` applies a payment's time zone offset twice and compares timestamps as displayed in the report.
        ``instant`` applies it once, orders payment and referral in UTC, and compares months in the referrer's zone.
    ``log_pick``
        ``arrival`` takes ``reward_granted_at`` from the last log entry in file order, ``latest`` from the most recent.
    ``require_reward_granted``
        Treat a reward as valid only if at least one log entry granted it.
    """

    default_timezone: str = "Asia/Jakarta"
    first_id: int = 101
    time_basis: str = "shown"
    log_pick: str = "arrival"
    require_reward_granted: bool = False

    def __post_init__(self) -> None:
        for name, allowed in OPTION_CHOICES.items():
            if getattr(self, name) not in allowed:
                raise ValueError(
                    f"{name} must be one of {allowed}, not {getattr(self, name)!r}."
                )


DEFAULT_OPTIONS = AuditOptions()
