"""Small synthetic test inputs, with each job's expected output derived by hand from its requirements."""

from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from tests.rows import (
    FAILED,
    PENDING,
    make_log_entry,
    member,
    payment,
    referral,
    update,
)

MINUTE, HOUR, DAY = 60_000, 3_600_000, 86_400_000
JAKARTA = "Asia/Jakarta"
MAKASSAR = "Asia/Makassar"


class Example(NamedTuple):
    """Input ``tables`` and the ``expected`` output rows after filtering by ``where`` and selecting ``columns``."""

    tables: dict[str, list[dict]]
    expected: list[tuple]
    columns: Sequence[str] = ("*",)
    where: str = "true"


def may_datetime(day, hour=0, minute=0):
    return datetime(2024, 5, day, hour, minute)


def text(day, hour=0, minute=0):
    return f"{may_datetime(day, hour, minute).isoformat()}Z"


def lead(log_id, lead_id, created_at, status=None, **extra_fields):
    return {
        "id": log_id,
        "lead_id": lead_id,
        "created_at": created_at,
        "current_status": status,
    } | extra_fields


def twice(*rows):
    return [*rows, *rows]


def make_referral_edges(*pairs):
    """Build one referral per two-letter (referrer, referee) pair, on consecutive days."""
    return [
        referral(src + dst, referrer_id=src, referee_id=dst, referral_at=text(day))
        for day, (src, dst) in enumerate(pairs, 1)
    ]


# Produces report rows 101 to 107, classified by rules V1, V1, D, V2, I1, D and I4 respectively.
SCHEME_TABLES = {
    "user_referrals": twice(
        referral("good"),
        referral("split", transaction_id="disputed"),
        referral(
            "open",
            referrer_id="bo",
            user_referral_status_id=PENDING,
            referral_reward_id=None,
        )
        | {"referral_source": "Lead", "referee_id": "lea", "referral_at": text(8, 3)},
        referral(
            "early",
            referrer_id="bo",
            user_referral_status_id=FAILED,
            transaction_id=None,
        ),
        referral("renewal", referrer_id="bo", transaction_id="renewed"),
        referral(
            "nobody",
            referrer_id=None,
            referral_reward_id=None,
            transaction_id="lost",
            referral_at="?",
        ),
    ),
    "user_logs": [
        member(name="ana li"),
        member("bo", name="BO", homeclub="SOUTH", timezone_homeclub=MAKASSAR),
    ],
    "paid_transactions": twice(
        payment(),
        payment("disputed", transaction_location="south "),
        payment("disputed", transaction_status="VOID"),
        payment("renewed", transaction_type="RENEWAL"),
    ),
    "user_referral_logs": twice(
        make_log_entry("good", text(12), True) | {"source_transaction_id": "pay"},
        make_log_entry("early", "?", True),
        make_log_entry("ghost", text(14), True),
        make_log_entry("ghost", text(13), True),
    ),
    "lead_log": [lead(1, "lea", text(1), source_category="Offline")],
}

LEAD_TABLES = {
    "lead_log": twice(
        lead(
            1,
            "a",
            text(1, 0),
            "Open",
            timezone_location=MAKASSAR,
            source_category="Online",
        ),
        lead(
            2,
            "a",
            text(1, 6),
            "Trial",
            source_category="Offline",
            preferred_location="WEST",
        ),
        lead(3, "b", "?", "Won"),
        lead(4, "b", text(2), "Open", source_category=""),
        lead(5, "b", text(3), "Open"),
        lead(6, "b", text(4), "Lost"),
        lead(7, None, text(5), "Won"),
    ),
    "user_referrals": [referral("r", referee_id="b")],
}

LOG_TABLES = {
    "user_referral_logs": twice(
        make_log_entry("r", text(10, 2), True) | {"id": 1},
        make_log_entry("r", text(10, 2)) | {"id": 2},
        make_log_entry("r", text(10, 1)) | {"id": 3},
        make_log_entry("r", "?") | {"id": 4},
        make_log_entry("quiet", None, None) | {"id": 5},
        make_log_entry(None, text(1, 2)) | {"id": 6},
    )
}

# Referral graph: the path a -> b -> c -> d -> e, a later edge x -> c, and the cycle x <-> y.
NETWORK_TABLES = {
    "user_referrals": twice(
        *make_referral_edges("ab", "bc", "cd", "de", "xy", "yx", "xc", "zz")
    ),
    "referral_reviews": [
        {"id": review_id, "referral_id": referral_id, "is_fraud": is_fraud}
        for review_id, (referral_id, is_fraud) in enumerate(
            [("ab", True), ("ab", None), ("de", True), ("de", False)]
        )
    ],
}

IDENTITY_TABLES = {
    "user_referrals": twice(
        referral(
            "r1",
            referee_id="ana",
            referee_name="Mira",
            referee_phone="1",
            referral_at=text(2),
        ),
        referral(
            "r2",
            referee_id="kim",
            referee_name=" ANA  li",
            referee_phone="1",
            referral_at="?",
        ),
        referral(
            "r3",
            referee_id="kim",
            referee_name="mora",
            referee_phone="1",
            referral_at=text(3),
            referrer_id="bo",
        ),
        referral(
            "r4",
            referee_id="kim",
            referee_name="mirra",
            referee_phone="2",
            referral_at=text(4),
        ),
    ),
    "user_logs": [
        member("cy", phone_number="1"),
        member(phone_number="1", name="Ana Li"),
        member(phone_number="9"),
    ],
}

UPDATE_TABLES = {
    "user_referrals": [referral("r"), referral("same")],
    "referral_updates": [
        update("r", 1, updated_at=text(20), user_referral_status_id=FAILED),
        update("r", 2, updated_at=text(15)),
        update("r", 2, updated_at=text(5), user_referral_status_id=PENDING),
        update("same", 1, referee_name="renamed"),
        update("new", 3, updated_at="?"),
    ],
    "user_logs": [member()],
    "paid_transactions": [payment()],
}
