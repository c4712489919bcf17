"""Tests for referral updates and late-arriving source rows."""

from unittest.mock import patch

import pytest

from tests.rows import (
    PENDING,
    member,
    payment,
    referral,
    update,
    write_table,
    write_tables,
)
from tests.shuffles import large_source, wide_shuffles, written_rows
from vouchmark.operators import joins
from vouchmark.plans.upkeep.edits import referral_version_audit
from vouchmark.plans.upkeep.restatement import late_source_restatement
from vouchmark.sources.store import KeyedTable
from vouchmark.sources.tables import SourceError


def test_versions_are_deduplicated_numbered_and_validated_independently(
    spark, tmp_path
):
    invalid_fields = {"referee_name": "bo li", "user_referral_status_id": PENDING}
    source = write_tables(
        tmp_path,
        user_referrals=[referral("a", **invalid_fields)] * 2 + [referral("b")],
        referral_updates=[
            update(
                "a",
                1,
                **invalid_fields
                | {"referee_name": "BO LI", "updated_at": "2024-05-11T03:00:00.0Z"}
            ),
            update("a", 1),
            update("a", 2, updated_at="2024-05-12T03:00:00Z", transaction_id="twice"),
            update("a", 3, updated_at="not recorded"),
        ],
        user_logs=[member()],
        paid_transactions=[
            payment(),
            payment("twice"),
            payment("twice", transaction_status="VOID"),
        ],
    )
    rows = sorted(referral_version_audit(spark, source).collect())
    assert [(*row[:2], row.copies, *row[-3:]) for row in rows] == [
        ("a", 1, 1, 1, True, False),
        ("a", 2, 3, 1, False, False),
        ("a", 3, 1, 1, True, True),
        ("a", 4, 1, 2, False, False),
        ("b", 1, 1, 1, True, False),
    ]
    assert [str(row.updated_at) for row in rows[:2]] == ["None", "2024-05-11 03:00:00"]


def test_restatement_is_resumable_idempotent_and_limited_to_affected_referrals(
    spark, tmp_path
):
    source = write_tables(
        tmp_path / "source",
        user_referrals=[
            referral(name, transaction_id=name)
            for name in ("late", "refunded", "resent", "untouched")
        ],
        user_logs=[member()],
        paid_transactions=[
            payment("refunded"),
            payment("resent"),
            payment("untouched"),
        ],
    )
    late_payments = [
        payment("late"),
        payment("refunded", transaction_status="REFUNDED"),
        payment("resent"),
    ]
    for name, rows in {
        "delivery": late_payments,
        "replay": late_payments[::-1] * 2,
    }.items():
        write_table(
            tmp_path / name / "paid_transactions.parquet", "paid_transactions", rows
        )

    def run_restatement(delivery):
        report_df = late_source_restatement(
            spark, source, str(tmp_path / "out"), str(tmp_path / delivery)
        )
        return sorted(
            report_df.select(
                "referral_id", "is_business_logic_valid", "restated"
            ).collect()
        )

    with patch.object(KeyedTable, "add", side_effect=InterruptedError), pytest.raises(
        InterruptedError
    ):
        run_restatement("delivery")
    expected = [
        ("late", True, True),
        ("refunded", False, True),
        ("refunded", True, True),
        ("resent", True, False),
        ("untouched", True, False),
    ]
    assert run_restatement("delivery") == run_restatement("replay") == expected
    corrections = KeyedTable(
        spark, str(tmp_path / "out" / "corrections"), ["referral_id"]
    )
    assert len(corrections.labels()) == 1
    assert {row.referral_id for row in corrections.read().collect()} == {
        "late",
        "refunded",
        "resent",
    }
    with pytest.raises(SourceError, match="and no other"):
        run_restatement("source")


def test_each_restatement_step_shuffles_full_referral_rows_at_most_once(
    spark, tmp_path
):
    with large_source(spark, tmp_path) as source, written_rows() as written_dfs:
        late_source_restatement(
            spark, source, delivery={"user_logs": source["user_logs"]}
        )
        assert max(map(wide_shuffles, written_dfs)) == 1


def test_restated_flag_is_consistent_when_payment_keys_are_skewed(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(joins, "CROWDED_ROWS", 1)
    source = write_tables(
        tmp_path / "source",
        user_referrals=[
            referral(name, transaction_id=name) for name in ("doubled", "resent")
        ]
        * 2,
        paid_transactions=[payment("doubled"), payment("resent")],
    )
    late_payments = [
        payment("doubled", timezone_transaction="Asia/Bangkok"),
        payment("resent"),
    ]
    write_table(
        tmp_path / "late" / "paid_transactions.parquet",
        "paid_transactions",
        late_payments,
    )
    rows = sorted(
        late_source_restatement(
            spark, source, delivery=str(tmp_path / "late")
        ).collect()
    )
    assert [(row.referral_id, row.restated) for row in rows] == [
        ("doubled", True)
    ] * 2 + [("resent", False)]
    assert rows[0] == rows[1]
