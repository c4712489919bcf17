import csv
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same_rows
from tests.plans import get_executed_plan, written_plans
from tests.rows import (
    FAILED,
    NO_DAYS,
    PENDING,
    TOWEL,
    configured,
    make_log_entry,
    member,
    payment,
    referral,
    write_tables,
)
from tests.shuffles import large_source, wide_shuffles
from vouchmark.plans.audit import steps
from vouchmark.plans.audit.options import AuditOptions
from vouchmark.plans.audit.report import (
    REPORT_COLUMNS,
    audit,
    build_report,
    data_dictionary,
    referral_report,
)
from vouchmark.plans.audit.snapshots import member_snapshot
from vouchmark.sources.schemas import SOURCE_TABLES
from vouchmark.sources.tables import InputOptions, SourceError, Tables, open_tables

NO_REWARD = {"referral_reward_id": None}
NO_PAYMENT = {"transaction_id": None}

# Overrides for a valid referral, its referrer and its payment, then the expected rule for displayed times and instants.
CASES = {
    "earned": ({}, {}, {}, "V1", "V1"),
    "pending without reward": (
        {"user_referral_status_id": PENDING} | NO_REWARD | NO_PAYMENT,
        {},
        {},
        "V2",
        "V2",
    ),
    "failed but paid": (
        {"user_referral_status_id": FAILED} | NO_REWARD,
        {},
        {},
        "V2",
        "V2",
    ),
    "pending with reward": ({"user_referral_status_id": PENDING}, {}, {}, "I1", "I1"),
    "unknown status": ({"user_referral_status_id": 99}, {}, {}, "I1", "I1"),
    "cites no payment": (NO_PAYMENT, {}, NO_PAYMENT, "I2", "I2"),
    "reward of no days": ({"referral_reward_id": NO_DAYS}, {}, {}, "I3", "I3"),
    "reward without digits": ({"referral_reward_id": TOWEL}, {}, {}, "I3", "I3"),
    "success without either": (NO_REWARD | NO_PAYMENT, {}, {}, "I4", "I4"),
    "paid days before": (
        {},
        {},
        {"transaction_at": "2024-05-08T04:00:00Z"},
        "I5",
        "I5",
    ),
    "paid an hour before": (
        {},
        {},
        {"transaction_at": "2024-05-10T02:00:00Z"},
        "V1",
        "I5",
    ),
    "paid at the same instant": (
        {},
        {},
        {"transaction_at": "2024-05-10T03:00:00Z"},
        "V1",
        "D",
    ),
    "renewal": ({}, {}, {"transaction_type": "RENEWAL"}, "D", "D"),
    "status with a space": ({}, {}, {"transaction_status": "PAID "}, "D", "D"),
    "payment not on file": ({"transaction_id": "lost"}, {}, {}, "D", "D"),
    "referrer deleted": ({}, {"is_deleted": True}, {}, "D", "D"),
    "referrer not on file": ({"referrer_id": "stranger"}, {}, {}, "D", "D"),
    "expired that morning": (
        {},
        {"membership_expired_date": "2024-05-10"},
        {},
        "D",
        "D",
    ),
    "unreadable time": ({"referral_at": "not recorded"}, {}, {}, "D", "D"),
    "end of month": (
        {"referral_at": "2024-05-31T10:00:00Z"},
        {},
        {"transaction_at": "2024-05-31T11:00:00Z"},
        "D",
        "V1",
    ),
    "referrer further east": (
        {},
        {"timezone_homeclub": "Asia/Makassar"},
        {"transaction_at": "2024-05-10T03:00:01Z"},
        "V1",
        "V1",
    ),
    "payment without zone": ({}, {}, {"timezone_transaction": None}, "V1", "V1"),
}


@pytest.fixture(scope="module")
def cases_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("cases"),
        user_referrals=[
            referral(name, referrer_id=name, transaction_id=name) | case[0]
            for name, case in CASES.items()
        ],
        user_logs=[member(name) | case[1] for name, case in CASES.items()],
        paid_transactions=[payment(name) | case[2] for name, case in CASES.items()],
        user_referral_logs=[
            make_log_entry("earned", "2024-05-30T00:00:00Z", granted=True),
            make_log_entry("earned", "2024-05-28T00:00:00Z"),
            make_log_entry("earned", None),
        ],
    )


def run_audit(spark, input_dir, **options):
    tables = Tables(spark, input_dir)
    rows = audit(
        tables.deduplicated("user_referrals"), tables, AuditOptions(**options)
    ).collect()
    return {row.referral_id: row for row in rows}


def test_default_rules_compare_displayed_times(spark, cases_dir):
    rows = run_audit(spark, cases_dir)
    assert {name: row.rule for name, row in rows.items()} == {
        name: case[3] for name, case in CASES.items()
    }
    assert all(
        row.is_business_logic_valid == row.rule.startswith("V") for row in rows.values()
    )
    assert rows["earned"].transaction_at == datetime(2024, 5, 10, 18)
    assert rows["payment without zone"].transaction_at == datetime(2024, 5, 10, 11)
    assert rows["earned"].reward_granted_at == datetime(2024, 5, 28, 7)


def test_options_fix_double_timezone_conversion_and_stale_log_time(spark, cases_dir):
    rows = run_audit(spark, cases_dir, time_basis="instant", log_pick="latest")
    assert {name: row.rule for name, row in rows.items()} == {
        name: case[4] for name, case in CASES.items()
    }
    assert rows["earned"].transaction_at == datetime(2024, 5, 10, 11)
    assert rows["earned"].reward_granted_at == datetime(2024, 5, 30, 7)


def test_options_require_granted_reward_and_override_default_timezone(spark, cases_dir):
    rows = run_audit(
        spark, cases_dir, require_reward_granted=True, default_timezone="Asia/Tokyo"
    )
    assert [name for name, row in rows.items() if row.rule == "V1"] == ["earned"]
    assert rows["referrer not on file"].referral_at == datetime(2024, 5, 10, 12)


def test_invalid_option_value_is_rejected():
    with pytest.raises(ValueError, match="time_basis"):
        AuditOptions(time_basis="local")


def test_conflicting_payments_fan_out_in_file_order(spark, tmp_path):
    first = referral("z")
    second = referral("a", transaction_id=None)
    payments = [
        payment(transaction_status=status) for status in ("VOID", "PAID", "void")
    ]
    input_dir = write_tables(
        tmp_path, user_referrals=[second, first, first], paid_transactions=payments
    )
    source_dfs = {
        name: spark.read.parquet(f"{input_dir}/{name}.parquet")
        for name in SOURCE_TABLES
    }
    report_df = build_report(Tables(spark, source_dfs), AuditOptions(first_id=7))
    actual = report_df.select(
        "referral_details_id", "referral_id", "transaction_status"
    ).collect()
    assert sorted(actual) == [(7, "z", "Void"), (8, "z", "Paid"), (9, "a", None)]
    assert {
        field.name: field.metadata["comment"] for field in report_df.schema
    } == REPORT_COLUMNS


def test_row_numbering_materializes_only_narrow_rows(spark, cases_dir):
    with written_plans() as plans:
        report_df = build_report(
            Tables(spark, cases_dir), AuditOptions(time_basis="instant")
        )
    [numbering_plan] = plans
    assert "rangepartitioning" in numbering_plan
    assert not [
        column
        for column in ("referee_name", "referee_phone", "phone_number")
        if column in numbering_plan
    ]
    assert "twice" not in report_df.schema["transaction_at"].metadata["comment"]


def test_unnumbered_report_is_lazy_and_supports_predicate_pushdown(spark, cases_dir):
    spark.sparkContext.setJobGroup("building", "")
    try:
        report_df = steps.unnumbered_report(spark, cases_dir).where(
            "referral_source = 'Lead'"
        )
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert spark.sparkContext.statusTracker().getJobIdsForGroup("building") == []
    assert "EqualTo(referral_source,Lead)" in get_executed_plan(report_df)


def test_members_are_sorted_by_local_expiry_with_nulls_last(spark, tmp_path):
    history = [
        member(id=1, membership_expired_date=None),
        member(id=2, timezone_homeclub="Asia/Makassar"),
        member(id=4),
        member(id=3),
        member(id=5, membership_expired_date="2024-12-31"),
    ]
    sorted_df = steps.members_in_snapshot_order(
        spark, write_tables(tmp_path, user_logs=history)
    )
    assert [row.id for row in sorted_df.collect()] == [5, 3, 4, 2, 1]


def test_input_options_allow_other_timestamp_formats_and_duplicate_ids(spark, tmp_path):
    timestamps = [
        "2024-05-10 03:00:00",
        "2024-05-10T03:00:00.000000+00:00",
        "2024-05-10 10:00+07:00",
    ]
    rows = [
        referral("same id", row_no=1, referee_name=timestamp, referral_at=timestamp)
        for timestamp in timestamps
    ]
    rows.append(rows[0] | {"row_no": 2})
    input_dir = write_tables(
        tmp_path,
        user_referrals=rows,
        user_logs=[member()],
        paid_transactions=[payment()],
    )
    assert [
        row.referral_at
        for row in Tables(spark, input_dir).deduplicated("user_referrals").collect()
    ] == [None]
    input_options = InputOptions(any_time_format=True, whole_row_copies=True)
    actual = sorted(
        referral_report(spark, input_dir, strict=True, reading=input_options).collect()
    )
    expected = [
        (details_id, datetime(2024, 5, 10, 10), True) for details_id in (101, 102, 103)
    ]
    assert [
        (row[0], row.referral_at, row.is_business_logic_valid) for row in actual
    ] == expected


def test_source_table_can_be_partitioned_directory_or_view(spark, cases_dir, tmp_path):
    members_df = spark.read.parquet(f"{cases_dir}/user_logs.parquet")
    members_df.write.partitionBy("is_deleted").parquet(
        str(tmp_path / "user_logs.parquet")
    )
    members_df.createOrReplaceTempView("members")
    expected = member_snapshot(spark, cases_dir).collect()
    for source in (str(tmp_path), {"user_logs": spark.table("members")}):
        assert_same_rows(member_snapshot(spark, source).collect(), expected)
        assert Tables(spark, source).crowded("user_logs", "user_id") is None


def test_snapshot_merges_columns_across_rows_and_sorts_null_expiry_last(
    spark, tmp_path
):
    history = [
        member(membership_expired_date="never", homeclub="WEST", is_deleted=None),
        member(membership_expired_date="2026-01-01", name="new name", is_deleted=True),
        member(membership_expired_date="2025-01-01", name="old name", phone_number="1"),
        member(None),
    ]
    snapshot = member_snapshot(
        spark, write_tables(tmp_path, user_logs=history)
    ).collect()
    assert snapshot == [
        ("ana", "New Name", "1", "WEST", "Asia/Jakarta", datetime(2026, 1, 1, 7), True)
    ]


def test_rerun_overwrites_published_csv(spark, cases_dir, tmp_path):
    output_dir = tmp_path / "new" / "output"
    referral_report(spark, cases_dir, str(output_dir))
    input_dir = write_tables(
        tmp_path,
        user_referrals=[referral("only", referee_name=' "zu", é ')],
        user_logs=[member(None)],
    )
    referral_report(spark, input_dir, str(output_dir), strict=True)

    part_files = [
        list(csv.reader(path.read_text("utf-8").splitlines()))
        for path in output_dir.glob("referral_report/*.csv")
    ]
    assert all(lines[0] == list(REPORT_COLUMNS) for lines in part_files)
    [row] = [
        dict(zip(REPORT_COLUMNS, line)) for lines in part_files for line in lines[1:]
    ]
    assert (row["referral_details_id"], row["referee_name"], row["referee_id"]) == (
        "101",
        ' "Zu", É ',
        "",
    )


def test_rows_are_sorted_across_part_files(spark, medium_dir, tmp_path):
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        referral_report(spark, medium_dir, str(tmp_path), in_order=True)
    part_files = [
        path.read_text("utf-8").splitlines()
        for path in sorted(tmp_path.glob("referral_report/*.csv"))
    ]
    ids = [
        int(row["referral_details_id"])
        for lines in part_files
        for row in csv.DictReader(lines)
    ]
    assert len(part_files) > 1
    assert ids == list(range(101, 101 + len(ids)))


@pytest.mark.parametrize(
    "fault", [{"transaction_at": "yesterday"}, {"timezone_transaction": "Mars/Base"}]
)
def test_strict_mode_fails_before_writing_output(spark, tmp_path, fault):
    input_dir = write_tables(
        tmp_path,
        user_referrals=[referral("r")],
        paid_transactions=[payment("uncited", **fault)],
    )
    with pytest.raises(SourceError, match=next(iter(fault.values()))):
        referral_report(spark, input_dir, str(tmp_path / "output"), strict=True)
    assert not (tmp_path / "output").exists()


def test_missing_table_or_column_raises_source_error(spark, tmp_path):
    with pytest.raises(SourceError, match="user_referrals is missing"):
        referral_report(spark, str(tmp_path))
    input_dir = write_tables(tmp_path)
    pq.write_table(
        pq.read_table(f"{input_dir}/lead_log.parquet").drop(["current_status"]),
        f"{input_dir}/lead_log.parquet",
    )
    with pytest.raises(
        SourceError, match="lead_log lacks these columns: current_status"
    ):
        referral_report(spark, input_dir)


@pytest.mark.parametrize("unkeyed", [False, True])
def test_report_shuffles_full_rows_once(spark, tmp_path, unkeyed):
    with large_source(spark, tmp_path) as source:
        assert (
            wide_shuffles(
                build_report(
                    open_tables(spark, source, InputOptions(whole_row_copies=unkeyed))
                )
            )
            == 1
        )


def test_unnumbered_report_shuffles_full_rows_twice_after_predicate_pushdown(
    spark, tmp_path
):
    with large_source(spark, tmp_path) as source:
        report_df = steps.unnumbered_report(spark, source).where("referee_phone = '1'")
        assert wide_shuffles(report_df) == 2
        assert "EqualTo(referee_phone,1)" in get_executed_plan(report_df)


def test_distinct_rows_sharing_an_id_join_to_their_own_referrer(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        user_referrals=[
            referral(key, referrer_id=name)
            for key in ("r", None)
            for name in ("ana", "bo")
        ]
        * 2,
        user_logs=[member(name, name=name) for name in ("ana", "bo")],
    )
    actual = (
        steps.unnumbered_report(spark, input_dir)
        .select("referral_id", "referrer_id", "referrer_name")
        .collect()
    )
    assert_same_rows(
        actual,
        [(key, name, name.title()) for key in ("r", None) for name in ("ana", "bo")],
    )
