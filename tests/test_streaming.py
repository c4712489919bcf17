import time
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from tests.compare import assert_matches_sql, assert_same_rows
from tests.csv_files import HEADERS, make_referral_line, write_files
from tests.odd_rows import generate_edge_case_tables
from tests.plans import get_executed_plan
from tests.rows import (
    configured,
    make_log_entry,
    payment,
    referral,
    write_table,
    write_tables,
)
from vouchmark import sqlspec
from vouchmark.streaming.alerts import ReferrerSessions, TransactionReuse
from vouchmark.streaming.audit import CsvIngest
from vouchmark.streaming.job import build_batch_day_filter
from vouchmark.streaming.payments import PaymentMatch
from vouchmark.streaming.state import HourlyReferrals, MemberSnapshot, RewardLogState


class StreamFeeder:
    """Test helper that feeds rows to a streaming job, restarting the job for each batch of input."""

    def __init__(self, spark, folder, job_class, **job_kwargs):
        self.inbox = folder / "inbox"
        self.new_job = lambda: job_class(spark, str(folder / "job"), **job_kwargs)
        self._deliveries = 0

    def deliver(self, *rows_per_input, crash=False):
        """With ``crash``, the job first fails after writing the batch but before Spark commits it to the checkpoint."""
        self._deliveries += 1
        job = self.new_job()
        for name, rows in zip(job.inputs, rows_per_input):
            write_table(self.inbox / name / f"{self._deliveries}.parquet", name, rows)
        if crash:
            self._crash()
        job.catch_up(str(self.inbox))
        return job.result()

    def _crash(self):
        failing_job = self.new_job()
        original_store = failing_job.store

        def store_then_fail(label, batch_df):
            original_store(label, batch_df)
            raise RuntimeError("power cut")

        failing_job.store = store_then_fail
        with pytest.raises(StreamingQueryException, match="power cut"):
            failing_job.catch_up(str(self.inbox))


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with configured(spark, {"spark.sql.shuffle.partitions": 2}):
        yield


def at(time_of_day):
    return datetime.fromisoformat(f"2024-05-10T{time_of_day}")


def make_referral_at(referral_id, time_of_day, **overrides):
    return referral(referral_id, referral_at=f"2024-05-10T{time_of_day}Z", **overrides)


def test_streaming_member_snapshot_matches_batch_snapshot(spark, tmp_path):
    user_logs = generate_edge_case_tables(seed=3)["user_logs"]
    feeder = StreamFeeder(spark, tmp_path, MemberSnapshot)
    feeder.deliver(user_logs[200:], crash=True)
    feeder.deliver(user_logs[:100])
    folder = write_tables(tmp_path, user_logs=user_logs)
    assert_matches_sql(
        feeder.deliver(user_logs[50:250]),
        sqlspec.load_statement("member_snapshot"),
        folder,
    )


def test_reward_state_uses_file_order_not_arrival_order(spark, tmp_path):
    entries = [
        make_log_entry("r", "2024-05-10T09:00:00Z", True),
        make_log_entry("r", "2024-05-10T08:00:00Z"),
        make_log_entry("r", "?", None),
    ]
    feeder = StreamFeeder(spark, tmp_path, RewardLogState)
    last_id = entries[2]["id"]
    assert feeder.deliver([*entries[1:], make_log_entry(None, None)]).collect() == [
        ("r", last_id, at("08:00"), False, None)
    ]
    assert feeder.deliver(entries[:2], crash=True).collect() == [
        ("r", last_id, at("08:00"), True, at("09:00"))
    ]


def test_running_query_processes_new_files(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    job = RewardLogState(spark, str(tmp_path / "job"))
    (input_dir / "user_referral_logs").mkdir(parents=True)
    query = job.start(*job.arrivals(str(input_dir)), every="100 milliseconds")
    try:
        for granted in (False, True):
            write_table(
                tmp_path / "landing.parquet",
                "user_referral_logs",
                [make_log_entry("r", None, granted)],
            )
            (tmp_path / "landing.parquet").rename(
                input_dir / "user_referral_logs" / f"{granted}.parquet"
            )
            # Call twice: the first call can return after a file listing that started before this file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
            assert [row.is_reward_granted for row in job.result().collect()] == [
                granted
            ]
    finally:
        query.stop()


def test_hourly_counts_include_late_rows_and_ignore_duplicates(spark, tmp_path):
    first_referral = make_referral_at("a", "03:00:00", referral_source=None)
    feeder = StreamFeeder(spark, tmp_path, HourlyReferrals)
    feeder.deliver(
        [
            first_referral,
            referral("next year", referral_at="2025-05-10T03:00:00Z"),
            make_referral_at("broken", "25:00:00"),
        ],
        crash=True,
    )
    late_referral = make_referral_at(
        "b",
        "03:59:59.999",
        referral_source=None,
        referrer_id=None,
        referral_reward_id=None,
    )
    expected = [
        (at("03:00"), None, 2, 1, 1),
        (datetime(2025, 5, 10, 3), "User Sign Up", 1, 1, 0),
    ]
    assert_same_rows(
        feeder.deliver([first_referral, late_referral]).collect(), expected
    )


def test_late_referral_merges_two_sessions(spark, tmp_path):
    event_times = [
        "01:00:00",
        "01:00:00",
        "01:10:00",
        "01:30:00",
        "01:35:00",
        "01:39:00",
        "01:49:00.001",
    ]
    referrals = [
        make_referral_at(f"r{i}", event_time)
        for i, event_time in enumerate(event_times)
    ]
    feeder = StreamFeeder(spark, tmp_path, ReferrerSessions)
    separate_sessions = [
        ("ana", at("01:00"), at("01:10"), 3),
        ("ana", at("01:30"), at("01:39"), 3),
    ]
    assert_same_rows(feeder.deliver(referrals).collect(), separate_sessions)
    merged_df = feeder.deliver(
        [make_referral_at("late", "01:20:00"), referrals[0]], crash=True
    )
    assert merged_df.collect() == [("ana", at("01:00"), at("01:39"), 7)]


def test_session_spans_midnight_and_batch_day_filter_is_pushed_down(spark, tmp_path):
    feeder = StreamFeeder(spark, tmp_path, ReferrerSessions)
    assert (
        feeder.deliver(
            [
                make_referral_at("a", "23:41:00"),
                make_referral_at("b", "23:50:00"),
                make_referral_at("noon", "12:00:00"),
            ]
        ).collect()
        == []
    )
    after_midnight = referral("c", referral_at="2024-05-11T00:00:00Z")
    assert feeder.deliver([after_midnight]).collect() == [
        ("ana", at("23:41"), datetime(2024, 5, 11), 3)
    ]
    table = feeder.new_job().table
    assert "EqualTo(day,2024-05-11)" in get_executed_plan(
        table.read(lambda df: df.where(build_batch_day_filter(table.read_newest())))
    )
    assert feeder.new_job().alerts.read_newest().count() == 1


def test_reuse_alerts_are_updated_when_original_referral_arrives_late(spark, tmp_path):
    original = referral("owner", referrer_id="bo")
    second = referral("2nd")
    third = referral("3rd")
    fourth = referral("4th")
    feeder = StreamFeeder(spark, tmp_path, TransactionReuse)
    assert feeder.deliver([second, third, third]).collect() == [
        ("3rd", "pay", "2nd", True)
    ]
    feeder.deliver([original, second], crash=True)
    assert sorted(feeder.deliver([fourth]).collect()) == [
        (referral_id, "pay", "owner", False) for referral_id in ("2nd", "3rd", "4th")
    ]


def test_payments_match_within_thirty_days_regardless_of_arrival_order(spark, tmp_path):
    referrals = {
        name: referral(name, transaction_id=name)
        for name in ("early", "late", "unpaid")
    }
    boundary_payment = payment(
        "late", transaction_at="2024-06-09T03:00:00Z", transaction_status="paid"
    )
    non_matching_payments = [
        payment("unpaid", transaction_at="2024-05-10T03:00:00Z"),
        payment("unpaid", transaction_at="2024-06-09T03:00:00.001Z"),
        payment("unpaid", transaction_status="PAID "),
    ]
    feeder = StreamFeeder(spark, tmp_path, PaymentMatch)
    assert not any(
        row.matched
        for row in feeder.deliver([referrals["late"]], [payment("early")]).collect()
    )
    result_df = feeder.deliver(
        list(referrals.values()),
        [boundary_payment, payment("late"), payment("early"), *non_matching_payments],
        crash=True,
    )
    assert_same_rows(
        result_df.select("referral_id", "transaction_at", "matched").collect(),
        [
            ("early", at("04:00"), True),
            ("late", at("04:00"), True),
            ("late", datetime(2024, 6, 9, 3), True),
            ("unpaid", None, False),
        ],
    )
    assert [
        feeder.new_job().overdue(datetime(2024, 6, day)).count() for day in (9, 10)
    ] == [0, 1]


def test_csv_files_are_ingested_exactly_once(spark, tmp_path):
    feeder = StreamFeeder(spark, tmp_path, CsvIngest)
    header = HEADERS["user_referrals"]
    write_files(
        feeder.inbox,
        {
            "user_referrals/b.csv": [
                header,
                make_referral_line("r"),
                make_referral_line("r"),
                "too,short",
            ]
        },
    )
    feeder.deliver()
    write_files(
        feeder.inbox,
        {
            "user_referrals/a.csv": [header, make_referral_line("s")],
            "user_referrals/c.csv": ["id", "1"],
        },
    )
    loaded_rows = (
        feeder.deliver(crash=True)
        .select("file_name", "referral_id", "referral_at")
        .collect()
    )
    assert sorted(loaded_rows) == [
        (f"user_referrals/{file_stem}.csv", referral_id, at("03:00:00.250"))
        for file_stem, referral_id in ("as", "br", "br")
    ]
    assert sorted(row.reason for row in feeder.new_job().rejected.read().collect()) == [
        "bad_header",
        "bad_shape",
    ]


def test_hidden_csv_files_are_ingested_exactly_once(spark, tmp_path):
    feeder = StreamFeeder(spark, tmp_path, CsvIngest)
    file_names = ["user_referrals/.b.csv", "user_referrals/_late.csv"]
    for count, file_name in enumerate(file_names, 1):
        write_files(
            feeder.inbox,
            {file_name: [HEADERS["user_referrals"], make_referral_line(file_name)]},
        )
        assert (
            sorted(row.file_name for row in feeder.deliver().collect())
            == file_names[:count]
        )


def test_running_ingest_detects_hidden_file_and_skips_in_progress_upload(
    spark, tmp_path
):
    input_dir = tmp_path / "inbox"
    job = CsvIngest(spark, str(tmp_path / "job"), settle_seconds=1.5)
    (input_dir / "user_referrals").mkdir(parents=True)
    query = job.start(*job.arrivals(str(input_dir)), every="100 milliseconds")
    lines = [HEADERS["user_referrals"]]

    def wait_for_row_counts_by_file(min_rows):
        deadline = time.time() + 120
        while time.time() < deadline and not (
            job.table.labels() and job.result().count() >= min_rows
        ):
            time.sleep(0.2)
        return dict(job.result().groupBy("file_name").count().collect())

    try:
        for _ in range(20):
            lines.append(make_referral_line("r"))
            write_files(input_dir, {"user_referrals/.a.csv": lines})
            time.sleep(0.2)
        (input_dir / "user_referrals/.a.csv").rename(input_dir / "user_referrals/a.csv")
        assert wait_for_row_counts_by_file(20) == {"user_referrals/a.csv": 20}
        write_files(input_dir, {"user_referrals/_late.csv": lines[:2]})
        assert wait_for_row_counts_by_file(21) == {
            "user_referrals/a.csv": 20,
            "user_referrals/_late.csv": 1,
        }
    finally:
        query.stop()
