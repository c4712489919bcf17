"""Tests for job outputs, scratch tables and the command-line interface."""

from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from tests.rows import (
    make_log_entry,
    member,
    payment,
    referral,
    write_table,
    write_tables,
)
from vouchmark.cli import main
from vouchmark.plans.audit.cleaning import clean_tables
from vouchmark.plans.audit.explain import verdict_policy_comparison
from vouchmark.plans.insights.dashboard import report_summary
from vouchmark.plans.quality.consistency import join_coverage
from vouchmark.plans.quality.faults import source_value_quarantine
from vouchmark.plans.quality.profiles import table_profiles
from vouchmark.sources.schemas import SOURCE_TABLES
from vouchmark.sources.sinks import publish_csv, publish_parquet
from vouchmark.streaming.state import RewardLogState
from vouchmark.workspace import LoopState, materialize, scratch_scope, get_shared_folder


def test_writes_one_profile_per_table_even_when_empty(spark, tmp_path):
    table_profiles(
        spark, write_tables(tmp_path / "first", user_logs=[member()]), str(tmp_path)
    )
    table_profiles(spark, write_tables(tmp_path / "second"), str(tmp_path))
    assert len(list(tmp_path.glob("profiles/*/*.csv"))) == len(SOURCE_TABLES)
    lines = (
        next(tmp_path.glob("profiles/table_name=user_logs/*.csv"))
        .read_text()
        .splitlines()
    )
    assert lines[:2] == [
        "column_name,position,data_type,null_count,distinct_count",
        "id,1,bigint,0,0",
    ]


@pytest.mark.parametrize(
    "job, rows",
    [
        (clean_tables, 7),
        (join_coverage, 6),
        (verdict_policy_comparison, 5),
        (report_summary, 1),
    ],
)
def test_fixed_size_results_keep_row_count_on_empty_input(spark, tmp_path, job, rows):
    actual = job(
        spark, write_tables(tmp_path, user_referral_statuses=[], referral_rewards=[])
    ).collect()
    assert len(actual) == rows
    assert not any(metric for row in actual for metric in row[1:])


@pytest.mark.parametrize("publish", [publish_csv, publish_parquet])
def test_failed_write_preserves_previous_output(spark, tmp_path, publish):
    previous_df = publish(spark.range(0, 8, 1, 4), str(tmp_path / "result"))
    with pytest.raises(PySparkException, match="executor lost"):
        publish(
            spark.range(8).where("assert_true(id < 7, 'executor lost') IS NULL"),
            str(tmp_path / "result"),
        )
    assert (previous_df.count(), [path.name for path in tmp_path.glob("[!_]*")]) == (
        8,
        ["result"],
    )
    assert publish(spark.range(2), str(tmp_path / "result")).count() == 2
    assert len(list(tmp_path.glob("_previous/result-*/part-*"))) == 4


def test_clean_tables_are_written_with_parsed_local_timestamps(spark, tmp_path):
    payments = [payment(), payment(transaction_status="paid")]
    clean_tables(
        spark, write_tables(tmp_path / "in", paid_transactions=payments), str(tmp_path)
    )
    assert {path.name for path in tmp_path.glob("clean/*")} == set(SOURCE_TABLES)
    assert spark.read.parquet(str(tmp_path / "clean/paid_transactions")).collect() == [
        (
            payments[0]["row_no"],
            "pay",
            "Paid",
            datetime(2024, 5, 10, 11),
            "NORTH",
            "Asia/Jakarta",
            "New",
        )
    ]


def test_invalid_row_is_quarantined_once_with_all_columns(spark, tmp_path):
    invalid_row = member(
        None, membership_expired_date="lifetime", timezone_homeclub="club time"
    )
    source_value_quarantine(
        spark,
        write_tables(tmp_path / "in", user_logs=[member(), invalid_row, invalid_row]),
        str(tmp_path),
    )
    [quarantined_row] = spark.read.parquet(
        str(tmp_path / "quarantine/user_logs")
    ).collect()
    assert {column: quarantined_row[column] for column in invalid_row} == invalid_row
    assert [issue.problem for issue in quarantined_row.problems] == [
        "unreadable_time",
        "unknown_zone",
        "missing_key",
    ]


def test_cli_passes_options_to_batch_jobs(spark, tmp_path):
    input_dir = write_tables(
        tmp_path / "in", user_referrals=[referral("a"), referral("b")]
    )
    main(["referral_report", input_dir, str(tmp_path), "--first-id", "5", "--strict"])
    report_df = spark.read.csv(str(tmp_path / "referral_report"), header=True)
    assert sorted(row[:2] for row in report_df.collect()) == [("5", "a"), ("6", "b")]
    main(["referral_bursts", input_dir, str(tmp_path), "--min-referrals", "2"])
    assert spark.read.parquet(str(tmp_path / "referral_bursts")).count() == 2


def test_cli_lists_jobs_and_reports_missing_input(spark, tmp_path, capsys):
    with pytest.raises(SystemExit, match="0"):
        main(["--help"])
    assert "referral_report" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="Table user_logs is missing"):
        main(["member_snapshot", str(tmp_path), str(tmp_path)])


def test_cli_runs_stream_until_backlog_is_processed(spark, tmp_path):
    write_table(
        tmp_path / "inbox/user_referral_logs/1.parquet",
        "user_referral_logs",
        [make_log_entry("r", None, True)],
    )
    main(["stream_reward_log_state", str(tmp_path / "inbox"), str(tmp_path)])
    assert (
        RewardLogState(spark, str(tmp_path / "stream_reward_log_state"))
        .result()
        .first()
        .is_reward_granted
    )


def test_loop_state_keeps_only_latest_scratch_table_in_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    initial_paths = set(checkpoint_dir.iterdir())
    state = LoopState()
    df, _ = state.save(spark.range(5))
    assert state.save(df.where("id > 1"))[1] == 3
    assert len(set(checkpoint_dir.iterdir()) - initial_paths) == 1


def test_scratch_scope_deletes_only_its_own_tables(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    unscoped_df = materialize(spark.range(5))
    initial_paths = set(checkpoint_dir.iterdir())
    with scratch_scope():
        assert materialize(unscoped_df).count() == 5
    assert (set(checkpoint_dir.iterdir()), unscoped_df.count()) == (initial_paths, 5)


def test_checkpoint_dir_is_required_on_a_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
