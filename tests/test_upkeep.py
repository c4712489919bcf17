from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col

from tests.compare import assert_same_rows
from tests.plans import written_plans
from tests.rows import create_df, member, payment, referral, update, write_tables
from tests.shuffles import large_source, wide_shuffles, written_rows
from vouchmark.plans.audit import enrichment
from vouchmark.plans.upkeep.backfill import publish_months, report_monthly_backfill
from vouchmark.plans.upkeep.refresh import report_incremental_refresh
from vouchmark.plans.upkeep.versions import referral_upsert
from vouchmark.sources import store
from vouchmark.sources.files import Location
from vouchmark.sources.store import AppendTable, KeyedTable

LATER = "2024-06-01T00:00:00Z"
LATEST = "2024-06-02T00:00:00Z"


def list_parquet_files(directory):
    return set(Path(directory).rglob("*.parquet"))


def test_batch_replaces_rows_by_key_before_and_after_compaction(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), key=["key"], compact_every=3)
    batches = [
        [("a", 1), ("a", 2), ("b", 1), (None, 1)],
        [("a", 3)],
        [(None, 4), (None, 4)],
        [("a", 5), ("c", 5)],
    ]
    expected = []
    for batch_id, rows in enumerate(batches):
        assert table.add(
            f"batch-{batch_id}", create_df(spark, rows, "key string, n bigint")
        )
        expected = [row for row in expected if row[0] not in dict(rows)] + rows
        assert_same_rows(
            KeyedTable(spark, str(tmp_path), key=["key"]).read().collect(), expected
        )
    assert list(tmp_path.glob("*-compacted-*"))
    assert not table.add(
        "batch-1", create_df(spark, [("a", 9)], "key string, n bigint")
    )


def test_stale_version_is_ignored_after_compaction(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), key=["key"], version=["version"], compact_every=2
    )
    for batch_id, rows in enumerate(
        [[("a", 5), ("b", None)], [("a", 7)], [("a", 6), ("b", 1)], [("a", 7)]]
    ):
        table.add(
            f"batch-{batch_id}", create_df(spark, rows, "key string, version bigint")
        )
    assert sorted(table.read().collect()) == [("a", 7), ("b", 1)]


def test_compaction_preserves_appended_rows_and_batch_labels(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), compact_every=2)
    for batch_id in (0, 1, 2, 1):
        table.add(f"batch-{batch_id}", spark.range(batch_id, batch_id + 2))
    assert list(tmp_path.glob("*-compacted-*"))
    assert sorted(row.id for row in table.read().collect()) == [0, 1, 1, 2, 2, 3]
    assert sorted(row.id for row in table.read_newest().collect()) == [2, 3]


def test_failed_batch_is_not_committed_and_can_be_retried(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path))
    table.add("first", spark.range(3))
    with pytest.raises(PySparkException, match="executor lost"):
        table.add(
            "second",
            spark.range(3, 11).where(
                assert_true(col("id") < 10, "executor lost").isNull()
            ),
        )
    assert (table.labels(), table.read().count()) == (["first"], 3)
    table.add("second", spark.range(3, 11))
    assert sorted(row.id for row in table.read().collect()) == list(range(11))


def test_directory_count_and_manifest_size_stay_bounded(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store, "REMEMBERED_LABELS", 3)
    AppendTable(spark, str(tmp_path)).add("earlier-run", spark.range(-1, 0, 1, 1))
    table = AppendTable(spark, str(tmp_path), compact_every=3)
    with monkeypatch.context() as listing_patch:
        listing_patch.delattr(Location, "_matches")
        listing_patch.delattr(Location, "entries")
        for batch_id in range(16):
            table.add(f"batch-{batch_id}", spark.range(batch_id, batch_id + 1, 1, 1))
    assert sorted(row.id for row in table.read().collect()) == list(range(-1, 16))
    assert table.labels() == ["batch-13", "batch-14", "batch-15"]
    assert len(list(tmp_path.glob("0*"))) <= 7
    assert "earlier-run" in table.unused_folders()[0]


def test_upsert_detects_changed_export_with_same_row_count(spark, tmp_path):
    update_a = update("a", 1)
    update_b = update("b", 1)
    output_dir = str(tmp_path / "out")
    referral_upsert(
        spark,
        write_tables(tmp_path / "first", referral_updates=[update_a, update_a]),
        output_dir,
    )
    corrected_source = write_tables(
        tmp_path / "second", referral_updates=[update_a, update_b]
    )
    assert sorted(
        row.referral_id
        for row in referral_upsert(spark, corrected_source, output_dir).collect()
    ) == ["a", "b"]
    files_before = list_parquet_files(output_dir)
    referral_upsert(
        spark,
        write_tables(
            tmp_path / "resent", referral_updates=[update_b, update_a, update_b]
        ),
        output_dir,
    )
    assert list_parquet_files(output_dir) == files_before


def test_upsert_scans_updates_twice_regardless_of_pending_days(spark, tmp_path):
    with written_plans() as plans:
        referral_upsert(
            spark,
            write_tables(
                tmp_path, referral_updates=[update("a", day) for day in range(1, 6)]
            ),
        )
    assert len(plans) == 7
    assert sum("referral_updates.parquet" in plan for plan in plans) == 1


def test_incremental_refresh_audits_only_newer_updates(spark, tmp_path):
    tables = {
        "user_referrals": [
            referral("loses a row"),
            referral("stays", transaction_id=None),
        ],
        "paid_transactions": [payment(), payment(transaction_status="VOID")],
    }
    updates = [update("loses a row", 1, transaction_id=None), update("new", 2)]
    output_dir = str(tmp_path / "out")

    def run_refresh(run_name, update_rows):
        source = write_tables(
            tmp_path / run_name, referral_updates=update_rows, **tables
        )
        return sorted(
            row[:2]
            for row in report_incremental_refresh(spark, source, output_dir).collect()
        )

    assert run_refresh("first", updates[:1]) == [(103, "stays"), (104, "loses a row")]
    final_rows = run_refresh("second", updates)
    assert final_rows == [
        (103, "stays"),
        (104, "loses a row"),
        (105, "new"),
        (106, "new"),
    ]
    files_before = list_parquet_files(output_dir)
    assert (run_refresh("again", updates), list_parquet_files(output_dir)) == (
        final_rows,
        files_before,
    )


def test_backfill_writes_only_pending_month_partitions(spark, tmp_path):
    report_df = spark.sql(
        "VALUES ('2025-01-31 23:59'), ('2025-02-01 00:00'), ('2025-03-01'), (NULL)"
    ).select(col("col1").cast("timestamp_ntz").alias("referral_at"))
    output_dir = str(tmp_path)
    january_dir = tmp_path / "referral_month=2025-01"
    february_dir = tmp_path / "referral_month=2025-02"
    assert publish_months(report_df, output_dir, ["2025-01", "2025-02"]) == [
        "2025-01",
        "2025-02",
    ]
    (february_dir / "_SUCCESS").unlink()
    original_january_files = list_parquet_files(january_dir)
    assert publish_months(report_df, output_dir) == ["2025-02", "2025-03", "unknown"]
    assert publish_months(report_df, output_dir) == []
    assert list_parquet_files(january_dir) == original_january_files

    other_month_files = list_parquet_files(output_dir) - original_january_files
    assert publish_months(report_df, output_dir, ["2025-01"], redo=True) == ["2025-01"]
    assert list_parquet_files(january_dir).isdisjoint(original_january_files)
    assert (
        list_parquet_files(output_dir) - list_parquet_files(january_dir)
        == other_month_files
    )
    assert spark.read.parquet(output_dir).count() == 4

    assert publish_months(
        report_df.where("month(referral_at) > 1"), output_dir, ["2025-01"], redo=True
    ) == ["2025-01"]
    assert spark.read.parquet(output_dir).count() == 3


def test_backfill_job_resumes_overwrites_on_redo_and_skips_completed_months(
    spark, tmp_path
):
    timestamps = ["2024-04-30T20:00:00Z", "2024-06-30T10:00:00Z", "?"]
    rows = [
        referral(f"r{i}", referral_at=timestamp)
        for i, timestamp in enumerate(timestamps)
    ]
    source = write_tables(tmp_path / "in", user_referrals=rows)
    output_dir = str(tmp_path / "out")

    def backfill_and_get_min_ids(input_dir, **kwargs):
        summary_df = report_monthly_backfill(spark, input_dir, output_dir, **kwargs)
        return dict(summary_df.select("referral_month", "min_details_id").collect())

    assert backfill_and_get_min_ids(source, months=["2024-06"]) == {"2024-06": 102}
    assert backfill_and_get_min_ids(source) == {
        "2024-05": 101,
        "2024-06": 102,
        "unknown": 103,
    }
    with written_plans() as plans:
        backfill_and_get_min_ids(source)
    assert plans == []
    extended_source = write_tables(
        tmp_path / "grown", user_referrals=[*rows, referral("earliest", row_no=0)]
    )
    assert backfill_and_get_min_ids(extended_source, months=["2024-06"], redo=True) == {
        "2024-05": 101,
        "2024-06": 103,
        "unknown": 103,
    }


def test_single_month_backfill_joins_only_required_members_and_payments(
    spark, tmp_path
):
    june_referral = referral(
        "june",
        referral_at="2024-06-10T03:00:00Z",
        referrer_id="bo",
        transaction_id="own",
    )
    source = write_tables(
        tmp_path,
        user_referrals=[
            referral("a", row_no=-2, transaction_id="twice"),
            referral("b", row_no=-1),
            june_referral,
        ],
        user_logs=[member(), member("bo")],
        paid_transactions=[
            payment(),
            payment("own"),
            payment("twice"),
            payment("twice", transaction_status="VOID"),
        ],
    )
    with (
        patch.object(
            enrichment, "payment_versions", wraps=enrichment.payment_versions
        ) as payments_spy,
        patch.object(
            enrichment, "latest_members", wraps=enrichment.latest_members
        ) as members_spy,
    ):
        [summary] = report_monthly_backfill(spark, source, months=["2024-06"]).collect()
    assert (summary.report_rows, summary.min_details_id) == (1, 104)
    assert {row.transaction_id for row in payments_spy.call_args.args[0].collect()} == {
        "own",
        "twice",
    }
    assert [row.user_id for row in members_spy.call_args.args[0].collect()] == ["bo"]


def test_initial_refresh_shuffles_full_referral_rows_once(spark, tmp_path):
    with large_source(spark, tmp_path) as source, written_rows() as writes:
        report_incremental_refresh(spark, source)
        assert sum(map(wide_shuffles, writes)) == 1


def test_upsert_above_broadcast_threshold_replaces_only_matching_keys(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr("vouchmark.operators.sieve.WORDS", 1)
    table = KeyedTable(spark, str(tmp_path), ["key"])
    keys = [None, *range(200)]
    table.add(
        "first",
        create_df(spark, [(key, "old") for key in keys], "key bigint, value string"),
    )
    table.add(
        "second",
        create_df(
            spark, [(key, "new") for key in keys[:20]], "key bigint, value string"
        ),
    )
    assert_same_rows(
        table.read().collect(),
        [(key, "new" if key in keys[:20] else "old") for key in keys],
    )
