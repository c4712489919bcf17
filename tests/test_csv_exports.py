"""Tests for loading CSV exports. All lines are synthetic, and some are deliberately malformed."""

import pytest

from tests.compare import assert_same_rows
from tests.csv_files import HEADERS, make_referral_line, write_files
from tests.plans import get_executed_plan, written_plans
from tests.rows import configured
from vouchmark.plans.audit.package import audit_package
from vouchmark.plans.audit.report import referral_report_from_csv
from vouchmark.plans.quality.exports import (
    csv_folder_schema,
    csv_load_audit,
    csv_referrals,
)
from vouchmark.sources.csv_exports import CsvLoad
from vouchmark.sources.tables import InputOptions, SourceError


def test_every_line_gets_exactly_one_outcome(spark, tmp_path):
    valid = ["1,r,null,junk time,TRUE", '-2," r ","N/A",,"false"']
    bad_shape = ["3,r,t", '4,"r,t,,true', " "]
    bad_type = ["5.0,r,t,,true", "6,r,t,,yes", "1" * 19 + ",r,t,,true"]
    files = {
        "user_referral_logs/a b+%41.csv": [
            HEADERS["user_referral_logs"],
            *valid,
            "",
            *bad_shape,
            *bad_type,
        ],
        "user_referral_logs/late.csv": ["", HEADERS["user_referral_logs"], valid[0]],
        "unknown/deep/x.csv": ["a,b", "1,2"],
    }
    audit_df = csv_load_audit(
        spark, write_files(tmp_path / "in put", files), str(tmp_path / "out")
    )
    assert sorted(audit_df.collect()) == [
        ("unknown/deep/x.csv", "unknown", False, 0, 1, 0, 0, 0),
        ("user_referral_logs/a b+%41.csv", "user_referral_logs", True, 2, 0, 3, 3, 3),
        ("user_referral_logs/late.csv", "user_referral_logs", False, 0, 2, 0, 0, 0),
    ]
    loaded = (
        spark.read.parquet(str(tmp_path / "out/loaded/user_referral_logs"))
        .orderBy("file_order")
        .collect()
    )
    assert [row[:5] for row in loaded] == [
        (1, "r", None, "junk time", True),
        (-2, " r ", None, None, False),
    ]
    rejected_df = spark.read.parquet(str(tmp_path / "out/rejected_lines")).where(
        "reason != 'bad_header'"
    )
    assert sorted(rejected_df.select("line_no", "line_text").collect()) == list(
        enumerate(bad_shape + bad_type, 5)
    )


def test_audit_includes_files_spark_treats_as_hidden(spark, tmp_path):
    file_names = [
        f"user_referrals/{name}.csv" for name in (".b", "_late", "_old/x", "a")
    ]
    lines = [HEADERS["user_referrals"], make_referral_line("r")]
    files = dict.fromkeys([*file_names, "user_referrals/_temporary/0/part.csv"], lines)
    audit_df = csv_load_audit(spark, write_files(tmp_path, files))
    assert sorted(audit_df.select("file_name", "accepted").collect()) == [
        (name, 1) for name in file_names
    ]


def test_single_table_load_scans_only_its_path_and_stores_typed_columns(
    spark, tmp_path
):
    files = {
        f"{name}/1.csv": [header, make_referral_line("r")]
        for name, header in HEADERS.items()
    }
    with written_plans() as plans:
        df = csv_referrals(spark, write_files(tmp_path, files)).select(
            "referral_reward_id"
        )
    assert df.collect() == [(1,)]
    assert all(f"(1 paths)[file:{tmp_path}/user_referrals]" in plan for plan in plans)
    assert "ReadSchema: struct<bigint_5:bigint>" in get_executed_plan(df)


def test_columns_can_be_resolved_by_name(spark, tmp_path):
    files = {
        "user_referral_statuses/moved.csv": [
            'note,"description",created_at,id',
            "x,Berhasil,,2",
            "short,line",
        ],
        "user_referral_statuses/lacking.csv": ["id,description", "1,Menunggu"],
    }
    folder = write_files(tmp_path, files)
    options = InputOptions(columns_by_name=True)
    assert (
        CsvLoad.from_folder(spark, folder).accepted("user_referral_statuses").isEmpty()
    )
    load = CsvLoad.from_folder(spark, folder, reading=options)
    assert [row[:3] for row in load.accepted("user_referral_statuses").collect()] == [
        (2, "Berhasil", None)
    ]
    assert sorted(row.reason for row in load.rejected().collect()) == [
        "bad_header",
        "bad_shape",
    ]


def test_line_numbers_and_headers_carry_across_splits(spark, tmp_path):
    lines = [f"{number},status {number}," for number in range(2, 3000)]
    files = {
        "user_referral_statuses/big.csv": [HEADERS["user_referral_statuses"], *lines],
        "user_referral_statuses/small.csv": [
            HEADERS["user_referral_statuses"],
            *lines[:5],
        ],
        "user_referral_statuses/wrong.csv": ["id,text,time", *lines],
    }
    with configured(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": 5000,
            "spark.sql.files.openCostInBytes": 0,
        },
    ):
        load = CsvLoad.from_folder(spark, write_files(tmp_path, files, line_end="\r\n"))
    actual = (
        load.accepted("user_referral_statuses")
        .select("id", "file_order.line_no", "created_at")
        .collect()
    )
    assert_same_rows(
        actual, [(number, number, None) for number in [*range(2, 3000), *range(2, 7)]]
    )


def test_duplicate_join_keys_fan_out_and_duplicate_rows_keep_first_position(
    spark, tmp_path
):
    rows = {
        "user_referrals": [
            make_referral_line("b", '" a,""é"" "'),
            make_referral_line("null"),
            make_referral_line("b", '" A,""É"" "'),
        ],
        "user_referral_statuses": ["1,Menunggu,", "1,Berhasil,", "1,Menunggu,"],
        "paid_transactions": ["t,VOID,,,,NEW", "t,PAID,,,,NEW", "t,void,,,,new"],
        "user_referral_logs": [
            "9,b,,2024-05-01T00:00:00Z,",
            "1,b,,2024-05-02T00:00:00Z,",
            "9,b,,2024-05-01T00:00:00Z,",
        ],
    }
    files = {
        f"{name}.csv": [header, *rows.get(name, [])] for name, header in HEADERS.items()
    }
    files["user_referrals/later.csv"] = [
        HEADERS["user_referrals"],
        make_referral_line("b", status=7),
        "too,short",
    ]
    report = sorted(
        referral_report_from_csv(
            spark, write_files(tmp_path / "in", files), str(tmp_path / "out")
        ).collect()
    )

    statuses = ("Menunggu", "Berhasil")
    payments = ("Void", "Paid")
    expected = [
        (referral_id, status, paid)
        for referral_id in ("b", None)
        for status in statuses
        for paid in payments
    ]
    assert [
        (row.referral_id, row.referral_status, row.transaction_status) for row in report
    ] == [
        *expected,
        *(("b", None, paid) for paid in payments),
    ]
    first = report[0]
    assert (
        first.referee_name,
        first.referral_at.microsecond,
        first.reward_granted_at.day,
    ) == (' A,"É" ', 250000, 2)
    assert spark.read.parquet(str(tmp_path / "out/rejected_lines")).collect() == [
        ("user_referrals/later.csv", 3, "too,short", "bad_shape")
    ]


def test_audit_package_publishes_all_outputs_in_one_run(spark, tmp_path):
    files = {f"{name}.csv": [header] for name, header in HEADERS.items()} | {
        "notes.ini": ["[folder]", "icon=1"]
    }
    files["user_referrals.csv"] += [make_referral_line("a"), make_referral_line("b")]
    output = tmp_path / "out"
    summary_df = audit_package(spark, write_files(tmp_path / "in", files), str(output))
    assert summary_df.where("dimension = 'all'").first().invalid_rows == 2
    row_counts = {"referral_report": 2, "data_dictionary": 22, "profiles": 44}
    assert {
        name: spark.read.csv(str(output / name), header=True).count()
        for name in row_counts
    } == row_counts


def test_schema_inference_uses_all_values_in_file(spark, tmp_path):
    lines = [
        "id,amount,flag,note,blank",
        *["1,2,TRUE,3,"] * 500,
        '-2,1.5e3,false,"x",NA',
        "wrong,width",
    ]
    actual = (
        csv_folder_schema(spark, write_files(tmp_path, {"any.csv": lines}))
        .orderBy("position")
        .collect()
    )
    assert [row.inferred_type for row in actual] == [
        "bigint",
        "double",
        "boolean",
        "string",
        "string",
    ]
    assert (actual[0].present_values, actual[-1].missing_values) == (501, 501)


def test_missing_table_raises(spark, tmp_path):
    files = {
        f"{name}/1.csv": [header]
        for name, header in HEADERS.items()
        if name != "user_logs"
    }
    with pytest.raises(SourceError, match="missing: user_logs"):
        referral_report_from_csv(spark, write_files(tmp_path, files))


def test_strict_mode_raises_on_rejected_line(spark, tmp_path):
    files = {f"{name}.csv": [header] for name, header in HEADERS.items()}
    files["user_referrals.csv"].append("too,short")
    folder = write_files(tmp_path / "in", files)
    with pytest.raises(SourceError, match="bad_shape in user_referrals.csv, line 2"):
        referral_report_from_csv(spark, folder, str(tmp_path / "out"), strict=True)
    assert not (tmp_path / "out").exists()
