"""Tests for the referral program's flat export. All rows are synthetic, and some files are deliberately malformed."""

import csv

import pytest

from tests.csv_files import HEADERS, make_referral_line, write_files
from tests.rows import configured
from vouchmark.cli import main
from vouchmark.plans.audit.flat import flat_export_audit
from vouchmark.sources.tables import SourceError

NAMES = {
    '"ann\nlee"': "Ann\nLee",
    '"é,\r\n""x""\n"': 'É,\r\n"X"\n',
    '"a\rb"': "A\rB",
    ' 5" ': ' 5" ',
    '"null"': None,
    '""': None,
    "N/A": None,
}


def make_export_files(**lines_by_table):
    return {
        f"{name}.csv": [header, *lines_by_table.get(name, [])]
        for name, header in HEADERS.items()
    }


def test_report_preserves_records_and_order_across_splits(spark, tmp_path):
    referrals = [
        make_referral_line(f"r{99 - number}", name)
        for number, name in enumerate([*NAMES] * 6)
    ]
    files = make_export_files(
        user_referrals=[*referrals, referrals[0]],
        paid_transactions=["t,PAID,null,null,null,NEW"],
    )
    files["user_referral_statuses.csv"] = [
        '﻿"a\nnote",created_at,description,id',
        '"x\ny",null,Menunggu,1',
        f"x,null,Berhasil,{2**63 - 1}",
    ]
    source = write_files(tmp_path / "in", files | {"desktop.ini": ['"never closed']})
    with configured(spark, {"spark.sql.files.maxPartitionBytes": 300}):
        report = sorted(
            flat_export_audit(spark, source, str(tmp_path / "new/out")).collect()
        )

    expected = [
        (101 + number, f"r{99 - number}", name)
        for number, name in enumerate([*NAMES.values()] * 6)
    ]
    assert [
        (row.referral_details_id, row.referral_id, row.referee_name) for row in report
    ] == expected
    assert {
        (row.referral_status, row.transaction_status, row.is_business_logic_valid)
        for row in report
    } == {("Menunggu", "Paid", True)}
    written = []
    for part_file in sorted(tmp_path.glob("new/out/referral_report/*.csv")):
        with part_file.open(newline="", encoding="utf-8") as file:
            written += [
                (int(row["referral_details_id"]), row["referee_name"])
                for row in csv.DictReader(file)
            ]
    assert written == [(number, name or "") for number, _, name in expected]


@pytest.mark.parametrize(
    "lines, message",
    [
        (None, r"missing from .*: lead_log\.csv"),
        ([], r"no header in lead_log\.csv"),
        (
            [HEADERS["lead_log"].replace("lead_id", "other")],
            r"lead_log\.csv lacks these columns: lead_id",
        ),
        ([HEADERS["lead_log"] + ",id"], r"lead_log\.csv repeats these columns: id"),
        (
            [HEADERS["lead_log"], '1,"open,,,,,', "2,b,,,,,"],
            r"lead_log\.csv has a quote that is never closed",
        ),
        (
            [HEADERS["lead_log"], '1,"a\nb",,,,,', "2,short"],
            r"bad_shape in lead_log\.csv, line 4",
        ),
        (
            [HEADERS["lead_log"], f"{2**63},b,,,,,"],
            r"bad_type in lead_log\.csv, line 2",
        ),
    ],
)
def test_missing_or_malformed_file_raises_with_file_name(
    spark, tmp_path, lines, message
):
    files = {
        name: rows
        for name, rows in (make_export_files() | {"lead_log.csv": lines}).items()
        if rows is not None
    }
    with pytest.raises(SourceError, match=message):
        flat_export_audit(
            spark, write_files(tmp_path / "in", files), str(tmp_path / "out")
        )
    assert not (tmp_path / "out").exists()


def test_permissive_loader_accepts_multi_line_fields_when_enabled(spark, tmp_path):
    source = write_files(
        tmp_path / "in",
        make_export_files(
            user_referrals=[make_referral_line("r", '"a\nb"'), '"too\nshort"']
        ),
    )
    main(["csv_load_audit", source, str(tmp_path), "--multi-line-fields"])
    assert (
        spark.read.parquet(str(tmp_path / "loaded/user_referrals")).first().referee_name
        == "a\nb"
    )
    assert spark.read.parquet(str(tmp_path / "rejected_lines")).collect() == [
        ("user_referrals.csv", 4, '"too\nshort"', "bad_shape")
    ]
