"""Tests for CSV dumps from an external system. All data is synthetic."""

from datetime import datetime

import pytest

from tests.csv_files import write_files
from vouchmark.plans.audit.foreign import foreign_export_audit
from vouchmark.sources.csv_exports import DUMP, CsvLoad
from vouchmark.sources.schemas import SOURCE_TABLES
from vouchmark.sources.tables import InputOptions, SourceError

STATUSES_TABLE = "user_referral_statuses"


def load_dump(spark, folder, table, **options):
    load = CsvLoad.without_loss(spark, folder, [table], InputOptions(**options), DUMP)
    return load.accepted(table).drop("file_order")


def test_resolves_columns_per_file_and_preserves_text(spark, tmp_path):
    files = {
        f"{STATUSES_TABLE}/a b.csv": [
            "id,description,created_at",
            '1," é\n""x"", ",',
            '2,"",NA',
        ],
        f"{STATUSES_TABLE}/_late.csv": [
            'note,"created_at",description,id',
            '"two\nlines",,null,3',
        ],
    }
    write_files(tmp_path, files)
    folder = write_files(
        tmp_path,
        {f"{STATUSES_TABLE}/windows.csv": ["created_at,id,description", ",4,last"]},
        "\r\n",
    )
    rows = load_dump(
        spark, folder, STATUSES_TABLE, columns_by_name=True, multi_line_fields=True
    ).collect()
    assert sorted(rows) == [
        (1, ' é\n"x", ', None),
        (2, "", "NA"),
        (3, "null", None),
        (4, "last", None),
    ]
    with pytest.raises(SourceError, match="another order"):
        load_dump(spark, folder, STATUSES_TABLE, multi_line_fields=True)


def test_report_keeps_microseconds_and_is_unchanged_by_failed_runs(spark, tmp_path):
    files = {
        f"{name}/part.csv": [",".join([*spec.columns, "note"])]
        for name, spec in SOURCE_TABLES.items()
    }
    files["user_referrals/part.csv"].append(
        "1,2024-05-10 03:00:00.123456,a,,,,,,,,2024-05-10T03:00:00+07:00,,"
    )
    source = write_files(tmp_path / "in", files)
    output = tmp_path / "out"

    def run_audit():
        options = InputOptions(columns_by_name=True, utc_time_spellings=True)
        return foreign_export_audit(spark, source, str(output), reading=options)

    report_df = run_audit().select("referral_at", "updated_at")
    write_files(tmp_path / "in", {f"{STATUSES_TABLE}/bad.csv": ["id,created_at", "1,"]})
    with pytest.raises(SourceError, match=r"bad\.csv lacks these columns: description"):
        run_audit()
    write_files(
        tmp_path / "in",
        {
            f"{STATUSES_TABLE}/bad.csv": [
                "id,description,created_at,note",
                "1,too short",
            ]
        },
    )
    with pytest.raises(SourceError, match=r"bad\.csv, line 2"):
        run_audit()
    assert report_df.collect() == [(datetime(2024, 5, 10, 10, 0, 0, 123456), None)]
