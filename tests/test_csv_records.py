"""Tests for multi-line CSV records. All text is synthetic, and much of it is deliberately malformed."""

import csv
import gzip
import io
import random

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.plans import written_plans
from tests.rows import configured
from vouchmark.sources import csv_records
from vouchmark.sources.csv_records import CsvRecords
from vouchmark.sources.tables import SourceError
from vouchmark.sources.text_files import read_text_lines
from vouchmark.workspace import materialize


def parse_with_csv_module(file_name, text):
    """Yield the expected records, using Python's ``csv.reader`` to find the line on which each one ends."""
    lines = text.removesuffix("\n").split("\n")
    reader = csv.reader(line.replace("\r", " ") + "\n" for line in lines)
    start = 0
    for _ in reader:
        yield file_name, start + 1, "\n".join(lines[start : reader.line_num]).rstrip(
            "\r"
        )
        start = reader.line_num


def read_records(spark, folder, files, split_bytes):
    """Write the files and return ``file_name, line_no, line_text`` and the ``task`` that assembled each record."""
    for name, text in files.items():
        (folder / name).write_bytes(
            gzip.compress(text.encode()) if name.endswith(".gz") else text.encode()
        )
    with configured(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": split_bytes,
            "spark.sql.files.openCostInBytes": 0,
        },
    ):
        records = CsvRecords(
            read_text_lines(spark, str(folder)), multi_line_fields=True
        )
        return records.store(
            lambda df: materialize(df.withColumn("task", spark_partition_id()))
        ).collect()


def make_edge_case_files():
    rng, well_formed = random.Random(0), io.StringIO()
    values = [
        "",
        "é 猫",
        "two\nlines",
        'a "b"\n',
        "\r\n\r\n",
        '",\n",',
        '1,"looks like\n2,a record",3',
        "x\n" * 400,
    ]
    csv.writer(well_formed).writerows(
        rng.choices(values, [9, 9, 5, 5, 3, 3, 3, 0.3], k=3) for _ in range(150)
    )
    # The last line ends outside quotes regardless of the quote state after the random noise.
    noise = (
        "".join(
            rng.choices(
                ['"', '""', ",", "\n", "a", "\r\n"], [3, 1, 3, 3, 2, 1], k=3_000
            )
        )
        + '\nend",5\n'
    )
    return {
        "well formed.csv": well_formed.getvalue(),
        "_noise.csv": noise,
        "packed.csv.gz": noise,
        "inches.csv": '5" nail,a"b\n' * 60 + "no line end",
        "one field.csv": '"' + "inside\n" * 300 + '"\n',
    }


@pytest.mark.parametrize("split_bytes", [151, 1_000, 2**27])
def test_records_match_sequential_reader_at_any_split_size(
    spark, tmp_path, split_bytes
):
    files = make_edge_case_files()
    expected = [
        record
        for name, text in files.items()
        for record in parse_with_csv_module(name, text)
    ]
    assert sorted(
        row[:3] for row in read_records(spark, tmp_path, files, split_bytes)
    ) == sorted(expected)


def test_handles_single_byte_splits_without_broadcast(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_records, "MAX_BROADCAST_SPLITS", 0)
    text = '"a\nb",c\r\n"\n""\n","é\n\n"\n\nx"y,"\n,"\n'
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        actual = read_records(spark, tmp_path, {"a.csv": text}, 1)
    assert sorted(row[:3] for row in actual) == list(
        parse_with_csv_module("a.csv", text)
    )


def test_large_file_is_partitioned_evenly_and_shuffled_once(spark, tmp_path):
    text = "".join(f'{number},"first\nlast"\n' for number in range(10_000, 30_000))
    with written_plans() as plans:
        tasks = [
            row.task
            for row in read_records(spark, tmp_path, {"a.csv": text}, len(text) // 20)
        ]
    assert (
        len(tasks) == 20_000
        and len(set(tasks)) >= 20
        and max(map(tasks.count, set(tasks))) <= 1_001
    )
    assert plans[-1].count("- Exchange") == 1


def test_files_without_multi_line_fields_are_not_shuffled(spark, tmp_path):
    with written_plans() as plans:
        assert (
            len(
                read_records(
                    spark, tmp_path, {"a.csv": '1,"a ""b"", c"\n' * 500}, 1_000
                )
            )
            == 500
        )
    assert "- Exchange" not in plans[-1]


def test_unclosed_quote_raises_with_file_name(spark, tmp_path):
    files = {"good.csv": 'a,"b\nc"\n', "cut.csv": 'a,"b"\n1,"open\n' + '2,""\n' * 200}
    with pytest.raises(SourceError, match=r"cut\.csv has a quote that is never closed"):
        read_records(spark, tmp_path, files, 100)


def test_stray_quote_exceeding_max_record_size_raises_with_file_name(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_records, "MAX_RECORD_BYTES", 500)
    files = {
        "good.csv": 'a,"b\nc"\n' * 200,
        "stray.csv": '1,"open\n' + "2,b\n" * 300 + '3,"c"\n',
    }
    with pytest.raises(SourceError, match=r"stray\.csv has a quote that stays open"):
        read_records(spark, tmp_path, files, 200)


def test_only_lines_at_split_boundaries_are_shuffled(spark, tmp_path, monkeypatch):
    shuffled_counts = []
    original_join_lines = csv_records._join_lines

    def join_lines_spy(lines, tasks):
        shuffled_counts.append(lines.count())
        return original_join_lines(lines, tasks)

    monkeypatch.setattr(csv_records, "_join_lines", join_lines_spy)
    text = "id,text,mark\n" + "".join(
        f'{number},"first\n\né\nlast",end\n' for number in range(1_000)
    )
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 3}):
        actual = read_records(spark, tmp_path, {"a.csv": text}, len(text) // 4)
    assert sorted(row[:3] for row in actual) == list(
        parse_with_csv_module("a.csv", text)
    )
    assert sum(shuffled_counts) <= 20
