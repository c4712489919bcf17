"""Tests for reading files that Spark treats as hidden and skips. All file contents are synthetic."""

import os

import pytest

from tests.csv_files import write_files
from tests.rows import configured
from vouchmark.sources import listing
from vouchmark.sources.files import Location
from vouchmark.sources.listing import HiddenFiles
from vouchmark.sources.text_files import read_text_lines

HIDDEN_FILES = [
    ".csv",
    "_a b+%41é#${x}.csv",
    "t/.b.csv",
    "t/_old/deep/x.csv",
    "t/day=1/_late.csv",
]
OTHER_FILES = ["t/a.csv", "t/a_.csv", "t/_SUCCESS", "t/_temporary/0/part.csv"]


@pytest.fixture
def folder(tmp_path):
    return write_files(
        tmp_path / "in é%20",
        {name: [name, "second"] for name in HIDDEN_FILES + OTHER_FILES},
    )


@pytest.fixture
def listed_here(monkeypatch):
    """Record the directories listed on the driver rather than on executors."""
    calls, entries = [], Location.entries
    monkeypatch.setattr(
        Location,
        "entries",
        lambda self, limit: calls.append(self.qualified()) or entries(self, limit),
    )
    return calls


def test_executor_and_driver_listings_find_same_files(
    spark, folder, monkeypatch, listed_here
):
    monkeypatch.setattr(listing, "MAX_LOCAL_FOLDERS", 0)
    assert (HiddenFiles(spark, folder, ".csv").find(), listed_here) == (
        HIDDEN_FILES,
        [],
    )
    monkeypatch.setattr(listing, "MAX_LOCAL_FOLDERS", 32)
    for max_entries in (2, 100):
        monkeypatch.setattr(listing, "MAX_LOCAL_ENTRIES", max_entries)
        assert (
            HiddenFiles(spark, folder, ".csv", ["t", "absent"]).find()
            == HIDDEN_FILES[2:]
        )


def test_listing_is_cached_for_unchanged_directories(spark, tmp_path, listed_here):
    write_files(
        tmp_path,
        {f"day={day}/{name}.csv": ["x"] for day in range(5) for name in ("a", "_b")},
    )
    for path in (tmp_path, *tmp_path.iterdir()):
        os.utime(path, (1e9, 1e9))
    hidden_files = HiddenFiles(spark, str(tmp_path), ".csv")
    initial_files = hidden_files.find()
    listed_here.clear()
    write_files(tmp_path, {"day=4/_c.csv": ["x"]})
    assert (hidden_files.find(), listed_here) == (
        [*initial_files, "day=4/_c.csv"],
        [f"file:{tmp_path}/day=4"],
    )


def test_hidden_files_are_read_in_splits_without_copying(spark, folder):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    initial_entries = set(os.listdir(checkpoint_dir))
    with configured(spark, {"spark.sql.files.maxPartitionBytes": 4}):
        lines = read_text_lines(spark, folder).collect()
    assert sorted((row.file_name, row.line_text) for row in lines) == sorted(
        (name, text)
        for name in HIDDEN_FILES + OTHER_FILES[:2]
        for text in (name, "second")
    )
    assert all(row.split_start > 0 for row in lines if row.line_text == "second")
    assert set(os.listdir(checkpoint_dir)) == initial_entries


def test_reads_from_hadoop_only_filesystem(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(listing, "MAX_LOCAL_FOLDERS", 0)
    write_files(tmp_path, {"t/_late.csv": ["x"], "t/a.csv": ["y"]})
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.store.link./exports", tmp_path.as_uri()
    )
    lines = read_text_lines(spark, "viewfs://store/exports").collect()
    assert sorted(lines) == [("t/_late.csv", 0, "x"), ("t/a.csv", 0, "y")]


def test_partition_like_paths_are_read_once(spark, tmp_path):
    file_names = [
        "t/.x=1/c.csv",
        "t/_day=1/a.csv",
        "t/_metadata.csv",
        "t/_metadata_old/d.csv",
        "t/_x=1.csv",
    ]
    lines = read_text_lines(
        spark, write_files(tmp_path, dict.fromkeys(file_names, ["x"]))
    ).collect()
    assert sorted(row.file_name for row in lines) == file_names
