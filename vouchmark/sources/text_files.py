"""Read text files as lines, each tagged with its ``file_name`` and the ``split_start`` offset of its input split."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import regexp_replace, unhex

from vouchmark.functions.text import unescape_path
from vouchmark.sources.files import Location
from vouchmark.sources.listing import HiddenFiles

TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}


def read_text_lines(
    spark: SparkSession, folder: str, entries: Sequence[str] | None = None
) -> DataFrame:
    """Read the lines of all files under a folder, or under the given entries, including hidden CSV files."""
    paths = [folder] if entries is None else [f"{folder}/{name}" for name in entries]
    lines = with_file_metadata(spark.read.options(**TEXT_OPTIONS).text(paths), folder)
    subfolders = (
        None
        if entries is None
        else [name for name in entries if not name.endswith(".csv")]
    )
    hidden_files = HiddenFiles(spark, folder, ".csv", subfolders).find()
    return (
        lines.unionByName(read_hidden_file_lines(spark, folder, hidden_files))
        if hidden_files
        else lines
    )


def with_file_metadata(text_df: DataFrame, folder: str) -> DataFrame:
    """Add file metadata to the lines of a text scan or stream, with file names relative to ``folder``."""
    depth = Location(text_df.sparkSession, folder).depth()
    relative_path = regexp_replace(
        "_metadata.file_path", rf"\A[^/]*(?://[^/]*)?+(?:/[^/]+){{{depth}}}/", ""
    )
    return _lines(text_df, unescape_path(relative_path))


def read_hidden_file_lines(
    spark: SparkSession, folder: str, file_names: Sequence[str]
) -> DataFrame:
    """Read the lines of hidden files, which Spark normally skips. Executors read them in place, in regular splits.

    No data is copied: for this scan only, Hadoop's ViewFs mounts each file under its hex-encoded name.
    """
    mount_table = f"hidden{uuid.uuid4().hex}"
    links = {
        f"/{name.encode().hex()}": Location(spark, f"{folder}/{name}").uri()
        for name in file_names
    }
    mounts = {
        f"fs.viewfs.mounttable.{mount_table}.link.{link}": target
        for link, target in links.items()
    }
    text_df = spark.read.options(**TEXT_OPTIONS, **mounts).text(
        [f"viewfs://{mount_table}{link}" for link in links]
    )
    return _lines(text_df, unhex("_metadata.file_name").cast("string"))


def _lines(text_df: DataFrame, file_name: Column) -> DataFrame:
    return text_df.select(file_name, "_metadata.file_block_start", "value").toDF(
        "file_name", "split_start", "line_text"
    )
