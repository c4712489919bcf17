"""Find files that Spark's readers skip because a path component starts with ``_`` or a dot.

Folders are listed breadth-first. As in Spark's own file listing, small levels are listed on the driver and large ones
on the executors, which return only subfolders and hidden files. Executors use Arrow; if Arrow can't open the file
system, all levels are listed on the driver through Hadoop.
"""

from __future__ import annotations

import re
import time
from collections.abc import Iterator, Sequence
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from vouchmark.sources.files import Location

# A level that exceeds either limit is listed on the executors.
MAX_LOCAL_FOLDERS = 32
MAX_LOCAL_ENTRIES = 5_000

_MAX_TASKS = 10_000
# Spark makes an exception for partition-style names and for folders named like Parquet summary files.
_SKIPPED_NAME_PATTERN = r"(\.|_(?![^/]*=|(common_)?metadata[^/]*/))"
# On these file systems, adding or renaming an entry updates the folder's mtime, which may have one-second resolution.
_TIMED_FOLDERS, _TIME_STEP = ("file", "hdfs"), 2.0
# Hadoop jobs write their uncommitted output to a folder with this name.
_TEMPORARY_DIR = "_temporary"


class _FolderListing(NamedTuple):
    """A cached listing of relative paths, with a trailing slash on folders.

    ``stamp`` is the folder's modification time, or None if that can't be trusted to detect changes.
    """

    stamp: float | None
    subfolders: list[str]
    hidden: list[str]


class HiddenFiles:
    """Finds hidden files with a given suffix under a folder, optionally restricted to specific ``subfolders``."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        suffix: str,
        subfolders: Sequence[str] | None = None,
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._uri = Location(spark, folder).uri()
        self._wanted = re.compile(
            rf"(?s)(.*/)?{_SKIPPED_NAME_PATTERN}.*(?<={re.escape(suffix)})"
        )
        self._tops = [""] if subfolders is None else [f"{name}/" for name in subfolders]
        self._known: dict[str, _FolderListing] = {}

    def find(self) -> list[str]:
        """Return hidden file paths relative to the folder. Later calls reuse the cached listings of unchanged folders."""
        level, listings = [root for root in self._tops if self._at(root).exists()], {}
        while level:
            unchanged = {
                name: self._known[name] for name in level if self._is_unchanged(name)
            }
            listings |= unchanged | self._list(
                [name for name in level if name not in unchanged]
            )
            level = [
                subfolder for name in level for subfolder in listings[name].subfolders
            ]
        self._known = listings
        return sorted(name for listing in listings.values() for name in listing.hidden)

    def _is_unchanged(self, name: str) -> bool:
        cached_mtime = self._known[name].stamp if name in self._known else None
        return cached_mtime is not None and cached_mtime == self._at(name).modified_at()

    def _list(self, folders: list[str]) -> dict[str, _FolderListing]:
        mtime_cutoff = (
            time.time() - _TIME_STEP
            if self._uri.partition(":")[0] in _TIMED_FOLDERS
            else 0
        )
        max_entries_per_folder = MAX_LOCAL_ENTRIES // max(len(folders), 1)
        listings = (
            self._list_here(folders, max_entries_per_folder)
            if len(folders) <= MAX_LOCAL_FOLDERS
            else None
        )
        if listings is None:
            arrow_root = self._arrow_root()
            listings = (
                self._list_on_executors(folders, *arrow_root)
                if arrow_root
                else self._list_here(folders)
            )
        return {
            name: _FolderListing(
                mtime if mtime and mtime < mtime_cutoff else None,
                [
                    entry
                    for entry in entries
                    if entry.endswith("/") and entry != f"{name}{_TEMPORARY_DIR}/"
                ],
                [entry for entry in entries if not entry.endswith("/")],
            )
            for name, mtime, entries in listings
        }

    def _list_here(
        self, folders: list[str], max_entries: int | None = None
    ) -> list[tuple] | None:
        listings = []
        for name in folders:
            folder = self._at(name)
            mtime, entries = folder.modified_at(), folder.entries(max_entries)
            if entries is None:
                return None
            paths = (name + entry for entry in entries)
            listings.append(
                (
                    name,
                    mtime,
                    [
                        path
                        for path in paths
                        if path.endswith("/") or self._wanted.fullmatch(path)
                    ],
                )
            )
        return listings

    def _list_on_executors(
        self, folders: list[str], filesystem: fs.FileSystem, root: str
    ) -> list[tuple]:
        hidden_pattern = self._wanted
        arrow_schema = pa.schema(
            {
                "folder": pa.string(),
                "stamp": pa.float64(),
                "entries": pa.list_(pa.string()),
            }
        )

        def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for name in (
                name for batch in batches for name in batch["folder"].to_pylist()
            ):
                mtime_ns = filesystem.get_file_info(f"{root}/{name}").mtime_ns or 0
                file_infos = filesystem.get_file_info(
                    fs.FileSelector(f"{root}/{name}", allow_not_found=True)
                )
                paths = (
                    name + entry.base_name + "/" * (entry.type == fs.FileType.Directory)
                    for entry in file_infos
                )
                entries = [
                    path
                    for path in paths
                    if path.endswith("/") or hidden_pattern.fullmatch(path)
                ]
                yield pa.record_batch(
                    [[name], [mtime_ns // 10**6 / 1000], [entries]], schema=arrow_schema
                )

        folders_df = self._spark.createDataFrame(pa.table({"folder": folders}))
        num_partitions = min(
            len(folders), 4 * self._spark.sparkContext.defaultParallelism, _MAX_TASKS
        )
        spark_schema = "folder string, stamp double, entries array<string>"
        return (
            folders_df.repartition(num_partitions)
            .mapInArrow(list_folders, spark_schema)
            .collect()
        )

    def _arrow_root(self) -> tuple[fs.FileSystem, str] | None:
        try:
            filesystem, root = fs.FileSystem.from_uri(
                quote(re.sub(r"\As3a:", "s3:", self._uri), safe="%:/@")
            )
            return (
                (filesystem, root.rstrip("/"))
                if filesystem.get_file_info(root).type == fs.FileType.Directory
                else None
            )
        except (pa.ArrowException, OSError):
            return None

    def _at(self, name: str) -> Location:
        return Location(self._spark, f"{self._folder}/{name}")
