"""A plain Parquet table that supports permanent in-place updates.

Other stored tables retain previous versions until they are explicitly removed. Here an edit overwrites only the files
that contain affected rows. Each file keeps its name and its rows, so the table is complete after every file
replacement, and no file is ever deleted. New files are staged outside the table and then recorded in a journal, so
the next run can finish an interrupted commit. Only one job may edit a table at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchmark.functions.text import unescape_path
from vouchmark.sources.files import Location
from vouchmark.workspace import compressed_writer

FILE_COLUMN = "_file"

# Limits the journal size and the amount of work lost if a run is interrupted.
_FILES_PER_EDIT = 20_000

Transform = Callable[[DataFrame], DataFrame]


class EditableTable:
    """A Parquet table updated in place. ``drafts`` is a staging folder on the same file system as the table."""

    def __init__(self, spark: SparkSession, folder: str, drafts: str) -> None:
        self._spark = spark
        self._folder = folder
        self._drafts = Location(spark, drafts).qualified()
        self._journal = Location(spark, f"{folder}/_journal")

    def exists(self) -> bool:
        return Location(self._spark, self._folder).exists()

    def create(self, build_df: Callable[[], DataFrame]) -> None:
        """Atomically create the table from ``build_df()`` if it does not already exist."""
        if not self.exists():
            with self._draft() as staging_dir:
                compressed_writer(build_df()).parquet(staging_dir)
                Location(self._spark, staging_dir).rename(self._folder)

    def read(self) -> DataFrame:
        return self._spark.read.parquet(self._folder)

    def finish_stopped_edit(self) -> None:
        """Commit the staged files still listed in the journal. A truncated journal was never applied and is ignored."""
        with suppress(json.JSONDecodeError):
            for name, staged_path in json.loads(self._journal.read_text()).items():
                Location(self._spark, staged_path).put_in_place_of(
                    f"{self._folder}/{name}"
                )
            self._journal.write_text("")

    def edit(
        self, filter_rows: Transform, update_rows: Transform, shuffles: bool = True
    ) -> None:
        """Rewrite each file containing rows selected by ``filter_rows``, applying ``update_rows`` to all of its rows.

        Both transforms receive the extra column ``FILE_COLUMN`` and must preserve it. ``shuffles`` indicates whether
        ``update_rows`` shuffles the data. If not, each file is rewritten by the task that reads it, and only files read
        by multiple tasks need to be merged afterwards.
        """
        self.finish_stopped_edit()
        table_df = self.read()
        file_name = unescape_path("_metadata.file_name")
        affected_files_df = (
            filter_rows(table_df.withColumn(FILE_COLUMN, file_name))
            .select(FILE_COLUMN)
            .distinct()
        )
        # Safe to collect: the result is no larger than Spark's own file listing for the table.
        file_names = sorted(name for (name,) in affected_files_df.collect())
        for start in range(0, len(file_names), _FILES_PER_EDIT):
            paths = [
                f"{self._folder}/{name}"
                for name in file_names[start : start + _FILES_PER_EDIT]
            ]
            batch_df = (
                self._spark.read.schema(table_df.schema)
                .parquet(*paths)
                .withColumn(FILE_COLUMN, F.hex(file_name))
            )
            with self._draft() as staging_dir:
                updated_df = update_rows(batch_df).select(
                    *table_df.columns, FILE_COLUMN
                )
                parts_by_file = self._write(
                    (
                        updated_df.repartition(2 * len(paths), FILE_COLUMN)
                        if shuffles
                        else updated_df
                    ),
                    f"{staging_dir}/read",
                )
                if parts_to_merge := [
                    path
                    for parts in parts_by_file.values()
                    if len(parts) > 1
                    for path in parts
                ]:
                    parts_df = (
                        self._spark.read.schema(updated_df.schema)
                        .option("basePath", f"{staging_dir}/read")
                        .parquet(*parts_to_merge)
                    )
                    parts_by_file |= self._write(
                        parts_df.repartition(len(parts_to_merge), FILE_COLUMN),
                        f"{staging_dir}/gathered",
                    )
                staged_paths = {name: path for name, [path] in parts_by_file.items()}
            self._journal.write_text(json.dumps(staged_paths))
            self.finish_stopped_edit()
            Location(self._spark, staging_dir).remove()

    def _write(self, df: DataFrame, folder: str) -> dict[str, list[str]]:
        """Write the rows partitioned by source file and return the part file paths for each source file name."""
        compressed_writer(df).partitionBy(FILE_COLUMN).option(
            "maxRecordsPerFile", 0
        ).parquet(folder)
        return {
            bytes.fromhex(partition.removeprefix(f"{FILE_COLUMN}=")).decode(): [
                f"{folder}/{partition}/{part_file}"
                for part_file in Location(
                    self._spark, f"{folder}/{partition}"
                ).children()
            ]
            for partition in Location(self._spark, folder).children()
            if partition.startswith(f"{FILE_COLUMN}=")
        }

    @contextmanager
    def _draft(self) -> Iterator[str]:
        staging_dir = f"{self._drafts}/{uuid.uuid4().hex}"
        try:
            yield staging_dir
        except BaseException:
            Location(self._spark, staging_dir).remove()
            raise
