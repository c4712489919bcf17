"""File system operations that Spark's readers and writers don't provide, for any Hadoop-compatible file system."""

from __future__ import annotations

import os
from contextlib import closing, suppress
from pathlib import Path

from pyspark import SparkContext
from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"


class Location:
    """A file or folder on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._jvm = spark._jvm
        self._new_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def depth(self) -> int:
        """Return the number of components in the absolute path."""
        return self._system.makeQualified(self._path).depth()

    def qualified(self) -> str:
        """Return the fully qualified path, including the file system, as Spark resolves it."""
        return self._system.makeQualified(self._path).toString()

    def uri(self) -> str:
        """Return the fully qualified path as a URI, with special characters escaped."""
        return self._system.makeQualified(self._path).toUri().toString()

    def size(self) -> int:
        """Return the total size in bytes of all files under the folder."""
        return self._system.getContentSummary(self._path).getLength()

    def children(self) -> list[str]:
        """Return the sorted entry names in the folder, or an empty list if it doesn't exist."""
        return sorted(path.getName() for path in self._matches("*"))

    def complete_children(self) -> list[str]:
        """Return the sorted names of the subfolders that contain a success marker."""
        return sorted(
            path.getParent().getName() for path in self._matches(f"*/{SUCCESS_MARKER}")
        )

    def entries(self, limit: int | None = None) -> list[str] | None:
        """Return the entry names, with a trailing slash on subfolders, or None if there are more than ``limit``."""
        statuses = (
            self._system.listStatus(self._path)
            if self._system.isDirectory(self._path)
            else []
        )
        if limit is not None and len(statuses) > limit:
            return None
        return [
            status.getPath().getName() + "/" * status.isDirectory()
            for status in statuses
        ]

    def modified_at(self) -> float | None:
        """Return the modification time in seconds since the Unix epoch, or None if the path doesn't exist."""
        return (
            self._system.getFileStatus(self._path).getModificationTime() / 1000
            if self.exists()
            else None
        )

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def parquet_columns(self) -> list[str] | None:
        """Return the Parquet table's column names, including partition columns, or None if there is no table.

        Reads a single footer, whereas Spark's schema inference would list every file and run a job.
        """
        if not self.exists():
            return None
        files = self._system.listFiles(self._path, True)
        depth = self.depth()
        while files.hasNext():
            file_path = files.next().getPath()
            segments = file_path.toUri().getPath().split("/")[depth + 1 :]
            if not any(name.startswith(("_", ".")) for name in segments):
                return self._footer_columns(file_path) + [
                    name.partition("=")[0] for name in segments[:-1] if "=" in name
                ]
        return None

    def mark_complete(self) -> None:
        """Write a success marker to indicate that the folder is complete."""
        self._system.create(self._new_path(self._path, SUCCESS_MARKER), True).close()

    def read_text(self) -> str:
        """Return the contents of a small file, or an empty string if it doesn't exist."""
        if not self.exists():
            return ""
        with closing(self._system.open(self._path)) as stream:
            return stream.readAllBytes().decode(errors="replace")

    def write_text(self, text: str) -> None:
        """Write a small file."""
        with closing(self._system.create(self._path, True)) as stream:
            stream.write(text.encode())

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def rename(self, target: str) -> None:
        """Rename the file or folder to ``target``, which must not already exist."""
        target_path = self._new_path(target)
        self._system.mkdirs(target_path.getParent())
        if self._system.exists(target_path) or not self._system.rename(
            self._path, target_path
        ):
            raise OSError(f"Could not rename {self._path.toString()} to {target}.")

    def put_in_place_of(self, target: str) -> None:
        """Atomically replace ``target`` with this file. Idempotent, so a retry completes an interrupted call."""
        target_path = self._system.makeQualified(self._new_path(target))
        if target_path.toUri().getScheme() == "file":
            # On local disks, Hadoop would delete the target first. It also keeps a .crc checksum file next to each file.
            src, dst = (
                Path(hadoop_path.toUri().getPath())
                for hadoop_path in (self._path, target_path)
            )
            for template in ("{}", ".{}.crc"):
                with suppress(FileNotFoundError):
                    os.replace(
                        src.with_name(template.format(src.name)),
                        dst.with_name(template.format(dst.name)),
                    )
        elif self.exists():
            hadoop_fs = self._jvm.org.apache.hadoop.fs
            options = SparkContext._gateway.new_array(hadoop_fs.Options.Rename, 1)
            options[0] = hadoop_fs.Options.Rename.OVERWRITE
            hadoop_fs.FileContext.getFileContext(
                target_path.toUri(), self._system.getConf()
            ).rename(self._path, target_path, options)

    def remove(self) -> None:
        """Recursively delete the folder. Use only for tables created by the current run."""
        self._system.delete(self._path, True)

    def _footer_columns(self, file_path: object) -> list[str]:
        parquet = self._jvm.org.apache.parquet.hadoop
        file_reader = parquet.ParquetFileReader.open(
            parquet.util.HadoopInputFile.fromPath(file_path, self._system.getConf())
        )
        with closing(file_reader) as reader:
            schema = reader.getFileMetaData().getSchema()
            return [schema.getFieldName(i) for i in range(schema.getFieldCount())]

    def _matches(self, pattern: str) -> list:
        return [
            status.getPath()
            for status in self._system.globStatus(self._new_path(self._path, pattern))
            or []
        ]
