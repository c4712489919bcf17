"""Read and write binary files directly from Spark tasks, on any file system that Arrow supports.

Paths must come from ``Location.qualified``, so that tasks and Spark resolve a path without a scheme the same way.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext


def create_output_folder(folder: str) -> None:
    """Create a folder for part files. Raise if it is non-empty, since stale parts would mix with the new ones."""
    filesystem, path = _resolve_filesystem(folder)
    if filesystem.get_file_info(fs.FileSelector(path, allow_not_found=True)):
        raise FileExistsError(f"{folder} isn't empty.")
    filesystem.create_dir(path)


def part_file_name(suffix: str) -> str:
    """Return the current task's part file name. Names sort in partition order and are stable across retries."""
    return f"part-{TaskContext.get().partitionId():08d}{suffix}"


@contextmanager
def create(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and rename it on success, so a lost executor leaves no partial part file."""
    filesystem, path = _resolve_filesystem(folder)
    temp_path = f"{path}/.{uuid.uuid4().hex}.tmp"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as stream:
        yield stream
    filesystem.move(temp_path, f"{path}/{name}")


def open_file(location: str) -> pa.NativeFile:
    """Open a file for random-access reading."""
    filesystem, path = _resolve_filesystem(location)
    return filesystem.open_input_file(path)


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(quote(re.sub(r"\As3a:", "s3:", location), safe=":/@"))
