"""Utilities for materializing intermediate tables in the cluster's shared storage.

Lineage is truncated by writing Parquet under ``spark.checkpoint.dir``. A materialized table survives executor
loss, supports column pruning, and gives the optimizer accurate size statistics.
"""

from __future__ import annotations

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.functions import count, count_if

from vouchmark.sources.files import Location

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_BROADCAST_KEYS = 500_000

_scoped_scratch_folders: ContextVar[list[Location] | None] = ContextVar(
    "made_in_scope", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors.

    If none is configured, a local session falls back to a temporary directory that is deleted when Python exits.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    temp_dir = tempfile.mkdtemp(prefix="vouchmark-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_folder_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def new_scratch_folder(spark: SparkSession) -> tuple[str, Location]:
    """Allocate a scratch path and register it for cleanup with the enclosing ``scratch_scope``, if any."""
    path = new_folder_path(spark, "scratch")
    location = Location(spark, path)
    if (scratch_locations := _scoped_scratch_folders.get()) is not None:
        scratch_locations.append(location)
    return path, location


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if provided, otherwise a unique output path under the shared folder."""
    return output_dir or new_folder_path(spark, "output")


def compressed_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a writer that uses the session's Parquet compression codec.

    Defaults to Zstandard, which, unlike Snappy, also compresses random IDs.
    """
    codec = rows.sparkSession.conf.get("spark.sql.parquet.compression.codec", None)
    return rows.write.option("compression", codec or "zstd")


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table and return a DataFrame that reads from it, avoiding recomputation."""
    return _write_scratch(rows)[0]


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Like ``materialize``, but also return the row count collected during the write."""
    return LoopState().save(rows)


def materialize_partitioned(
    rows: DataFrame, partition_col: str
) -> Callable[..., DataFrame]:
    """Write ``rows`` partitioned by a string column and return a function that reads selected partitions.

    Partition values must not need path escaping. Each read lists only the requested partition directories, so the
    optimizer also gets accurate size statistics.
    """
    spark = rows.sparkSession
    schema = rows.drop(partition_col).schema
    base_path, location = new_scratch_folder(spark)
    compressed_writer(rows).partitionBy(partition_col).parquet(base_path)
    partitions = set(location.children())

    def read_partitions(*values: str) -> DataFrame:
        paths = [
            f"{base_path}/{partition_col}={value}"
            for value in values
            if f"{partition_col}={value}" in partitions
        ]
        return (
            spark.read.schema(schema).parquet(*paths)
            if paths
            else rows.drop(partition_col).limit(0)
        )

    return read_partitions


class LoopState:
    """Checkpointed state for an iterative job. Each save writes a new table and deletes the previous one."""

    def __init__(self) -> None:
        self._written: Location | None = None

    def save(
        self, rows: DataFrame, count_where: Column | None = None
    ) -> tuple[DataFrame, int]:
        """Materialize ``rows`` and return the result with the count of rows matching ``count_where`` (default: all)."""
        observation = Observation()
        count_expr = count("*") if count_where is None else count_if(count_where)
        previous_location = self._written
        materialized_df, self._written = _write_scratch(
            rows.observe(observation, count_expr.alias("rows"))
        )
        if previous_location:
            previous_location.remove()
        return materialized_df, observation.get["rows"]


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch tables created inside a ``with`` block or decorated function on exit.

    Only DataFrames that read published files remain usable afterwards.
    """
    scratch_locations: list[Location] = []
    token = _scoped_scratch_folders.set(scratch_locations)
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(token)
        for location in scratch_locations:
            location.remove()


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark actions in a thread pool so that small jobs don't leave the cluster idle."""
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]


def _write_scratch(rows: DataFrame) -> tuple[DataFrame, Location]:
    path, location = new_scratch_folder(rows.sparkSession)
    compressed_writer(rows).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path), location
