"""Publish results. Each publish function replaces the previous output and returns the rows read back from storage.

Output is written to a staging folder next to the target and swapped in once complete, so a failed job leaves the
previous output intact. The replaced output is archived in ``_previous`` rather than deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import StructType

from vouchmark.sources.files import Location

_CSV_FORMAT = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# The reader substitutes its null token for empty unquoted fields. Using Unicode noncharacters as the
# token prevents quoted empty strings from also being read as null.
_NULL_TOKEN = "\ufdd0\ufdd1"


def publish_csv(
    rows: DataFrame,
    folder: str,
    partition_by: Sequence[str] = (),
    fraction_digits: int = 3,
) -> DataFrame:
    """Write CSV part files, each with a header. Nulls are written as empty fields and empty strings as ``""``."""
    timestamp_options = {
        "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss." + "S" * fraction_digits
    }
    with _atomic_overwrite(rows.sparkSession, folder) as staging_dir:
        rows.write.partitionBy(*partition_by).options(
            **_CSV_FORMAT, **timestamp_options
        ).csv(staging_dir)
    reader = exact_csv_reader(rows.sparkSession, rows.schema).options(
        **timestamp_options
    )
    return reader.csv(folder, multiLine=True).select(*rows.columns)


def exact_csv_reader(spark: SparkSession, schema: StructType) -> DataFrameReader:
    """Return a reader that distinguishes nulls from empty strings, preserves whitespace and fails on malformed records."""
    return spark.read.schema(schema).options(
        **_CSV_FORMAT, nullValue=_NULL_TOKEN, mode="FAILFAST"
    )


def publish_parquet(rows: DataFrame, folder: str) -> DataFrame:
    """Write a Parquet table."""
    with _atomic_overwrite(rows.sparkSession, folder) as staging_dir:
        rows.write.parquet(staging_dir)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


@contextmanager
def _atomic_overwrite(spark: SparkSession, folder: str) -> Iterator[str]:
    parent, separator, name = folder.rstrip("/").rpartition("/")
    version_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    staging_dir = f"{parent}{separator}_draft-{version_id}"
    target = Location(spark, folder)
    try:
        yield staging_dir
    except BaseException:
        Location(spark, staging_dir).remove()
        raise
    if target.exists():
        target.rename(f"{parent}{separator}_previous/{name}-{version_id}")
    Location(spark, staging_dir).rename(folder)
