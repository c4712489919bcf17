"""Helpers for counting shuffles of full referral rows when only the two small lookup tables can be broadcast."""

from __future__ import annotations

import io
import re
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from unittest.mock import patch

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import broadcast

from tests.rows import (
    LOOKUP_TABLES,
    configured,
    member,
    payment,
    referral,
    write_tables,
)
from vouchmark.sources.schemas import TABLES
from vouchmark.sources.tables import Tables


def wide_shuffles(rows: DataFrame) -> int:
    """Count the plan's shuffles of full referral rows. Deduplication shuffles each column as a ``first`` aggregate."""
    with redirect_stdout(io.StringIO()) as plan:
        rows.explain("formatted")
    exchange_inputs = re.findall(r"\) Exchange\nInput (.*)", plan.getvalue())
    return sum(
        "referee_phone#" in columns or columns.count("first#") > 7
        for columns in exchange_inputs
    )


@contextmanager
def written_rows() -> Iterator[list[DataFrame]]:
    """Capture the DataFrames written inside the block."""
    written_dfs = []
    original_init = DataFrameWriter.__init__

    def recording_init(writer: DataFrameWriter, rows: DataFrame) -> None:
        written_dfs.append(rows)
        original_init(writer, rows)

    with patch.object(DataFrameWriter, "__init__", recording_init):
        yield written_dfs


@contextmanager
def large_source(spark: SparkSession, folder: Path) -> Iterator[dict[str, DataFrame]]:
    """Yield input tables for a single referral, with auto-broadcast disabled so Spark plans them as large tables."""
    rows = {
        "user_referrals": [referral("r")],
        "user_logs": [member()],
        "paid_transactions": [payment()],
    }
    tables = Tables(spark, write_tables(folder, **rows))
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield {
            name: (
                broadcast(tables.raw(name))
                if name in LOOKUP_TABLES
                else tables.raw(name)
            )
            for name in TABLES
        }
