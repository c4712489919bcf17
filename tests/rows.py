"""Builders for small input tables. All names, phone numbers and ids in the tests are synthetic.

With their default values, a ``referral``, ``member`` and ``payment`` together produce a valid reward.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from vouchmark.sources.schemas import TABLES

PENDING, SUCCESSFUL, FAILED = 1, 2, 3
TEN_DAYS, NO_DAYS, TOWEL = 1, 2, 3

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
}
_id_counter = count(1)

LOOKUP_TABLES = {
    "user_referral_statuses": [
        {"id": PENDING, "description": "Menunggu"},
        {"id": SUCCESSFUL, "description": "Berhasil"},
        {"id": FAILED, "description": "Tidak Berhasil"},
    ],
    "referral_rewards": [
        {"id": TEN_DAYS, "reward_value": "10 days"},
        {"id": NO_DAYS, "reward_value": "0 days"},
        {"id": TOWEL, "reward_value": "a towel"},
    ],
}


def referral(referral_id: str, **overrides: object) -> dict:
    return {
        "row_no": next(_id_counter),
        "referral_id": referral_id,
        "referral_at": "2024-05-10T03:00:00Z",
        "updated_at": "2024-05-11T03:00:00Z",
        "referrer_id": "ana",
        "referral_source": "User Sign Up",
        "referral_reward_id": TEN_DAYS,
        "transaction_id": "pay",
        "user_referral_status_id": SUCCESSFUL,
    } | overrides


def update(referral_id: str, day: int, **overrides: object) -> dict:
    return referral(referral_id, export_date=date(2024, 6, day), **overrides)


def member(user_id: str | None = "ana", **overrides: object) -> dict:
    return {
        "id": next(_id_counter),
        "user_id": user_id,
        "homeclub": "NORTH",
        "timezone_homeclub": "Asia/Jakarta",
        "membership_expired_date": "2025-01-01",
        "is_deleted": False,
    } | overrides


def payment(transaction_id: str | None = "pay", **overrides: object) -> dict:
    return {
        "row_no": next(_id_counter),
        "transaction_id": transaction_id,
        "transaction_status": "PAID",
        "transaction_at": "2024-05-10T04:00:00Z",
        "transaction_location": "NORTH",
        "timezone_transaction": "Asia/Jakarta",
        "transaction_type": "NEW",
    } | overrides


def make_log_entry(
    referral_id: str | None, created_at: str | None, granted: bool | None = False
) -> dict:
    return {
        "id": next(_id_counter),
        "user_referral_id": referral_id,
        "created_at": created_at,
        "is_reward_granted": granted,
    }


def write_table(path: Path, table_name: str, rows: list[dict]) -> None:
    schema = pa.schema(
        {
            column: _ARROW_TYPES[dtype]
            for column, dtype in TABLES[table_name].columns.items()
        }
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write every input table as Parquet. Omitted tables are empty, except for the two lookup tables."""
    for name in TABLES:
        write_table(
            folder / f"{name}.parquet", name, (LOOKUP_TABLES | tables).get(name, [])
        )
    return str(folder)


def create_df(spark: SparkSession, rows: list[tuple], ddl: str) -> DataFrame:
    """Create a DataFrame from an Arrow table so that no Python workers are needed."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        ddl,
    )


@contextmanager
def configured(spark: SparkSession, settings: dict[str, object]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
