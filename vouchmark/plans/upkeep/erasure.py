"""Erase the PII (names and phone numbers) of members who have closed their accounts."""

from __future__ import annotations

import uuid
from functools import partial, reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, count, isnotnull, isnull, lit, when

from vouchmark.functions.numbers import total
from vouchmark.operators.joins import salted_join
from vouchmark.operators.reshape import explode_records, create_literal_df, union_all
from vouchmark.plans.audit.report import ROW_ID, build_report
from vouchmark.plans.audit.snapshots import latest_members
from vouchmark.sources.editable import EditableTable
from vouchmark.sources.schemas import TABLES
from vouchmark.sources.store import AppendTable
from vouchmark.sources.tables import Source, SourceError, Tables, parse_rows
from vouchmark.workspace import (
    MAX_BROADCAST_KEYS,
    run_concurrently,
    materialize_with_count,
    resolve_output_folder,
    scratch_scope,
)

REPORT_TABLE = "referral_report"

_COUNT_KEYS = ["table_name", "column_name", "file"]
_REFEREE_PERSONAL_COLUMNS = {"referee_id": ("referee_name", "referee_phone")}
# For each stored table, maps each account ID column to the columns that hold that person's PII.
PERSONAL_COLUMNS = {
    "user_logs": {"user_id": ("name", "phone_number")},
    "user_referrals": _REFEREE_PERSONAL_COLUMNS,
    "referral_updates": _REFEREE_PERSONAL_COLUMNS,
    REPORT_TABLE: {
        **_REFEREE_PERSONAL_COLUMNS,
        "referrer_id": ("referrer_name", "referrer_phone_number"),
    },
}


def closed_account_erasure(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Write the report and the tables containing PII to ``store``, then erase the PII of closed accounts from them.

    Existing stored tables are reused, so an interrupted run can be retried. The input is not modified.
    """
    store = PersonalDataStore(
        spark, f"{resolve_output_folder(spark, output_dir)}/store"
    )
    store.fill(Tables(spark, source))
    store.erase_closed_accounts()
    return store.account()


def erase_stored_accounts(spark: SparkSession, source: str) -> DataFrame:
    """Erase the PII of closed accounts from an existing store and return erasure counts for each PII column."""
    store = PersonalDataStore(spark, source)
    store.erase_closed_accounts()
    return store.account()


class PersonalDataStore:
    """Store for the report and raw copies of the tables containing PII, each saved as ``<table>.parquet``.

    Files are staged in ``<folder>-drafts``. A killed run can leave staging files behind, which should be deleted
    manually after a later run has finished.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        make_table = partial(
            EditableTable, spark, drafts=f"{folder.rstrip('/')}-drafts"
        )
        self._spark = spark
        self._tables = {
            name: make_table(f"{folder}/{name}.parquet") for name in PERSONAL_COLUMNS
        }
        self._first_counts = AppendTable(spark, f"{folder}/first_counts")

    @scratch_scope()
    def fill(self, tables: Tables) -> None:
        """Write any tables that do not exist yet, preserving duplicate rows."""
        loaders = {name: partial(tables.raw, name) for name in self._tables} | {
            REPORT_TABLE: partial(build_report, tables)
        }
        run_concurrently(
            self._spark, lambda name: self._tables[name].create(loaders[name]), loaders
        )

    @scratch_scope()
    def erase_closed_accounts(self) -> None:
        """Null out the PII of members whose latest record is marked deleted, leaving all other values unchanged.

        Rows are matched by ID only, never by a shared name or phone number. Files with nothing to erase are not
        rewritten, so the operation is idempotent.
        """
        if missing_tables := [
            name for name, table in self._tables.items() if not table.exists()
        ]:
            raise SourceError(
                f"The store lacks these tables: {', '.join(missing_tables)}."
            )
        for table in self._tables.values():
            table.finish_stopped_edit()
        self._note_new_files()
        members_df = latest_members(
            parse_rows(self._tables["user_logs"].read(), "user_logs")
        )
        closed_accounts = _ClosedAccounts(
            members_df.where("is_deleted").select("user_id")
        )

        def erase_from_table(name: str) -> None:
            self._tables[name].edit(
                partial(closed_accounts.exposing, name),
                partial(closed_accounts.erased, name),
                closed_accounts.are_many,
            )

        run_concurrently(self._spark, erase_from_table, self._tables)

    def account(self) -> DataFrame:
        """Return the table row count and the number of values erased and retained since loading, per PII column."""
        column_records = [
            dict(table_name=name, column_name=column)
            for name in self._tables
            for column in _map_personal_columns_to_keys(name)
        ]
        pii_columns_df = create_literal_df(
            self._spark, column_records, "table_name string, column_name string"
        )
        file_counts_df = self._value_counts().unionByName(
            pii_columns_df, allowMissingColumns=True
        )
        return file_counts_df.groupBy(*pii_columns_df.columns).agg(
            total("rows").alias("row_count"),
            total(col("at_first") - col("present")).alias("erased_values"),
            total("present").alias("kept_values"),
        )

    def _note_new_files(self) -> None:
        """Record baseline non-null counts for each new file before its first erasure."""
        untracked_df = (
            self._value_counts()
            .where(isnull("at_first"))
            .select(*_COUNT_KEYS, col("present").alias("at_first"))
        )
        baseline_df, row_count = materialize_with_count(untracked_df)
        if row_count:
            self._first_counts.add(uuid.uuid4().hex, baseline_df)

    def _value_counts(self) -> DataFrame:
        """Count ``rows`` and non-null values (``present``) per file and column, with the ``at_first`` baseline if known."""

        def count_table_values(name: str) -> DataFrame:
            grouped_by_file = (
                self._tables[name]
                .read()
                .groupBy(col("_metadata.file_name").alias("file"))
            )
            counts_df = grouped_by_file.agg(
                count("*").alias("rows"),
                *(
                    count(column).alias(column)
                    for column in _map_personal_columns_to_keys(name)
                ),
            )
            unpivoted_counts = explode_records(
                dict(table_name=name, column_name=column, present=col(column))
                for column in _map_personal_columns_to_keys(name)
            )
            return counts_df.select(unpivoted_counts, "file", "rows")

        current_counts_df = union_all(map(count_table_values, self._tables))
        if not self._first_counts.labels():
            return current_counts_df.withColumn("at_first", lit(None).cast("long"))
        return current_counts_df.join(self._first_counts.read(), _COUNT_KEYS, "left")


def _map_personal_columns_to_keys(table_name: str) -> dict[str, str]:
    """Map each PII column of a table to its account ID column."""
    return {
        column: key
        for key, pii_columns in PERSONAL_COLUMNS[table_name].items()
        for column in pii_columns
    }


class _ClosedAccounts:
    def __init__(self, ids: DataFrame) -> None:
        self._ids, id_count = materialize_with_count(
            ids.withColumn("closed", lit(True))
        )
        self.are_many = id_count > MAX_BROADCAST_KEYS

    def exposing(self, table_name: str, df: DataFrame) -> DataFrame:
        """Return the rows that still contain PII of a closed account."""
        pii_conditions = (
            col(f"{key}_closed") & isnotnull(column)
            for column, key in _map_personal_columns_to_keys(table_name).items()
        )
        return self._marked(table_name, df).where(reduce(or_, pii_conditions))

    def erased(self, table_name: str, df: DataFrame) -> DataFrame:
        """Return all rows with the PII of closed accounts set to null, preserving column metadata."""
        key_by_column = _map_personal_columns_to_keys(table_name)
        redacted_columns = [
            when(isnull(f"{key}_closed"), col(column)).alias(
                column, metadata=df.schema[column].metadata
            )
            for column, key in key_by_column.items()
        ]
        return self._marked(table_name, df).select(
            *df.drop(*key_by_column).columns, *redacted_columns
        )

    def _marked(self, table_name: str, df: DataFrame) -> DataFrame:
        for key in PERSONAL_COLUMNS[table_name]:
            closed_ids_df = self._ids.toDF(key, f"{key}_closed")
            if not self.are_many:
                df = df.join(broadcast(closed_ids_df), key, "left")
            else:
                df = salted_join(
                    df,
                    closed_ids_df,
                    key,
                    "left",
                    ROW_ID if table_name == REPORT_TABLE else TABLES[table_name].order,
                )
        return df
