"""Clean the source tables: cast types, title-case text, deduplicate rows and localize timestamps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit

from vouchmark.functions.times import to_local_time
from vouchmark.operators.reduce import dedupe_rows
from vouchmark.operators.reshape import union_all
from vouchmark.sources.schemas import ROW_NUMBER, SOURCE_TABLES
from vouchmark.sources.sinks import publish_parquet
from vouchmark.sources.tables import FILE_ORDER, Source, Tables, localize_timestamps
from vouchmark.workspace import run_concurrently, resolve_output_folder


def clean_table(tables: Tables, table_name: str) -> DataFrame:
    """Clean one source table. Rows that differ only in ``row_no`` are deduplicated, keeping the lowest."""
    normalized_df = tables.normalized(table_name).drop(FILE_ORDER)
    deduped_df = (
        dedupe_rows(normalized_df, ROW_NUMBER)
        if ROW_NUMBER in normalized_df.columns
        else normalized_df.distinct()
    )
    return localize_timestamps(deduped_df.select(*normalized_df.columns), table_name)


def payment_versions(payments: DataFrame) -> DataFrame:
    """Deduplicate normalized payments, keeping each row's first file position and counting its ``copies``."""
    return dedupe_rows(payments.drop(ROW_NUMBER), FILE_ORDER, count_as="copies")


def is_paid() -> Column:
    """Return whether a raw payment row has the status PAID, ignoring case."""
    return col("transaction_status").rlike(r"\A(?i:paid)\z")


def clean_tables(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Write cleaned copies of the seven source tables and report how many rows were removed.

    Each copy is written to ``clean/<table>``. The result has one row per table, computed from the written copy.
    """
    tables = Tables(spark, source)
    output_path = resolve_output_folder(spark, output_dir)

    def write_and_summarize(table_name: str) -> DataFrame:
        written_df = publish_parquet(
            clean_table(tables, table_name), f"{output_path}/clean/{table_name}"
        )
        rows_read = lit(tables.raw(table_name).count()).cast("bigint")
        time_column = SOURCE_TABLES[table_name].main_time
        return written_df.agg(
            lit(table_name).alias("table_name"),
            rows_read.alias("rows_read"),
            count("*").alias("rows_kept"),
            (rows_read - count("*")).alias("rows_removed"),
            count_if(isnull(time_column)).alias("null_times"),
            F.min(time_column).alias("first_time"),
            F.max(time_column).alias("last_time"),
        )

    return union_all(run_concurrently(spark, write_and_summarize, SOURCE_TABLES))


def clean_payments(spark: SparkSession, source: Source) -> DataFrame:
    """Return deduplicated payments for finance, with both UTC and local timestamps."""
    return payment_versions(
        Tables(spark, source).normalized("paid_transactions")
    ).select(
        col(FILE_ORDER).alias("row_no"),
        "transaction_id",
        "transaction_status",
        col("transaction_at").alias("transaction_at_utc"),
        to_local_time("transaction_at", "timezone_transaction").alias(
            "transaction_at_local"
        ),
        "transaction_location",
        "timezone_transaction",
        "transaction_type",
        "copies",
    )
