"""Ingestion, load auditing and schema inference for raw CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    posexplode,
    when,
)

from vouchmark.functions.csv_fields import TYPE_PATTERNS, present_value, split_fields
from vouchmark.sources.csv_exports import CsvLoad
from vouchmark.sources.csv_records import CsvRecords
from vouchmark.sources.schemas import SOURCE_TABLES
from vouchmark.sources.sinks import publish_parquet
from vouchmark.sources.tables import FILE_ORDER, InputOptions, Source, Tables
from vouchmark.sources.text_files import read_text_lines
from vouchmark.workspace import run_concurrently, materialize, resolve_output_folder


def csv_load_audit(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    columns_by_name: bool = False,
    multi_line_fields: bool = False,
) -> DataFrame:
    """Load a folder of CSV exports into typed tables and return an audit that accounts for every input line.

    Accepted rows are written to ``loaded/<table>`` with their file order, and rejected lines to ``rejected_lines``.
    """
    folder = resolve_output_folder(spark, output_dir)
    input_options = InputOptions(
        columns_by_name=columns_by_name, multi_line_fields=multi_line_fields
    )
    csv_load = CsvLoad.from_folder(spark, source, reading=input_options)
    outputs = {f"loaded/{name}": csv_load.accepted(name) for name in SOURCE_TABLES} | {
        "rejected_lines": csv_load.rejected()
    }
    run_concurrently(
        spark, lambda name: publish_parquet(outputs[name], f"{folder}/{name}"), outputs
    )
    return csv_load.audit()


def csv_referrals(
    spark: SparkSession, source: str, multi_line_fields: bool = False
) -> DataFrame:
    """Return the accepted referral rows from a folder of CSV exports, each with its file and line number."""
    input_options = InputOptions(multi_line_fields=multi_line_fields)
    referrals = CsvLoad.from_folder(
        spark, source, "user_referrals", input_options
    ).accepted("user_referrals")
    return referrals.select(
        f"{FILE_ORDER}.*", *SOURCE_TABLES["user_referrals"].exported_columns
    )


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values of each column, from ``file_name, line_no, line_text`` rows.

    Data lines are aggregated by field count, and each header is joined to the summaries with its own field count.
    This avoids joining every line to its header.
    """
    records = lines.where(col("line_text") != "").withColumn(
        "fields", split_fields(col("line_text"))
    )
    fields = records.select(
        "file_name",
        "line_no",
        array_size("fields").alias("width"),
        posexplode("fields").alias("index", "field"),
    )
    group_keys = ["file_name", "width", "index"]
    value = col("value")
    summaries = (
        fields.where(col("line_no") > 1)
        .withColumn("value", present_value(col("field")))
        .groupBy(*group_keys)
        .agg(
            coalesce(
                *(
                    when(bool_and(value.rlike(pattern)), type_name)
                    for type_name, pattern in TYPE_PATTERNS.items()
                )
            ).alias("inferred_type"),
            count(value).alias("present_values"),
            count_if(value.isNull()).alias("missing_values"),
        )
    )
    return (
        fields.where(col("line_no") == 1)
        .join(summaries, group_keys, "left")
        .fillna({"inferred_type": "string", "present_values": 0, "missing_values": 0})
        .select(
            "file_name",
            (col("index") + 1).alias("position"),
            col("field").alias("column_name"),
            "inferred_type",
            "present_values",
            "missing_values",
        )
    )


def csv_infer_schema(spark: SparkSession, source: Source) -> DataFrame:
    """Infer the column types of each file in ``export_lines`` to detect schema drift."""
    return infer_column_types(Tables(spark, source).raw("export_lines"))


def csv_folder_schema(
    spark: SparkSession, source: str, multi_line_fields: bool = False
) -> DataFrame:
    """Infer the column types of each CSV file under a folder, without sampling."""
    return infer_column_types(
        CsvRecords(read_text_lines(spark, source), multi_line_fields).store(materialize)
    )
