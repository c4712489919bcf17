"""Validation and quarantine of rows with unparseable values or missing join keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from vouchmark.operators.reshape import union_all
from vouchmark.sources.schemas import SOURCE_TABLES
from vouchmark.sources.sinks import publish_parquet
from vouchmark.sources.tables import (
    Source,
    SourceError,
    Tables,
    build_parse_expressions,
)
from vouchmark.workspace import run_concurrently, resolve_output_folder

UNREADABLE_TIME = "unreadable_time"
UNKNOWN_ZONE = "unknown_zone"
MISSING_KEY = "missing_key"


def find_invalid_rows(tables: Tables, table_name: str) -> DataFrame:
    """Return a source table's raw rows that fail validation, with their violations in a ``problems`` array."""
    spec = SOURCE_TABLES[table_name]
    violations = [
        _build_violation(
            column,
            UNKNOWN_ZONE if column == spec.zone else UNREADABLE_TIME,
            isnotnull(column) & parsed.isNull(),
        )
        for column, parsed in build_parse_expressions(
            table_name, tables.reading
        ).items()
    ]
    if spec.join_key:
        violations.append(
            _build_violation(spec.join_key, MISSING_KEY, isnull(spec.join_key))
        )
    invalid_rows = tables.raw(table_name).where(coalesce(*violations).isNotNull())
    return invalid_rows.withColumn("problems", array_compact(array(*violations)))


def validate_times_and_zones(tables: Tables) -> None:
    """Raise ``SourceError`` if any source table holds an unreadable time or an unknown zone."""
    violations = union_all(
        _explode_violations(find_invalid_rows(tables, name), name)
        for name in SOURCE_TABLES
    )
    violation = violations.where(col("problem") != MISSING_KEY).first()
    if violation:
        raise SourceError(
            f"{violation.problem} in {violation.table_name}.{violation.column_name}: {violation.bad_value!r}"
        )


def source_value_quarantine(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """List every unreadable time, unknown zone and missing join key.

    The faulty rows are also stored whole, with their problems, in ``quarantine/<table>``.
    """
    tables = Tables(spark, source)
    folder = resolve_output_folder(spark, output_dir)

    def quarantine_invalid_rows(table_name: str) -> DataFrame:
        quarantined = publish_parquet(
            find_invalid_rows(tables, table_name).distinct(),
            f"{folder}/quarantine/{table_name}",
        )
        return _explode_violations(
            quarantined,
            table_name,
            col(SOURCE_TABLES[table_name].order).alias("row_id"),
        )

    return union_all(run_concurrently(spark, quarantine_invalid_rows, SOURCE_TABLES))


def _explode_violations(
    invalid_rows: DataFrame, table_name: str, *columns: Column
) -> DataFrame:
    return invalid_rows.select(
        lit(table_name).alias("table_name"), *columns, inline("problems")
    )


def _build_violation(column: str, violation_type: str, condition: Column) -> Column:
    return when(
        condition,
        struct(
            lit(column).alias("column_name"),
            lit(violation_type).alias("problem"),
            col(column).alias("bad_value"),
        ),
    )
