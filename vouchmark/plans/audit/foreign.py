"""Audit of exports from an external system."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vouchmark.plans.audit.options import DEFAULT_OPTIONS, AuditOptions
from vouchmark.plans.audit.report import referral_report
from vouchmark.sources.csv_exports import DUMP, CsvLoad
from vouchmark.sources.schemas import SOURCE_TABLES
from vouchmark.sources.tables import DEFAULT_INPUT_OPTIONS, InputOptions
from vouchmark.workspace import scratch_scope


@scratch_scope()
def foreign_export_audit(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    strict: bool = False,
    options: AuditOptions = DEFAULT_OPTIONS,
    reading: InputOptions = DEFAULT_INPUT_OPTIONS,
) -> DataFrame:
    """Audit an external system's CSV dumps, one folder per table, and publish the report as CSV in ``referral_report``.

    The dumps include ``row_no`` or ``id``, so the result doesn't depend on how a table is split into files. An empty
    field is null, ``""`` is an empty string, and all other text is preserved. Arbitrary column order, alternative UTC
    timestamp formats and multiline quoted fields are separate options. A file missing a required column, or a record
    that doesn't match its header, fails the run with an error identifying it, and any existing report is left
    unchanged.
    """
    csv_load = CsvLoad.without_loss(spark, source, list(SOURCE_TABLES), reading, DUMP)
    source_dfs = {name: csv_load.accepted(name) for name in SOURCE_TABLES}
    return referral_report(spark, source_dfs, output_dir, strict, options, reading)
