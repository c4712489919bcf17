"""End-to-end job that produces all business outputs from one batch of CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vouchmark.plans.audit.options import DEFAULT_OPTIONS, AuditOptions
from vouchmark.plans.audit.report import publish_data_dictionary, publish_loaded_report
from vouchmark.plans.insights.dashboard import publish_summary
from vouchmark.plans.quality.profiles import publish_profiles
from vouchmark.sources.csv_exports import CsvLoad
from vouchmark.sources.schemas import SOURCE_TABLES
from vouchmark.sources.tables import FILE_ORDER, DEFAULT_INPUT_OPTIONS, InputOptions
from vouchmark.workspace import resolve_output_folder, scratch_scope


@scratch_scope()
def audit_package(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    strict: bool = False,
    options: AuditOptions = DEFAULT_OPTIONS,
    reading: InputOptions = DEFAULT_INPUT_OPTIONS,
) -> DataFrame:
    """Publish the report, its data dictionary and summary, and the source profiles from a folder of CSV exports.

    The exports are loaded once and the audit runs once; the data dictionary and the summary are derived from the
    published report. Returns the summary.
    """
    output_folder = resolve_output_folder(spark, output_dir)
    csv_load = CsvLoad.of_all_tables(spark, source, reading)
    report_df = publish_loaded_report(csv_load, output_folder, strict, options)
    publish_profiles(
        {name: csv_load.accepted(name).drop(FILE_ORDER) for name in SOURCE_TABLES},
        output_folder,
    )
    publish_data_dictionary(report_df, output_folder, options)
    return publish_summary(report_df, output_folder)
