"""Audit of the referral program's own raw flat-file export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vouchmark.plans.audit.options import DEFAULT_OPTIONS, AuditOptions
from vouchmark.plans.audit.report import publish_report
from vouchmark.sources.csv_exports import FLAT_EXPORT, CsvLoad
from vouchmark.sources.schemas import SOURCE_TABLES
from vouchmark.sources.tables import InputOptions
from vouchmark.workspace import resolve_output_folder, scratch_scope


@scratch_scope()
def flat_export_audit(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    strict: bool = False,
    options: AuditOptions = DEFAULT_OPTIONS,
    any_time_format: bool = False,
) -> DataFrame:
    """Audit seven ``<table>.csv`` files of any size and publish ``referral_report`` as CSV in file order.

    Each file is read in parallel, even though quoted fields can contain line breaks. Columns are resolved by name, and
    a record's position in its file serves as its row number. No records are quarantined: a missing file or column, an
    unclosed quote or a malformed record fails the run with an error naming the file, and any existing report is left
    unchanged.
    """
    input_options = InputOptions(
        any_time_format=any_time_format, columns_by_name=True, multi_line_fields=True
    )
    csv_load = CsvLoad.without_loss(
        spark,
        source,
        [f"{name}.csv" for name in SOURCE_TABLES],
        input_options,
        FLAT_EXPORT,
    )
    return publish_report(
        csv_load.tables(),
        resolve_output_folder(spark, output_dir),
        strict,
        options,
        in_order=True,
    )
