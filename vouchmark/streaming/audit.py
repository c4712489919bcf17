"""Streaming jobs that ingest and audit referrals as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull
from pyspark.sql.streaming import StreamingQuery

from vouchmark.plans.audit.options import DEFAULT_OPTIONS, AuditOptions
from vouchmark.plans.audit.report import audit, get_content_columns
from vouchmark.sources.csv_exports import CsvLoad
from vouchmark.sources.schemas import TABLES
from vouchmark.sources.store import AppendTable
from vouchmark.sources.tables import (
    FILE_ORDER,
    BatchTables,
    Source,
    parse_rows,
    build_parse_expressions,
    title_case_columns,
)
from vouchmark.sources.text_files import (
    TEXT_OPTIONS,
    read_hidden_file_lines,
    with_file_metadata,
)
from vouchmark.streaming.hidden_arrivals import HiddenFileWatcher
from vouchmark.streaming.job import FILE_OPTIONS, StreamJob
from vouchmark.workspace import scratch_scope

_REFERRALS_TABLE = "user_referrals"


class ReferralAudit(StreamJob):
    """Audit each referral once, on first arrival, against the current state of the other six tables."""

    inputs = (_REFERRALS_TABLE,)

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        source: Source,
        options: AuditOptions = DEFAULT_OPTIONS,
    ) -> None:
        super().__init__(spark, folder)
        self._source = source
        self._options = options
        self.report = AppendTable(spark, f"{folder}/report")

    def transform(self, referrals: DataFrame) -> DataFrame:
        return title_case_columns(
            parse_rows(referrals.dropDuplicates(["referral_id"]), _REFERRALS_TABLE),
            _REFERRALS_TABLE,
        )

    def store(self, label: str, batch: DataFrame) -> None:
        # Join on the stored batch, outside the stream, so adaptive query execution can split skewed keys.
        super().store(label, batch)
        new_referrals = self.table.read_newest()
        tables = BatchTables(self.spark, self._source, new_referrals)
        self.report.add(
            label,
            audit(new_referrals, tables, self._options).select(*get_content_columns()),
        )

    def result(self) -> DataFrame:
        return self.report.read()


class CsvIngest(StreamJob):
    """Ingest each referral CSV file exactly once as it lands, parsing its rows and quarantining malformed lines.

    A file whose name starts with _ or a dot may be an upload in progress. It is loaded once its name and contents have
    been unchanged for ``settle_seconds``, which should exceed the longest pause an uploader can make.
    """

    inputs = (_REFERRALS_TABLE,)

    def __init__(
        self, spark: SparkSession, folder: str, settle_seconds: float = 10.0
    ) -> None:
        super().__init__(spark, folder)
        self.rejected = AppendTable(spark, f"{folder}/rejected_lines")
        self._settle_seconds = settle_seconds
        self._hidden: HiddenFileWatcher | None = None

    def arrivals(self, input_dir: str) -> list[DataFrame]:
        """Stream the lines of CSV files landing in ``<input_dir>/user_referrals``. Files never span batches.

        A hidden-file notification adds no lines, but it triggers a batch that loads the listed files.
        """
        self._hidden = HiddenFileWatcher(
            self.spark, input_dir, _REFERRALS_TABLE, self.folder, self._settle_seconds
        )
        self._hidden.announce_backlog()
        read_text = self.spark.readStream.options(**FILE_OPTIONS | TEXT_OPTIONS).text
        notifications = with_file_metadata(
            read_text(self._hidden.notices), self._hidden.notices
        ).where(isnull("line_text"))
        return [
            with_file_metadata(
                read_text(f"{input_dir}/{_REFERRALS_TABLE}"), input_dir
            ).unionByName(notifications)
        ]

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        query = super().start(*streams, every=every)
        if every and self._hidden:
            self._hidden.announce_while(query)
        return query

    def transform(self, lines: DataFrame) -> DataFrame:
        return lines

    def store(self, label: str, batch: DataFrame) -> None:
        self._load(label, batch)
        for notification_id, file_names in (
            self._hidden.unloaded() if self._hidden else ()
        ):
            if file_names:
                self._load(
                    f"notice-{notification_id}",
                    read_hidden_file_lines(self.spark, self._hidden.inbox, file_names),
                )

    @scratch_scope()
    def _load(self, label: str, lines: DataFrame) -> None:
        csv_load = CsvLoad(lines)
        self.rejected.add(label, csv_load.rejected())
        self.table.add(
            label,
            csv_load.accepted(_REFERRALS_TABLE).withColumns(
                build_parse_expressions(_REFERRALS_TABLE)
            ),
        )

    def result(self) -> DataFrame:
        return self.table.read().select(
            f"{FILE_ORDER}.file_name", *TABLES[_REFERRALS_TABLE].exported_columns
        )
