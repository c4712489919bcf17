"""Restate a stored report when source rows arrive after their referrals were audited."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    concat,
    conv,
    lit,
    octet_length,
    sha2,
    substring,
)

from vouchmark.operators.joins import lookup_join
from vouchmark.operators.reduce import row_hash
from vouchmark.operators.sieve import BloomFilter, bloom_anti_join
from vouchmark.plans.audit.enrichment import has_high_payment_fan_out
from vouchmark.plans.audit.report import audit, audit_all_referrals, get_content_columns
from vouchmark.sources.files import Location
from vouchmark.sources.schemas import SOURCE_TABLES
from vouchmark.sources.store import AppendTable, KeyedTable
from vouchmark.sources.tables import (
    REFERRAL_KEY,
    BatchTables,
    Source,
    SourceError,
    Tables,
)
from vouchmark.workspace import materialize, resolve_output_folder, scratch_scope

LATE_ARRIVING_TABLES = [
    name for name, spec in SOURCE_TABLES.items() if spec.joined_from
]

_DIGEST_COLUMNS = ("digest_high", "digest_low")


def late_source_restatement(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    delivery: Source = "",
) -> DataFrame:
    """Restate a stored report using a delivery of late-arriving payments, reward logs, member rows or leads.

    The first run writes a baseline report from the input tables, which must stay unchanged in later runs. A delivery
    contains new rows for one or more of those four tables. Only the affected referrals are re-audited, and those whose
    rows now differ from the baseline are flagged ``restated``. Duplicate rows, replays and delivery order do not
    affect the result, and an interrupted run can safely be retried.
    """
    report = RestatedReport(
        Tables(spark, source), resolve_output_folder(spark, output_dir)
    )
    report.store_first()
    if delivery:
        for table_name in _list_delivered_tables(spark, delivery):
            report.apply(table_name, Tables(spark, delivery).raw(table_name))
    return report.read()


class RestatedReport:
    """A report stored as an immutable baseline (``first_report``), subsequent ``late_rows`` and ``corrections``."""

    def __init__(self, tables: Tables, folder: str) -> None:
        self._tables = tables
        self._first = AppendTable(tables.spark, f"{folder}/first_report")
        self._late = {
            name: AppendTable(tables.spark, f"{folder}/late_rows/{name}")
            for name in LATE_ARRIVING_TABLES
        }
        self._corrections = KeyedTable(
            tables.spark, f"{folder}/corrections", key=["referral_id"]
        )

    def store_first(self) -> None:
        """Audit all referrals and write the baseline report, unless it already exists."""
        if not self._first.labels():
            self._first.add(
                "load", audit_all_referrals(self._tables).select(*get_content_columns())
            )

    @scratch_scope()
    def apply(self, table_name: str, late_df: DataFrame) -> None:
        """Ingest one table's late rows. They are written first, but count as applied only once their corrections are."""
        hashes_df = late_df.select(
            row_hash(late_df.columns).alias("content")
        ).distinct()
        fingerprint = hashes_df.agg(F.hex(bit_xor("content"))).first()[0]
        label = f"{table_name}-{fingerprint}"
        if fingerprint is None or label in self._corrections.labels():
            return
        self._late[table_name].add(label, late_df)
        affected_df = materialize(self._concerned(table_name, late_df))
        tables = BatchTables(
            self._tables.spark,
            {table: self._so_far(table) for table in SOURCE_TABLES},
            affected_df,
        )
        referrals_df = affected_df.withColumn(
            REFERRAL_KEY, tables.handle()
        ).dropDuplicates([REFERRAL_KEY])
        reaudited_df = audit(referrals_df, tables, sent=affected_df).select(
            REFERRAL_KEY, *get_content_columns()
        )
        baseline_df = (
            BloomFilter(affected_df.select("referral_id"))
            .passing(self._first.read())
            .withColumn(REFERRAL_KEY, tables.handle())
        )
        self._corrections.add(
            label,
            _mark_restated(reaudited_df, baseline_df, has_high_payment_fan_out(tables)),
        )

    def read(self) -> DataFrame:
        """Return the current report with all corrections applied."""
        baseline_df = self._first.read().withColumn("restated", lit(False))
        if not self._corrections.labels():
            return baseline_df
        # Referrals that are not restated match the baseline, so their correction rows can be ignored.
        restated_df = self._corrections.read().where("restated")
        return bloom_anti_join(
            baseline_df, restated_df.select("referral_id").distinct()
        ).unionByName(restated_df)

    def _concerned(self, table_name: str, late_df: DataFrame) -> DataFrame:
        """Return the referrals whose join key matches a late row, including duplicates."""
        spec = SOURCE_TABLES[table_name]
        join_keys_df = materialize(
            late_df.select(col(spec.join_key).alias(spec.joined_from))
            .dropna()
            .distinct()
        )
        candidates_df = BloomFilter(join_keys_df).passing(
            self._tables.normalized("user_referrals")
        )
        return self._tables.join_to_referrals(
            candidates_df, join_keys_df, spec.joined_from, "left_semi"
        )

    def _so_far(self, table_name: str) -> DataFrame:
        source_df = self._tables.raw(table_name)
        late_table = self._late.get(table_name)
        return (
            source_df.unionByName(late_table.read())
            if late_table and late_table.labels()
            else source_df
        )


def _mark_restated(
    reaudited_df: DataFrame, baseline_df: DataFrame, is_skewed: bool
) -> DataFrame:
    """Flag a referral as restated if its checksum (the sum of its row digests) differs from the baseline's.

    The audit normally co-locates a referral's rows in one partition, so they are summed with a window. If it had to
    distribute them across partitions (``is_skewed``), the checksums are aggregated separately and joined back.
    """
    reaudited_df, digest_sums = _add_row_digest(reaudited_df), [
        F.sum(name) for name in _DIGEST_COLUMNS
    ]
    if is_skewed:
        reaudited_df = materialize(reaudited_df)
        checksum_dfs = [
            df.groupBy(REFERRAL_KEY).agg(array(*digest_sums))
            for df in (reaudited_df, _add_row_digest(baseline_df))
        ]
        joined_checksums_df = (
            checksum_dfs[0]
            .toDF(REFERRAL_KEY, "now")
            .join(checksum_dfs[1].toDF(REFERRAL_KEY, "before"), REFERRAL_KEY, "left")
        )
        comparison_df = lookup_join(reaudited_df, joined_checksums_df, REFERRAL_KEY)
    else:
        current_checksum = array(
            *(
                digest_sum.over(Window.partitionBy(REFERRAL_KEY))
                for digest_sum in digest_sums
            )
        )
        baseline_checksums_df = (
            _add_row_digest(baseline_df)
            .groupBy(REFERRAL_KEY)
            .agg(array(*digest_sums).alias("before"))
        )
        comparison_df = reaudited_df.withColumn("now", current_checksum).join(
            baseline_checksums_df, REFERRAL_KEY, "left"
        )
    return comparison_df.select(
        *get_content_columns(),
        (~col("now").eqNullSafe(col("before"))).alias("restated"),
    )


def _add_row_digest(df: DataFrame) -> DataFrame:
    """Add 120 bits of each row's SHA-256 content hash, as two decimal columns that can be summed without overflow."""
    digest = sha2(
        concat(
            *(
                _length_prefix(col(name).cast("string"))
                for name in get_content_columns()
            )
        ),
        256,
    )
    digest_parts = (
        conv(substring("digest", start, 15), 16, 10).cast("decimal(20)")
        for start in (1, 16)
    )
    return (
        df.withColumn("digest", digest)
        .withColumns(dict(zip(_DIGEST_COLUMNS, digest_parts)))
        .drop("digest")
    )


def _length_prefix(text: Column) -> Column:
    return coalesce(concat(octet_length(text).cast("string"), lit(":"), text), lit("-"))


def _list_delivered_tables(spark: SparkSession, delivery: Source) -> list[str]:
    entries = (
        delivery
        if isinstance(delivery, Mapping)
        else Location(spark, delivery).children()
    )
    table_names = [
        name
        for name in SOURCE_TABLES
        if name in entries or f"{name}.parquet" in entries
    ]
    if not table_names or not set(table_names) <= set(LATE_ARRIVING_TABLES):
        raise SourceError(
            f"A delivery must hold some of these source tables and no other: {', '.join(LATE_ARRIVING_TABLES)}."
        )
    return table_names
