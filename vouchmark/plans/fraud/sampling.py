"""Stratified sampling of report rows for manual review."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, least, lit, struct, xxhash64

from vouchmark.operators.ordered import top_n_per_group
from vouchmark.plans.audit.report import ROW_ID, build_verdict_rows, add_row_ids
from vouchmark.plans.audit.verdicts import IS_VALID_COLUMN
from vouchmark.sources.tables import Source, Tables


def audit_sample(
    spark: SparkSession, source: Source, per_stratum: int = 25, seed: int = 0
) -> DataFrame:
    """Draw a reproducible stratified sample of up to ``per_stratum`` report rows per club and verdict.

    The rows with the lowest seeded hashes are selected, so the result is independent of input partitioning.
    ``weight`` is the number of report rows that each sampled row represents.
    """
    strata = ["referrer_homeclub", IS_VALID_COLUMN]
    report = add_row_ids(
        build_verdict_rows(Tables(spark, source)), "referral_id", *strata
    )
    hash_order = [xxhash64(lit(seed), "referral_id", ROW_ID), col(ROW_ID)]
    sample = top_n_per_group(report, strata, hash_order, per_stratum, "draw_no")
    stratum_sizes = report.groupBy(struct(*strata).alias("stratum")).agg(
        count("*").alias("stratum_rows")
    )
    size = col("stratum_rows")
    return sample.join(stratum_sizes, struct(*strata) == col("stratum")).select(
        *strata,
        "draw_no",
        ROW_ID,
        "referral_id",
        size,
        (size / least(size, lit(per_stratum))).alias("weight"),
    )
