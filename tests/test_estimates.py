"""Tests that compare sketch and sample estimates with exact results."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, when

from tests.compare import records
from vouchmark.operators.sketches import find_heavy_hitters
from vouchmark.plans.fraud.sampling import audit_sample
from vouchmark.plans.insights.reach import approx_referee_reach
from vouchmark.plans.insights.waiting import approx_grant_wait_percentiles
from vouchmark.plans.quality.profiles import (
    MONITORED_KEYS,
    approx_heavy_keys,
    approx_table_profiles,
)


def approx_estimate(exact):
    return pytest.approx(exact, rel=0.05, abs=2)


def test_approximate_profiles_are_close_to_exact_ones(spark, mixed_dir):
    actual = {
        row[:2]: (row.null_count, row.approx_distinct)
        for row in approx_table_profiles(spark, mixed_dir).collect()
    }
    assert actual == {
        (row["table_name"], row["column_name"]): (
            row["null_count"],
            approx_estimate(row["distinct_count"]),
        )
        for row in records("column_profiles", mixed_dir)
    }


def test_reports_all_heavy_hitters_and_no_rare_keys(spark, mixed_dir):
    actual = approx_heavy_keys(spark, mixed_dir).collect()
    for table, columns in MONITORED_KEYS.items():
        for column in columns:
            counts = Counter(
                pq.read_table(f"{mixed_dir}/{table}.parquet")[column]
                .drop_null()
                .to_pylist()
            )
            non_null_count = counts.total()
            reported = {row.value: row for row in actual if row[:2] == (table, column)}
            assert {
                value
                for value, count in counts.items()
                if count >= 0.005 * non_null_count
            } <= set(reported)
            for value, row in reported.items():
                assert row.filled_rows == non_null_count
                assert (
                    abs(row.approx_rows - counts[value])
                    <= 0.0025 * non_null_count
                    <= counts[value]
                )


def test_heavy_hitters_stay_accurate_when_sketch_overflows(spark):
    id_col = col("id")
    value = (
        when(id_col % 3 == 0, "")
        .when(id_col % 600 < 5, "just heavy")
        .otherwise(id_col.cast("string"))
    )
    actual = find_heavy_hitters(
        spark.range(0, 600_000, 1, 8).select(value.alias("key")), min_share=0.005
    ).collect()
    assert {row.value: row.approx_rows for row in actual} == pytest.approx(
        {"": 200_000, "just heavy": 3000}, abs=1500
    )
