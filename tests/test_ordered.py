import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, spark_partition_id, when

from tests.compare import assert_same_rows
from tests.rows import create_df
from vouchmark.operators import ordered
from vouchmark.operators.percentiles import compute_distribution, percentile
from vouchmark.operators.timeline import nearest_join, count_trailing_events


def minute(number):
    return datetime(2025, 3, 9) + timedelta(minutes=number)


@pytest.mark.parametrize("slices", [1, 7, 40, 1000])
def test_scan_matches_brute_force_for_any_slice_count(spark, slices):
    rng = random.Random(slices)
    keys = ["hot"] * 8 + [None, None, *"abcdefgh"]
    rows = [
        (rng.choice(keys), at, rng.choice([None] * 20 + list(range(-3, 9))))
        for at in rng.sample(range(10**15), 400)
    ]
    expected = []
    for key, at, _ in rows:
        group = sorted(row[1:] for row in rows if row[0] == key)
        before = [
            value for position, value in group if position < at and value is not None
        ]
        after = [
            value for position, value in group if position > at and value is not None
        ]
        neighbours = before[-1] if before else None, after[0] if after else None
        expected.append(
            (
                at,
                sum(position < at for position, _ in group),
                sum(before),
                max(before, default=None),
                *neighbours,
            )
        )

    value = col("value")
    aggregates = {
        "rank": ordered.count_before(),
        "sum": ordered.sum_before(value),
        "max": ordered.max_before(value),
        "last": ordered.last_before(value),
        "next": ordered.first_after(value),
    }
    ordered_rows = ordered.OrderedRows.of(
        create_df(spark, rows, "key string, at bigint, value bigint"),
        ["key"],
        ["at"],
        slices,
    )
    assert_same_rows(
        ordered_rows.scan(**aggregates).rows.select("at", *aggregates).collect(),
        expected,
    )


def test_scan_carries_values_across_slices_emptied_by_filter(spark):
    filtered = ordered.OrderedRows.of(spark.range(1000), [], ["id"], slices=50).where(
        col("id").isin(3, 500, 998)
    )
    scanned_df = filtered.scan(previous=ordered.last_before(col("id"))).rows
    assert sorted(scanned_df.select("id", "previous").collect()) == [
        (3, None),
        (500, 3),
        (998, 500),
    ]


def test_skewed_group_is_balanced_across_partitions(spark):
    df = spark.range(60_000).withColumn(
        "key", when(col("id") % 3 == 0, -1).otherwise(col("id") % 5000)
    )
    ranked_df = (
        ordered.OrderedRows.of(df, ["key"], ["id"], slices=30)
        .scan(rank=ordered.count_before())
        .rows
    )
    partition_sizes_df = ranked_df.groupBy(spark_partition_id()).count()
    assert partition_sizes_df.agg(F.max("count")).first()[0] < 2 * 60_000 / 30


def test_plan_size_is_independent_of_slice_count(spark):
    def count_plan_lines(num_slices):
        ordered_rows = ordered.OrderedRows.of(
            spark.range(100_000), [], ["id"], num_slices
        )
        assert ordered_rows.slices == num_slices
        return (
            ordered_rows.scan(rank=ordered.count_before())
            .rows._jdf.queryExecution()
            .executedPlan()
            .toString()
            .count("\n")
        )

    assert count_plan_lines(2) == count_plan_lines(100)


def test_sequential_ids_are_contiguous_for_sparse_sort_keys(spark):
    df = (
        spark.range(25_000)
        .withColumn("place", col("id") * col("id") * col("id") - 2**62)
        .repartition(5)
    )
    numbered_df = ordered.add_sequential_id(df, "number", ["place"], start=101)
    assert numbered_df.where(col("number") == col("id") + 101).count() == 25_000


def test_top_n_per_group_limits_rows_before_shuffle(spark):
    top_df = ordered.top_n_per_group(
        spark.range(1000).withColumn("key", col("id") % 2),
        ["key"],
        [desc("id")],
        2,
        "place",
    )
    assert (
        "Partial"
        in top_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("Exchange")[2]
    )
    assert sorted(top_df.collect()) == [
        (996, 0, 2),
        (997, 1, 2),
        (998, 0, 1),
        (999, 1, 1),
    ]


def test_trailing_counts_include_window_bounds_and_ties(spark):
    rng = random.Random(3)
    events = [(rng.choice("aab"), minute(10 * rng.randrange(60))) for _ in range(150)]
    expected = []
    for key, window_end in set(events):
        window_times = [
            time
            for other_key, time in events
            if other_key == key
            and window_end - timedelta(hours=1) <= time <= window_end
        ]
        expected.append((key, window_end, len(window_times), min(window_times)))
    counts_df = count_trailing_events(
        create_df(spark, events, "key string, time timestamp_ntz"),
        "key",
        "time",
        timedelta(hours=1),
    )
    assert_same_rows(counts_df.collect(), expected)


def test_nearest_join_matches_brute_force(spark):
    rng = random.Random(4)
    rows, candidates = (
        [
            (
                rng.choice(["a", "a", "b", None]),
                rng.choice([None, *map(minute, range(0, 2000, 10))]),
                i,
            )
            for i in range(120)
        ]
        for _ in range(2)
    )
    expected = []
    for key, time, row_id in rows:
        gaps = [
            (abs(candidate_time - time), time - candidate_time, value)
            for candidate_key, candidate_time, value in candidates
            if key and candidate_key == key and time and candidate_time
        ]
        expected.append(
            (
                row_id,
                min(
                    (gap for gap in gaps if gap[0] <= timedelta(minutes=30)),
                    default=[None],
                )[-1],
            )
        )
    joined_df = nearest_join(
        create_df(spark, rows, "key string, time timestamp_ntz, id bigint"),
        create_df(spark, candidates, "key string, time timestamp_ntz, value bigint"),
        *("key", "time", "id", "value", timedelta(minutes=30)),
    )
    assert_same_rows(joined_df.select("id", "nearest.value").collect(), expected)


def test_percentiles_are_not_interpolated(spark):
    df = create_df(
        spark,
        [(None, n) for n in range(1, 11)] + [("a", 5), ("a", 5), ("a", None)],
        "key string, n bigint",
    )
    percentiles_df = (
        compute_distribution(df, ["key"], "n")
        .groupBy("key")
        .agg(*(percentile(col("n"), p) for p in (50, 90, 91)))
    )
    assert_same_rows(percentiles_df.collect(), [(None, 5, 9, 10), ("a", 5, 5, 5)])
