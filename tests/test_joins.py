import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, spark_partition_id, when, zeroifnull

from tests.compare import assert_same_rows
from tests.rows import configured, create_df
from vouchmark.operators import joins
from vouchmark.operators.joins import (
    find_skewed_keys,
    fan_out_join,
    lookup_join,
    salted_join,
)

# Thresholds scaled down so that a hundred thousand rows behave like a large table.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.shuffle.partitions": 32,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
}
NUM_ROWS = 120_000


def max_partition_share(df):
    """Return the fraction of rows in the largest partition. Reading ``id`` stops the optimizer pruning the join."""
    partition_stats_df = df.groupBy(spark_partition_id()).agg(
        count("*").alias("size"), F.max("id")
    )
    sizes = [partition.size for partition in partition_stats_df.collect()]
    return max(sizes) / sum(sizes)


def make_skewed_df(spark, key):
    row_id = col("id")
    return spark.range(0, NUM_ROWS, 1, 16).withColumn(
        "key", when(row_id % 3 == 0, key).otherwise(row_id % 5000)
    )


def make_aggregated_lookup(spark):
    return (
        spark.range(10_000)
        .groupBy((col("id") % 5000).alias("key"))
        .agg(F.max("id").alias("found"))
    )


def test_null_keys_never_match_and_duplicate_keys_fan_out(spark):
    df = create_df(spark, [(1, "a"), (2, None), (3, "orphan")], "id bigint, key string")
    lookup_df = create_df(
        spark, [("a", "x"), ("a", "y"), (None, "z")], "key string, found string"
    )
    joined_df = lookup_join(df, lookup_df, "key", spread_by="id").select("id", "found")
    assert_same_rows(joined_df.collect(), [(1, "x"), (1, "y"), (2, None), (3, None)])


def test_lookup_join_splits_skewed_key_unlike_plain_join(spark):
    df = make_skewed_df(spark, 7)
    lookup_df = make_aggregated_lookup(spark)
    id_plus_found = col("id") + zeroifnull("found")
    with configured(spark, LARGE_TABLE_CONF):
        assert (
            max_partition_share(
                df.join(lookup_df, "key", "left").withColumn("id", id_plus_found)
            )
            > 0.33
        )
        assert (
            max_partition_share(
                lookup_join(df, lookup_df, "key").withColumn("id", id_plus_found)
            )
            < 0.1
        )


@pytest.mark.parametrize("key", [None, 7])
def test_salted_join_balances_null_and_skewed_keys_without_aqe(spark, key):
    with configured(spark, LARGE_TABLE_CONF | {"spark.sql.adaptive.enabled": False}):
        joined_df = salted_join(
            make_skewed_df(spark, key),
            make_aggregated_lookup(spark),
            "key",
            "left",
            "id",
        )
        assert (
            max_partition_share(
                joined_df.withColumn("id", col("id") + zeroifnull("found"))
            )
            < 0.1
        )


def test_skewed_lookup_key_is_detected_and_spread_across_partitions(spark):
    key = when(col("id") % 3 == 0, -1).otherwise(col("id") % 5000)
    lookup_df = spark.range(2**20).withColumns({"key": key, "place": col("id")})
    df = spark.range(-1, 5000).select(col("id").alias("key"), col("id").alias("row"))
    assert [row.key for row in find_skewed_keys(lookup_df, "key", "id").collect()] == [
        -1
    ]
    with configured(spark, LARGE_TABLE_CONF):
        assert (
            max_partition_share(fan_out_join(df, lookup_df, "key", "row", crowded=None))
            < 0.1
        )


def test_many_skewed_keys_are_all_salted(spark):
    df = spark.range(6_000_000).withColumn("key", col("id") % 100)
    salt_buckets = dict(find_skewed_keys(df, "key", "id").collect())
    assert sorted(salt_buckets) == list(range(100))
    assert min(salt_buckets.values()) >= 25


def test_deduplicated_lookup_rows_cause_no_replication(spark):
    duplicates_df = spark.range(100_000).select(
        lit("a").alias("key"), lit("paid").alias("status"), "id"
    )
    versions_df = duplicates_df.groupBy("key", "status").agg(F.min("id").alias("place"))
    assert find_skewed_keys(versions_df, "key", ["key", "status"]).isEmpty()
    df = spark.range(2000).withColumn("key", lit("a"))
    assert fan_out_join(df, versions_df, "key", "id", crowded=None).count() == 2000


def test_composite_key_is_salted_only_if_full_key_is_skewed(spark):
    base_df = spark.range(2**20).withColumn("phone", lit("placeholder"))

    def count_salted_keys(name_col):
        df = base_df.withColumn("name", name_col)
        joined_df = salted_join(
            df, df.select("phone", "name").distinct(), ["phone", "name"], "inner", "id"
        )
        assert joined_df.count() == 2**20
        return find_skewed_keys(df, ["phone", "name"], "id").count()

    assert count_salted_keys(col("id") % 100_000) == 0
    assert count_salted_keys(col("id") % 3) == 3


@pytest.mark.parametrize("crowded_rows", [1, 2, 25_000])
def test_fan_out_join_matches_lookup_join_at_any_skew_threshold(
    spark, monkeypatch, crowded_rows
):
    monkeypatch.setattr(joins, "CROWDED_ROWS", crowded_rows)
    df = create_df(
        spark,
        [(1, "a"), (2, "a"), (3, "b"), (4, None), (5, "orphan")],
        "id bigint, key string",
    )
    lookup_rows = [("a", "x", 1), ("a", None, 2), ("b", "y", 3), (None, "z", 4)]
    lookup_df = create_df(spark, lookup_rows, "key string, found string, place bigint")
    expected = lookup_join(df, lookup_df, "key").collect()
    for skewed_keys_df in (None, find_skewed_keys(df, "key", "id")):
        assert_same_rows(
            fan_out_join(df, lookup_df, "key", "id", skewed_keys_df).collect(), expected
        )
