"""Equi-joins that handle data skew caused by hot or null join keys."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

# Approximate minimum row count of a skewed key. Any key that also fills 1/16 of an average partition is salted.
CROWDED_ROWS = 25_000
_KEYS_PER_PARTITION = 16
# Expected number of sampled rows for a key at the skew threshold. A key gets one salt per sampled row.
_MIN_SAMPLE_HITS = 25
# Cap on the salt count, beyond which more salts would not spread a key any further.
_SALTS_PER_PARTITION = 4

ColumnNames = str | Sequence[str]


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: ColumnNames,
    how: str = "left",
    spread_by: str | None = None,
    crowded: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup table on the given keys. Null keys never match.

    Both sides also join on a synthetic shuffle key (``_lane``), by default the hash of the join key. It affects only
    partitioning, not the result:

    * Rows with a null key derive their shuffle key from ``spread_by``, so they don't all land in one partition.
    * Rows whose leading key columns are in ``crowded`` (see ``find_skewed_keys``) are salted by ``spread_by``, and
      their lookup rows are replicated once per salt.
    * A lookup that was just aggregated by the key is reshuffled. This lets adaptive query execution (AQE) split any
      other skewed key, which it does only when both sides come directly from a shuffle.

    Spark broadcasts the lookup if its measured size is small enough.
    """
    keys = _as_list(on)
    shuffle_key = lookup_shuffle_key = xxhash64(*keys)
    if spread_by:
        shuffle_key = when(
            reduce(or_, map(isnull, keys)), xxhash64(spread_by)
        ).otherwise(shuffle_key)
    if crowded is not None:
        df = _add_salt_counts(df, keys, crowded)
        lookup = _add_salt_counts(lookup, keys, crowded)
        lookup = lookup.withColumn("_salt", _explode_salts()).drop("_parts")
        shuffle_key = xxhash64(shuffle_key, pmod(F.hash(spread_by), "_parts"))
        lookup_shuffle_key = xxhash64(lookup_shuffle_key, "_salt")
    lookup = lookup.withColumn("_lane", lookup_shuffle_key).drop("_salt")
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    condition = reduce(
        and_,
        (col(key) == col(key_aliases[key]) for key in keys),
        shuffle_key == col("_lane"),
    )
    return df.join(lookup.withColumnsRenamed(key_aliases), condition, how).drop(
        "_lane", "_parts", *key_aliases.values()
    )


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    on: ColumnNames,
    how: str,
    spread_by: str,
    row_count: int | None = None,
) -> DataFrame:
    """Run a ``lookup_join`` with automatic skew detection. ``df`` is read twice, so it should be materialized."""
    return lookup_join(
        df, lookup, on, how, spread_by, find_skewed_keys(df, on, spread_by, row_count)
    )


def fan_out_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    spread_by: str,
    crowded: DataFrame | None,
    lazy: bool = True,
) -> DataFrame:
    """Run a left ``lookup_join`` against a lookup that may itself be skewed, with many distinct rows per key.

    AQE can't split the right side of a left join, so a skewed key's lookup rows are salted into buckets of a thousand
    or more rows, joined by separate tasks. Each left row is replicated once per bucket, far fewer times than it matches.
    The lookup's last column is excluded from skew detection, so it can be an aggregate over the other columns.
    If ``lazy`` is false, skew detection runs eagerly.
    """
    hash_cols = lookup.columns[:-1]
    skewed_lookup_keys = find_skewed_keys(lookup, key, hash_cols)
    if (
        not lazy
        and (skewed_lookup_keys := materialize_skewed_keys(skewed_lookup_keys)) is None
    ):
        return lookup_join(df, lookup, key, "left", spread_by, crowded)
    salt = pmod(F.hash(*hash_cols), "_parts")
    salted_lookup = _add_salt_counts(lookup, [key], skewed_lookup_keys).withColumns(
        {"_part": salt, "_found": lit(True)}
    )
    replicated_df = _add_salt_counts(df, [key], skewed_lookup_keys).withColumns(
        {"_part": _explode_salts(), "_whole": col("_parts") == 1}
    )
    joined_df = lookup_join(
        replicated_df.drop("_parts"),
        salted_lookup.drop("_parts"),
        [key, "_part"],
        "left",
        spread_by,
        crowded,
    )
    return joined_df.where(isnotnull("_found") | col("_whole")).drop(
        "_part", "_found", "_whole"
    )


def find_skewed_keys(
    df: DataFrame, on: ColumnNames, spread_by: ColumnNames, row_count: int | None = None
) -> DataFrame | None:
    """Return each skewed key with its salt count (``_parts``), or None if a known ``row_count`` is too low for skew.

    Keys are counted in a small sample selected by hashing ``spread_by``, so the result is deterministic.
    It is limited to sixteen keys per shuffle partition, which makes it safe to broadcast.
    """
    if row_count is not None and row_count < CROWDED_ROWS:
        return None
    keys = _as_list(on)
    min_hits = min(_MIN_SAMPLE_HITS, CROWDED_ROWS)
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample_df = df.where(
        xxhash64(*_as_list(spread_by)) % (CROWDED_ROWS // min_hits) == 0
    )
    key_counts = (
        sample_df.select(*keys).dropna().groupBy(*keys).agg(count("*").alias("_seen"))
    )
    skewed_keys = key_counts.where(col("_seen") >= min_hits).orderBy(
        desc("_seen"), *keys
    )
    salt_count = least("_seen", lit(_SALTS_PER_PARTITION * num_partitions)).cast("int")
    return skewed_keys.limit(_KEYS_PER_PARTITION * num_partitions).select(
        *keys, salt_count.alias("_parts")
    )


def materialize_skewed_keys(crowded: DataFrame) -> DataFrame | None:
    """Collect a ``find_skewed_keys`` result once for reuse in later plans. Return None if empty, to skip salting."""
    arrow_table = crowded.toArrow()
    return (
        crowded.sparkSession.createDataFrame(arrow_table, crowded.schema)
        if arrow_table.num_rows
        else None
    )


def _add_salt_counts(
    df: DataFrame, keys: Sequence[str], crowded: DataFrame
) -> DataFrame:
    key_aliases = [f"_crowded_{key}" for key in keys[: len(crowded.columns) - 1]]
    condition = reduce(
        and_, (col(key) == col(alias) for key, alias in zip(keys, key_aliases))
    )
    joined_df = df.join(
        broadcast(crowded.toDF(*key_aliases, "_parts")), condition, "left"
    )
    return joined_df.withColumn("_parts", coalesce("_parts", lit(1))).drop(*key_aliases)


def _explode_salts() -> Column:
    return explode(sequence(lit(0), col("_parts") - 1))


def _as_list(names: ColumnNames) -> list[str]:
    return [names] if isinstance(names, str) else list(names)
