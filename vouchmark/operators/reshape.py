"""Helpers for unioning DataFrames, exploding records into rows and building literal DataFrames."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, from_json, inline, lit, struct


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames, matching columns by name."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def explode_records(records: Iterable[Mapping[str, object]]) -> Column:
    """Return a generator column for ``select`` that emits one row per record. Non-column values become literals."""
    structs = [
        struct(*(lit(value).alias(name) for name, value in record.items()))
        for record in records
    ]
    return inline(array(*structs))


def create_literal_df(
    spark: SparkSession, records: Iterable[Mapping[str, object]], ddl: str
) -> DataFrame:
    """Embed a few literal rows in the query plan. Unlike ``createDataFrame``, this needs no Python on the executors."""
    records_array = from_json(lit(json.dumps(list(records))), f"array<struct<{ddl}>>")
    return spark.range(0, 1, numPartitions=1).select(inline(records_array))
