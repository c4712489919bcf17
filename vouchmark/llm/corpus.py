"""DataFrame helpers shared by the corpus operators."""

import ctypes
import sys
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from vouchmark.llm.arrays import iter_chunk_slices
from vouchmark.llm.bloom import split_by_bloom_filter
from vouchmark.operators.joins import salted_join
from vouchmark.workspace import materialize_with_count

# Bytes of text a task processes at a time, which bounds its memory regardless of the Arrow batch size.
CHUNK_BYTES = 2**21
# Maximum row count for broadcasting a narrow lookup table.
MAX_BROADCAST_ROWS = 500_000

TextFunction = Callable[[pa.Array], Sequence]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table at ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def clean_text(column: str = "text") -> Column:
    """Return the text column with nulls as empty strings and invalid UTF-8 as replacement characters."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` modulo ``num_folds`` equals ``fold``. Null IDs belong to no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )


def ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def release_memory() -> None:
    """Return freed memory to the OS. Otherwise each of an executor's idle Python workers would retain it."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def apply_text_udf(
    func: TextFunction,
    ddl: str,
    chunk_bytes: int = CHUNK_BYTES,
    chunk_rows: int = 10_000,
) -> Column:
    """Apply ``func`` to chunks of texts and return its columns as a struct. Only the text column is sent to Python."""
    schema = ddl_to_arrow_schema(ddl)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk_slice in iter_chunk_slices(
                pc.binary_length(texts), chunk_bytes, chunk_rows
            ):
                yield pa.record_batch(
                    list(func(texts[chunk_slice])), schema=schema
                ).to_struct_array()
            release_memory()

    # Mark the UDF nondeterministic so the optimizer doesn't inline it into a downstream filter and evaluate it twice.
    return arrow_udf(process_batches, ddl).asNondeterministic()(clean_text())


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing existing columns with the same names."""
    temp_col = _temp_column_name(df)
    struct_df = df.withColumn(temp_col, struct)
    return struct_df.withColumns(
        {
            name: col(temp_col)[name]
            for name in struct_df.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def with_text_columns(
    docs: DataFrame, func: TextFunction, ddl: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Add the columns that ``func`` computes from chunks of texts."""
    return with_struct_fields(docs, apply_text_udf(func, ddl, chunk_bytes))


def aggregate_text_chunks(
    docs: DataFrame, func: TextFunction, ddl: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Apply ``func`` to each chunk of texts, producing any number of rows of partial counts to be summed later."""
    schema = ddl_to_arrow_schema(ddl)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk_slice in iter_chunk_slices(
                pc.binary_length(batch["text"]), chunk_bytes
            ):
                yield pa.record_batch(
                    list(func(batch["text"][chunk_slice])), schema=schema
                )
            release_memory()

    return docs.select(clean_text().alias("text")).mapInArrow(process_batches, ddl)


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "left",
    spread_by: str = "doc_id",
) -> DataFrame:
    """Join a narrow lookup table to a wide or skewed DataFrame, which should be read from a stored table.

    The lookup is broadcast if its row count is small enough. Otherwise a Bloom filter of its keys is broadcast, and
    only the rows that pass the filter are shuffled, with hot keys salted.
    """
    return join_materialized_lookup(
        df, *materialize_with_count(lookup_df), key, how, spread_by
    )


def join_materialized_lookup(
    df: DataFrame, lookup_df: DataFrame, count: int, key: str, how: str, spread_by: str
) -> DataFrame:
    """Like ``join_lookup``, for a lookup that is already materialized and has at most ``count`` rows."""
    if count <= MAX_BROADCAST_ROWS:
        return df.join(broadcast(lookup_df), key, how)
    candidates_df, unmatched_df = split_by_bloom_filter(
        df, lookup_df, key, count, helper=_temp_column_name(df)
    )
    joined_df = salted_join(candidates_df, lookup_df, key, how, spread_by)
    return (
        joined_df
        if how in ("inner", "left_semi")
        else joined_df.unionByName(unmatched_df, allowMissingColumns=True)
    )


def row_key() -> Column:
    """Return a narrow, non-null key named ``row`` that distinguishes documents even with null or duplicate IDs."""
    return F.struct(
        col("doc_id").cast("long").alias("doc_id"), xxhash64("text").alias("text_hash")
    ).alias("row")


def filter_by_row_key(docs: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    """Keep the documents whose ``row_key`` is (``left_semi``) or isn't (``left_anti``) in ``keys_df``."""
    key = _temp_column_name(docs)
    return join_lookup(
        docs.withColumn(key, row_key()), keys_df.select(col("row").alias(key)), key, how
    ).drop(key)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _temp_column_name(df: DataFrame) -> str:
    """Return a temporary column name that is longer than any in ``df``, so it can't collide."""
    return "_" * max(map(len, df.columns)) + "helper"
