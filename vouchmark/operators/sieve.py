"""Bloom filtering of rows before a shuffle, for key sets that may be too large to broadcast."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

# Limits the broadcast size regardless of the number of keys. More keys only raise the false positive rate.
WORDS = 2**20
_BITS_PER_KEY = 4


class BloomFilter:
    """A Bloom filter stored as a table of 64-bit words. Filtered rows need key columns of the same names and types.

    There are no false negatives, but false positives are possible, so an exact check must follow. Rows with equal
    keys always get the same result. Null is treated as a regular key.
    """

    def __init__(self, keys: DataFrame) -> None:
        key_hash = xxhash64(*keys.columns)
        bit_positions = (
            shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
            for i in range(_BITS_PER_KEY)
        )
        bit_mask = reduce(
            Column.bitwiseOR,
            (
                call_function("shiftleft", lit(1).cast("long"), position)
                for position in bit_positions
            ),
        )
        word_index = shiftrightunsigned(key_hash, 6 * _BITS_PER_KEY) % WORDS
        self._words = broadcast(
            keys.groupBy(word_index.alias("_word")).agg(bit_or(bit_mask).alias("_bits"))
        )
        self._passes = (word_index == col("_word")) & (
            bit_mask.bitwiseAND(bitwise_not("_bits")) == 0
        )

    def passing(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key may be in the filter."""
        return df.join(self._words, self._passes, "left_semi")

    def failing(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is definitely not in the filter."""
        return df.join(self._words, self._passes, "left_anti")


def bloom_anti_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Perform an exact anti-join that shuffles only the rows passing a Bloom filter. Both sides are read twice."""
    bloom_filter = BloomFilter(keys)
    return bloom_filter.failing(df).unionByName(
        bloom_filter.passing(df).join(keys, keys.columns, "left_anti")
    )
