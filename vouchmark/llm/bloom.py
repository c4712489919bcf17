"""A blocked Bloom filter stored as a small DataFrame, which lets rows that can't match skip a join's shuffle.

Each key sets a few bits in one 64-bit word. Words are grouped into pages and looked up with a broadcast hash join.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    col,
    get,
    lit,
    shiftrightunsigned,
    when,
    xxhash64,
)

from vouchmark.workspace import materialize

# Caps the broadcast bitset at 64 MiB. Beyond about 45 million keys, false positives rise, which only adds shuffle.
MAX_PAGES = 2**19

_PAGE_WORDS, _BITS_PER_KEY, _BITS_SET = 16, 12, 4


def split_by_bloom_filter(
    df: DataFrame, keys: DataFrame, key: str, count: int, helper: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``key`` may be in ``keys`` and rows whose key definitely isn't.

    ``count`` is the number of keys. ``helper`` is a prefix for temporary columns; no column of ``df`` may start with it.
    """
    num_pages = min(
        MAX_PAGES, math.ceil((count + 1) * _BITS_PER_KEY / (64 * _PAGE_WORDS))
    )
    key_hash = xxhash64(key)

    def hash_to_index(shift: int, modulus: int) -> Column:
        return (shiftrightunsigned(key_hash, shift) % modulus).cast("int")

    page_index = hash_to_index(32, num_pages)
    word_index = hash_to_index(28, _PAGE_WORDS)
    bits = (
        call_function("shiftleft", lit(1).cast("long"), hash_to_index(1 + 6 * i, 64))
        for i in range(_BITS_SET)
    )
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)

    masks_df = keys.select(
        page_index.alias(f"{helper}_page"), word_index.alias("word"), mask.alias("mask")
    )
    words = array(
        *(
            bit_or(when(masks_df.word == i, masks_df.mask).otherwise(0))
            for i in range(_PAGE_WORDS)
        )
    )
    bloom_df = materialize(
        masks_df.groupBy(f"{helper}_page").agg(words.alias(f"{helper}_words"))
    )
    joined_df = df.join(
        broadcast(bloom_df), page_index == col(f"{helper}_page"), "left"
    )
    might_match = get(f"{helper}_words", word_index).bitwiseAND(mask).eqNullSafe(mask)
    return joined_df.where(might_match).drop(*bloom_df.columns), joined_df.where(
        ~might_match
    ).drop(*bloom_df.columns)
