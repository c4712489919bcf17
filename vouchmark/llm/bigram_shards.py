"""Partition a corpus's bigrams into shards of bounded size.

Each chunk of texts deduplicates its bigrams, sends each one to its shard once, and keeps postings that record where
they occur. A bigram is partitioned by its rarer word, so most words appear in few shards and a frequent word is
spread over all of them. To avoid skew, a bigram of two very frequent words is partitioned by its own hash instead. A
frequent word's ID is its frequency rank; any other word's ID is a 62-bit hash.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, zeroifnull

from vouchmark.llm.arrays import (
    hash_strings,
    mix64,
    parent_indices,
    run_start_mask,
    split_words,
    sums,
)
from vouchmark.llm.corpus import aggregate_text_chunks
from vouchmark.llm.packed_columns import HASH_RANGE
from vouchmark.workspace import materialize

BIGRAM_CHUNK_BYTES = 2**23

# End-of-text token, which also serves as the context of the next text's first word.
_END_TOKEN = HASH_RANGE
# Maximum frequent words tracked by a layout. All others are treated as equally rare, which only increases shuffle size.
_MAX_FREQUENT_WORDS = 2**20


class ChunkBigrams(NamedTuple):
    """A chunk's distinct bigrams, sorted by shard and word. ``trained`` holds their counts in the training texts."""

    shard: np.ndarray
    word: np.ndarray
    context: np.ndarray
    trained: np.ndarray


class BigramPostings(NamedTuple):
    """Postings for ``ChunkBigrams``: each bigram's number of ``occurrences`` and the ``texts`` they appear in."""

    occurrences: np.ndarray
    texts: np.ndarray

    def per_text(self, bigram_values: np.ndarray) -> np.ndarray:
        """Sum the per-bigram values over each text's tokens."""
        return np.bincount(self.texts, np.repeat(bigram_values, self.occurrences))


@dataclass(frozen=True)
class ShardLayout:
    """Partitioning scheme for bigrams. It affects only how work is distributed, never the results."""

    shards: int
    frequent: np.ndarray
    very_frequent: int

    def deal(
        self, texts: pa.Array, trains: np.ndarray
    ) -> tuple[ChunkBigrams, BigramPostings]:
        """Assign a chunk's bigrams to shards. Training counts include only the texts in the ``trains`` mask."""
        word_hashes, token_codes, text_indices = _tokenize(texts)
        word_indices = pd.Index(self.frequent).get_indexer(word_hashes)
        rare_hashes, rare_indices = np.unique(
            word_hashes[word_indices < 0], return_inverse=True
        )
        word_indices[word_indices < 0] = len(self.frequent) + rare_indices
        vocab_hashes = np.append(self.frequent, rare_hashes)
        tokens = word_indices[token_codes]
        bigrams = tokens << 32 | np.roll(tokens, 1)
        order = np.argsort(bigrams)
        order = order[
            np.argsort(self._shard_of(bigrams[order], vocab_hashes), kind="stable")
        ]

        text_indices = text_indices[order]
        offsets = np.flatnonzero(np.append(run_start_mask(bigrams[order]), True))
        bigrams = bigrams[order[offsets[:-1]]]
        ids = np.append(np.arange(len(self.frequent)), rare_hashes)
        shard_ids = self._shard_of(bigrams, vocab_hashes).astype(np.int64)
        train_counts = sums(trains[text_indices], offsets)
        return ChunkBigrams(
            shard_ids, ids[bigrams >> 32], ids[bigrams.astype(np.int32)], train_counts
        ), BigramPostings(np.diff(offsets), text_indices)

    def hashes_of(self, ids: np.ndarray) -> np.ndarray:
        """Convert word IDs to hashes, which are independent of the layout."""
        hashes, is_frequent = ids.copy(), ids < HASH_RANGE
        hashes[is_frequent] = self.frequent[ids[is_frequent]]
        return hashes

    def _shard_of(self, bigrams: np.ndarray, vocab_hashes: np.ndarray) -> np.ndarray:
        word = (bigrams >> 32).astype(np.int32)
        context = bigrams.astype(np.int32)
        rarer_word = np.maximum(word, context)
        keys = vocab_hashes[rarer_word].view(np.uint64)
        is_hot = rarer_word < self.very_frequent
        keys[is_hot] = bigram_keys(
            vocab_hashes[context[is_hot]], vocab_hashes[word[is_hot]]
        )
        return (keys % self.shards).astype(np.min_scalar_type(self.shards))


def plan_shard_layout(docs: DataFrame, tokens_per_shard: int) -> ShardLayout:
    """Plan shards of about ``tokens_per_shard`` tokens from the total token count and per-chunk frequent word counts."""

    def count_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        word_hashes, token_codes, _ = _tokenize(texts)
        counts = np.bincount(token_codes)
        is_frequent = counts >= 4
        word_keys = pa.concat_arrays(
            [pa.array(word_hashes[is_frequent]), pa.nulls(1, pa.int64())]
        )
        return word_keys, np.append(counts[is_frequent], counts[~is_frequent].sum())

    partial_counts_df = aggregate_text_chunks(
        docs, count_words, "word long, n long", BIGRAM_CHUNK_BYTES
    )
    counts_df = materialize(
        partial_counts_df.groupBy("word").agg(F.sum("n").alias("n"))
    )
    total_tokens = counts_df.agg(zeroifnull(F.sum("n"))).first()[0]
    num_shards = max(
        math.ceil(total_tokens / tokens_per_shard),
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    top_words = (
        counts_df.dropna()
        .orderBy(desc("n"), "word")
        .limit(_MAX_FREQUENT_WORDS)
        .toArrow()
    )
    num_very_frequent = int(
        (top_words["n"].to_numpy() > total_tokens / num_shards / 8).sum()
    )
    return ShardLayout(num_shards, top_words["word"].to_numpy(), num_very_frequent)


def bigram_keys(contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    return mix64(mix64(contexts) ^ words.view(np.uint64))


def sum_by_index(indices: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """Sum the counts grouped by index."""
    return np.bincount(indices, counts, size).astype(np.int64)


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct word hashes, and the word code and text index of each token, including end-of-text tokens."""
    words = split_words(pc.ascii_lower(texts))
    token_codes = np.insert(words.codes, words.offsets[1:], len(words.distinct))
    text_indices = parent_indices(words.offsets + np.arange(len(words.offsets))).astype(
        np.int32
    )
    return (
        np.append(
            hash_strings(words.distinct).view(np.int64) % HASH_RANGE + HASH_RANGE,
            _END_TOKEN,
        ),
        token_codes,
        text_indices,
    )
