"""Shingle sets and their b-bit MinHash signatures (Li and König, 2010)."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import bit_count

from vouchmark.llm.arrays import (
    hash_strings,
    to_list_array,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    split_words,
    sums,
)


def compute_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct word n-grams as 64-bit hashes, with per-text offsets.

    ASCII case is ignored. A text with at least one word but fewer than ``shingle_size`` yields a single shingle.
    """
    words = split_words(pc.ascii_lower(texts))
    lengths = np.diff(words.offsets)
    text_starts = words.offsets[:-1] + shingle_size * np.arange(len(texts))
    padded = np.zeros(len(words.codes) + shingle_size * (len(texts) + 1), np.uint64)
    padded[concat_ranges(text_starts, lengths)] = hash_strings(words.distinct)[
        words.codes
    ]
    ngram_hashes = sum(
        padded[i : i - shingle_size] * factor
        for i, factor in enumerate(mix64(np.arange(shingle_size)) | np.uint64(1))
    )
    counts = np.maximum(lengths - shingle_size + 1, lengths > 0)
    shingles = mix64(ngram_hashes[concat_ranges(text_starts, counts)])
    offsets = lengths_to_offsets(counts)
    for start, stop in pairwise(offsets.tolist()):
        shingles[start:stop].sort()
    distinct_mask = run_start_mask(shingles)
    distinct_mask[offsets[:-1][counts > 0]] = True
    return shingles[distinct_mask], lengths_to_offsets(distinct_mask)[offsets]


def compute_signatures(
    shingles: np.ndarray, offsets: np.ndarray, permutations: int
) -> np.ndarray:
    """Return one row per set with its minimum hash under each permutation, rehashed so the low bits are uniform."""
    non_empty = np.diff(offsets) > 0
    hashes = shingles.astype(np.uint32)
    starts = offsets[:-1][non_empty]
    permuted = np.empty_like(hashes)
    min_hashes = np.zeros((permutations, len(non_empty)), np.uint32)
    for row, factor in zip(
        min_hashes, mix64(np.arange(permutations)).astype(np.uint32) | 1
    ):
        row[non_empty] = np.minimum.reduceat(
            np.multiply(hashes, factor, out=permuted), starts
        )
    return mix64(min_hashes.T + (np.arange(permutations) << 32))


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH parameters. Two sets match if their Jaccard similarity is at least ``percent`` percent.

    With the defaults, a pair exactly at the threshold shares no LSH band with probability 2e-6, and is rejected by the
    signature filter with probability about 1e-6. Both false-negative rates fall steeply as similarity increases.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 48
    band_rows: int = 5
    bits: int = 2
    safety_sigmas: float = 5.0

    @property
    def plane_words(self) -> int:
        """Number of 64-bit words per bit plane. A signature has one plane per retained bit."""
        return math.ceil(self.bands * self.band_rows / 64)

    @property
    def permutations(self) -> int:
        return 64 * self.plane_words

    def sketch(
        self, shingles: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, pa.Array, pa.Array]:
        """Return each set's fingerprint, packed b-bit signature and LSH band keys (built from full min-hashes)."""
        num_sets = len(offsets) - 1
        min_hashes = compute_signatures(shingles, offsets, self.permutations)
        bit_planes = (
            min_hashes.astype(np.uint8)[:, None, :]
            >> np.arange(self.bits, dtype=np.uint8)[:, None]
            & 1
        )
        signatures = np.packbits(bit_planes.ravel()).view(np.int64)
        band_keys = (
            min_hashes[:, : self.bands * self.band_rows]
            .reshape(num_sets, self.bands, self.band_rows)
            .sum(axis=2)
        )
        return (
            sums(shingles, offsets, np.uint64).view(np.int64),
            to_list_array(
                signatures, np.arange(num_sets + 1) * self.bits * self.plane_words
            ),
            to_list_array(
                band_keys.ravel().view(np.int64), np.arange(num_sets + 1) * self.bands
            ),
        )

    def estimate(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity from two signature columns."""

        def count_mismatches(word_index: int) -> Column:
            indices = range(word_index, self.bits * self.plane_words, self.plane_words)
            return bit_count(
                reduce(
                    lambda a, b: a.bitwiseOR(b),
                    (left[i].bitwiseXOR(right[i]) for i in indices),
                )
            )

        return self._corrected(sum(map(count_mismatches, range(self.plane_words))))

    def estimate_many(self, signatures: np.ndarray, other: np.ndarray) -> np.ndarray:
        """NumPy version of ``estimate`` that compares each row of ``signatures`` with ``other``."""
        mismatch_bits = np.bitwise_or.reduce(
            (signatures ^ other).reshape(-1, self.bits, self.plane_words), axis=1
        )
        return self._corrected(
            np.bitwise_count(mismatch_bits.view(np.uint64)).sum(axis=1)
        )

    @property
    def least_estimate(self) -> float:
        """Minimum estimated similarity for exact verification. Pairs below it are very unlikely to match."""
        expected = self.permutations * (1 - self.percent / 100) * (1 - 2**-self.bits)
        return self._corrected(
            expected
            + self.safety_sigmas
            * math.sqrt(expected * (1 - expected / self.permutations))
        )

    def linked(
        self, intersection_size: Column | np.ndarray, total_size: Column | np.ndarray
    ) -> Column | np.ndarray:
        """Check the exact Jaccard threshold, given the intersection size and the sum of the two set sizes."""
        return 100 * intersection_size >= self.percent * (
            total_size - intersection_size
        )

    def _corrected(
        self, mismatches: Column | np.ndarray | float
    ) -> Column | np.ndarray | float:
        """Convert a mismatch count to a bias-corrected similarity estimate.

        Different min-hashes collide in their low bits with probability ``2 ** -bits``, which would overstate it.
        """
        return 1 - mismatches / (self.permutations * (1 - 2**-self.bits))
