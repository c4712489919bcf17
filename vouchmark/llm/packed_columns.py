"""Compact binary encoding of non-negative integer arrays, for shuffles where one row per entry is too expensive."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard

from vouchmark.llm.arrays import lengths_to_offsets, run_start_mask

# Values at or above this threshold are treated as hashes and dictionary-encoded, so each is written only once.
HASH_RANGE = 2**62


def pack(arrays: Sequence[np.ndarray]) -> bytes:
    """Serialize arrays with run-length encoding, compressing each byte plane that an array uses separately."""
    values, run_lengths = zip(*map(_run_length_encode, arrays))
    hash_masks = [part >= HASH_RANGE for part in values]
    codes, hashes = pd.factorize(
        np.concatenate([part[mask] for part, mask in zip(values, hash_masks)])
    )
    hash_counts = np.array([np.count_nonzero(mask) for mask in hash_masks])
    for part, mask, part_codes in zip(
        values, hash_masks, np.split(codes, hash_counts.cumsum())
    ):
        if len(part_codes):
            part <<= 1
            part[mask] = 2 * part_codes + 1

    parts = [hash_counts, hashes, *values, *run_lengths]
    compress = zstandard.ZstdCompressor(level=1).compress
    widths = [
        (int(part.max()) | 1).bit_length() + 7 >> 3 if len(part) else 0
        for part in parts
    ]
    planes = [
        compress(part.view("u1")[i::8].tobytes())
        for part, width in zip(parts, widths)
        for i in range(width)
    ]
    return np.array(
        [len(parts), *widths, *map(len, planes)], "<u4"
    ).tobytes() + b"".join(planes)


def unpack(packed: pa.Scalar) -> list[np.ndarray]:
    """Deserialize the output of ``pack`` into 64-bit integer arrays."""
    data = memoryview(packed.as_buffer())
    decompress = zstandard.ZstdDecompressor().decompress
    header = np.frombuffer(data, "<u4", len(data) // 4)
    widths = header[1 : 1 + header[0]].tolist()
    sizes = header[1 + len(widths) :][: sum(widths)]
    bounds, parts = (
        pairwise(
            (lengths_to_offsets(sizes) + 4 * (1 + len(widths) + len(sizes))).tolist()
        ),
        [],
    )
    for width in widths:
        planes = [
            np.frombuffer(decompress(data[slice(*next(bounds))]), "u1")
            for _ in range(width)
        ]
        parts.append(np.zeros(len(planes[0]) if planes else 0, "<i8"))
        for i, plane in enumerate(planes):
            parts[-1].view("u1")[i::8] = plane

    hash_counts, hashes, *parts = parts
    for part in (part for part, count in zip(parts, hash_counts) if count):
        hash_indices = np.flatnonzero(part & 1)
        part >>= 1
        part[hash_indices] = hashes[part[hash_indices]]
    return [
        np.repeat(part, run_lengths) if len(run_lengths) else part
        for part, run_lengths in zip(parts, parts[len(hash_counts) :])
    ]


def _run_length_encode(array: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a copy of the run values and their lengths, or all values and no lengths if encoding saves no space."""
    is_run_start = run_start_mask(array)
    if 2 * np.count_nonzero(is_run_start) >= len(array):
        return array.astype("<i8"), np.zeros(0, "<i8")
    return array[is_run_start].astype("<i8"), np.diff(
        np.flatnonzero(is_run_start), append=len(array)
    )
