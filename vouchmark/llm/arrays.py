"""NumPy views of Arrow columns, for the work that operators do inside a task.

Lists of varying length are kept as one flat array and *offsets*: list ``i`` is ``flat[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class DictEncodedTexts(NamedTuple):
    """Texts as lists of codes into their distinct pieces, so that work on a piece is done only once."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, pieces: pa.Array, offsets: np.ndarray) -> DictEncodedTexts:
        encoded = pieces.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    def expand(
        self, values: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Given a list per distinct piece, the lists of each text's pieces put end to end."""
        lengths = np.diff(offsets)[self.codes]
        return (
            values[concat_ranges(offsets[self.codes], lengths)],
            lengths_to_offsets(lengths)[self.offsets],
        )


def split_words(texts: pa.Array) -> DictEncodedTexts:
    """The runs of characters between ASCII white space."""
    lists = pc.ascii_split_whitespace(texts)
    words = lists.flatten()
    offsets = lengths_to_offsets(lists.value_lengths().to_numpy())
    empty = pc.binary_length(words).to_numpy() == 0
    if empty.any():
        words = words.filter(~empty)
        offsets = lengths_to_offsets(~empty)[offsets]
    return DictEncodedTexts.of(words, offsets)


def cut(texts: pa.Array, before: np.ndarray) -> DictEncodedTexts:
    """Cut the texts before the marked bytes, losing nothing."""
    data, offsets = to_utf8_buffers(texts)
    marks = np.append(before, True)
    marks[offsets] = True
    bounds = np.flatnonzero(marks)
    return DictEncodedTexts.of(
        from_utf8_buffers(data, bounds), np.searchsorted(bounds, offsets)
    )


def iter_chunk_slices(
    sizes: pa.Array, max_size: int, max_rows: int = 10_000
) -> Iterator[slice]:
    """Consecutive runs of rows within both limits. A row that is too large by itself is a run of its own."""
    ends = lengths_to_offsets(sizes.fill_null(0).to_numpy())
    start = 0
    while start < len(sizes):
        fitting = int(np.searchsorted(ends, ends[start] + max_size, "right")) - 1
        stop = min(max(fitting, start + 1), start + max_rows)
        yield slice(start, stop)
        start = stop


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and offsets of strings without nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_utf8_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of ``utf8``."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """An Arrow column of lists."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_list_array(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The inverse of ``lists``. A null list is empty."""
    return column.flatten().to_numpy(), lengths_to_offsets(
        column.value_lengths().fill_null(0).to_numpy()
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """For each element, the number of its list."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The ranges with these starts and lengths, end to end."""
    offsets = lengths_to_offsets(lengths)
    positions = np.repeat(starts - offsets[:-1], lengths)
    positions += np.arange(offsets[-1])
    return positions


def sums(values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64) -> np.ndarray:
    """The sum of each list, 0 for an empty one."""
    totals = np.zeros(len(offsets) - 1, dtype)
    filled = np.diff(offsets) > 0
    totals[filled] = np.add.reduceat(values, offsets[:-1][filled], dtype=dtype)
    return totals


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Marks the elements that differ from the one before in any of the keys."""
    starts = np.ones(len(keys[0]), bool)
    starts[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return starts


def make_byte_mask(members: bytes) -> np.ndarray:
    """A table that says for each byte whether it is a member."""
    return np.isin(np.arange(256), list(members))


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble integers into 64 bits, one to one. The constants are those of SplitMix64."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def hash_strings(texts: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string, the same in every task."""
    data, offsets = to_utf8_buffers(texts)
    return sums(
        mix64(concat_ranges(0, np.diff(offsets)) << 8 | data), offsets, np.uint64
    )
