"""An adaptive range coder for a block of token ids, driven by a mixture of three context models.

Order 0 uses the frequency of each id seen so far. Orders 1 and 2 each predict the id that usually follows the previous
one or two ids. Each prediction is weighted by the observed hit rate at its confidence level, and order 0 gets the
remaining weight. The decoder makes the same updates as the encoder, so no model is stored, and all arithmetic is on
integers.

A block is split into *lanes*, each with its own coder state. The lanes advance in lockstep and share the model, which
allows each coding step to be vectorized.
"""

from __future__ import annotations

import math

import numpy as np

from vouchmark.llm.arrays import lengths_to_offsets, concat_ranges

MAX_VOCAB_SIZE = 2**19

# Prime, because lanes aligned to the same offset in a repeating record could not learn from each other.
_IDS_PER_LANE = 509
# Order-0 frequencies are scaled to a total of 2 ** _BASE_BITS, and the mixing weights sum to 2 ** _WEIGHT_BITS.
_BASE_BITS, _WEIGHT_BITS = 20, 8
_TOTAL_BITS = _BASE_BITS + _WEIGHT_BITS
# Number of hash table slots for order-2 contexts. The order-1 slots are stored after them.
_PAIR_SLOTS = 2**19
# A prediction is stored as an id and a 2-bit confidence. A state encodes both confidences and whether the ids agree.
_NUM_STATES = 32
_REFRESH_STEPS = 64
_WORD_RANGE = 2**32


class _ContextMixer:
    """Predicts the next id in every lane. Prediction arrays have one row for order 1 and one for order 2."""

    def __init__(self, vocab_size: int, num_lanes: int) -> None:
        self._counts = np.zeros(vocab_size, np.int64)
        self._outcomes = np.zeros((_NUM_STATES, 4), np.int64)
        self._table = np.zeros(_PAIR_SLOTS + vocab_size, np.int32)
        self._slots = np.zeros((2, num_lanes), np.int64)
        self._steps, self._unlearned = 0, []
        self._refresh()
        self._predict()

    def find(self, targets: np.ndarray) -> np.ndarray:
        """Return the ids whose intervals contain the cumulative frequencies in ``targets``.

        Subtracting the prediction weights reduces this to an order-0 lookup.
        """
        if self._id_at is None:
            all_ids = np.arange(
                len(self._shares), dtype=np.min_scalar_type(len(self._shares))
            )
            self._id_at = np.repeat(all_ids, np.diff(self._starts))
        prediction_starts = self._starts.take(self._guesses) * self._rest
        swap_mask = _sign_mask(self._guesses[1] - self._guesses[0])
        prediction_starts[0] += self._spikes[1] & swap_mask
        prediction_starts[1] += self._spikes[0] & ~swap_mask
        weight_below = np.minimum(
            np.maximum(targets, prediction_starts) - prediction_starts, self._spikes
        )
        return self._id_at.take(
            ((targets - weight_below[0] - weight_below[1]) / self._rest).astype(
                np.int64
            )
        ).astype(np.int32)

    def advance(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and size of each id's interval, and then update the model with the ids.

        The size is the id's weighted order-0 frequency plus the weights of the predictions that match it. A hit raises
        a prediction's confidence. A miss lowers it, or replaces the prediction if its confidence is already zero.
        """
        error = self._guesses - ids
        indices = ids.astype(np.int64)
        hit_mask = _sign_mask(np.abs(error) - 1)
        weight_below = self._spikes & _sign_mask(error)
        hit_weight = self._spikes & hit_mask
        intervals = self._shares.take(indices).view(np.int32)
        start = intervals[::2] * self._rest + weight_below[0] + weight_below[1]
        size = intervals[1::2] * self._rest + hit_weight[0] + hit_weight[1]

        confidence = self._confidence + (hit_mask & 2) - 1
        replace_mask = _sign_mask(confidence)
        entries = self._guesses - (error & replace_mask) << 2 | confidence - (
            confidence >> 2
        )
        self._table[self._slots.ravel()] = entries.ravel()
        self._unlearned.append(
            (indices, self._states << 2 | hit_mask[1] & 2 | hit_mask[0] & 1)
        )
        self._steps += 1
        if self._steps % _REFRESH_STEPS == 0 or self._steps.bit_count() == 1:
            self._refresh()
        self._slots[1] = self._slots[0] * 0x9E3779B1 + indices & _PAIR_SLOTS - 1
        self._slots[0] = indices + _PAIR_SLOTS
        self._predict()
        return start.astype(np.uint64), size.astype(np.uint64)

    def _predict(self) -> None:
        entries = self._table.take(self._slots)
        self._guesses, self._confidence = entries >> 2, entries & 3
        self._states = (
            self._confidence[0] << 3
            | self._confidence[1] << 1
            | (self._guesses[0] == self._guesses[1])
        )
        weights = (
            self._weights.take(self._states)
            .view(np.uint8)
            .reshape(-1, 2)
            .T.astype(np.int32, order="C")
        )
        self._spikes, self._rest = (
            weights << _BASE_BITS,
            2**_WEIGHT_BITS - weights[0] - weights[1],
        )

    def _refresh(self) -> None:
        """Apply pending updates to the order-0 frequencies and mixing weights. Every frequency stays at least 1.

        Values that are read together are packed into one integer: an interval's start and size, and the two
        prediction weights.
        """
        if self._unlearned:
            ids, outcomes = map(np.concatenate, zip(*self._unlearned))
            self._counts += np.bincount(ids, minlength=len(self._counts))
            self._outcomes += np.bincount(outcomes, minlength=4 * _NUM_STATES).reshape(
                _NUM_STATES, 4
            )
        smoothed_counts = 16 * self._counts + 1
        sizes = (
            1
            + smoothed_counts
            * (2**_BASE_BITS - len(smoothed_counts))
            // smoothed_counts.sum()
        )
        self._starts, self._id_at, self._unlearned = (
            lengths_to_offsets(sizes).astype(np.int32),
            None,
            [],
        )
        self._shares = (
            np.column_stack([self._starts[:-1], sizes])
            .astype(np.int32)
            .ravel()
            .view(np.int64)
        )
        hit_scores = 2 * self._outcomes[:, 1:3] + self._outcomes[:, 3:]
        trials = self._outcomes.sum(axis=1, keepdims=True)
        self._weights = (
            (hit_scores * (2**_WEIGHT_BITS - 1) // (2 * trials + 4))
            .astype(np.uint8)
            .ravel()
            .view(np.uint16)
        )


def _sign_mask(values: np.ndarray) -> np.ndarray:
    """Return a bitmask that is all ones where a 32-bit value is negative and zero elsewhere."""
    return values >> 31


def encode_ids(ids: np.ndarray, vocab_size: int) -> bytes:
    """Encode one or more ids below ``vocab_size`` as 16-bit lane lengths followed by each lane's 32-bit words."""
    num_lanes, num_steps = _lane_shape(len(ids))
    mixer = _ContextMixer(vocab_size, num_lanes)
    lane_capacity = num_steps + 2
    low = np.zeros(num_lanes, np.uint64)
    width = np.full(num_lanes, 2**64 - 1, np.uint64)
    words = np.zeros(num_lanes * lane_capacity, np.uint32)
    carries = []
    lane_starts = np.arange(num_lanes) * lane_capacity
    lane_ends = lane_starts.copy()
    for step_ids in (
        np.pad(ids, (0, num_lanes * num_steps - len(ids)), "edge")
        .reshape(num_lanes, num_steps)
        .T.astype(np.int32, order="C")
    ):
        start, size = mixer.advance(step_ids)
        unit = width >> _TOTAL_BITS
        increment, width = unit * start, unit * size
        low += increment
        carries.append(lane_ends.take(np.flatnonzero(low < increment)) - 1)
        renorm_lanes = np.flatnonzero(width < _WORD_RANGE)
        write_pos = lane_ends[renorm_lanes]
        renorm_low = low[renorm_lanes]
        words[write_pos], low[renorm_lanes], lane_ends[renorm_lanes] = (
            renorm_low >> 32,
            renorm_low << 32,
            write_pos + 1,
        )
        width[renorm_lanes] <<= 32
    words[lane_ends], words[lane_ends + 1] = np.divmod(low, _WORD_RANGE)
    lengths = lane_ends + 2 - lane_starts
    words = words[concat_ranges(lane_starts, lengths)].astype(np.int64)
    carry_lanes, carry_offsets = np.divmod(np.concatenate(carries), lane_capacity)
    np.add.at(words, lengths_to_offsets(lengths)[carry_lanes] + carry_offsets, 1)
    while len(overflowed := np.flatnonzero(words >= _WORD_RANGE)):
        words[overflowed] -= _WORD_RANGE
        words[overflowed - 1] += 1
    return lengths.astype("<u2").tobytes() + words.astype("<u4").tobytes()


def decode_ids(encoded: bytes, count: int, vocab_size: int) -> np.ndarray:
    """Decode ``count`` ids from the output of ``encode_ids``."""
    num_lanes, num_steps = _lane_shape(count)
    mixer = _ContextMixer(vocab_size, num_lanes)
    ids = np.empty((num_steps, num_lanes), np.int32)
    words = np.frombuffer(encoded, "<u4", offset=2 * num_lanes).copy()
    cursors = lengths_to_offsets(np.frombuffer(encoded, "<u2", num_lanes))[:-1] + 2
    code = words[cursors - 2].astype(np.uint64) << 32 | words[cursors - 1]
    width = np.full(num_lanes, 2**64 - 1, np.uint64)
    for step in range(num_steps):
        unit = width >> _TOTAL_BITS
        ids[step] = step_ids = mixer.find((code // unit).astype(np.int32))
        start, size = mixer.advance(step_ids)
        code -= unit * start
        width = unit * size
        renorm_lanes = np.flatnonzero(width < _WORD_RANGE)
        read_pos = cursors[renorm_lanes]
        code[renorm_lanes], cursors[renorm_lanes] = (
            code[renorm_lanes] << 32 | words[read_pos],
            read_pos + 1,
        )
        width[renorm_lanes] <<= 32
    return ids.T.ravel()[:count]


def _lane_shape(count: int) -> tuple[int, int]:
    num_lanes = math.ceil(count / _IDS_PER_LANE)
    return num_lanes, math.ceil(count / num_lanes)
