"""Bin packing by bin completion (Korf, 2003) for the item sizes within a single task.

Best-fit decreasing provides the initial incumbent solution. A depth-first branch-and-bound search then fills one bin
at a time, starting each with the largest remaining item and trying only undominated completions. A branch is pruned
as soon as its wasted space, plus a lower bound on future waste, is too large to improve on the incumbent. Items are
stored as counts per size, so permutations of equal-sized items are never explored.
"""

from __future__ import annotations

import math
from array import array
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import islice

import numpy as np

Bin = list[int]

# Only the deepest search levels keep their candidate iterators in memory.
_SUSPENDED_LEVELS = 64


def pack_sizes(
    sizes: Sequence[int], capacity: int, max_steps: float = math.inf
) -> list[Bin]:
    """Pack the sizes, each between 1 and ``capacity``, into bins.

    The number of bins is minimal if the search completes. If it reaches ``max_steps``, the best packing found so far
    is returned, which never uses more bins than best-fit decreasing.
    """
    return _BinCompletionSearch(sizes, capacity, max_steps).run()


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[Bin]:
    """Put each size, largest first, into the fullest bin that has room for it."""
    bins = []
    free_spaces = []
    bins_by_free_space = defaultdict(list)
    for size in sorted(sizes, reverse=True):
        index = bisect_left(free_spaces, size)
        if index == len(free_spaces):
            free_space, target_bin = capacity, []
            bins.append(target_bin)
        else:
            free_space = free_spaces[index]
            target_bin = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                del free_spaces[index]
        target_bin.append(size)
        if not bins_by_free_space[free_space - size]:
            insort(free_spaces, free_space - size)
        bins_by_free_space[free_space - size].append(target_bin)
    return bins


class _UnpackedSizes:
    """Multiset of unpacked item sizes. Bit ``n`` of ``present`` is set while an item of size ``n`` remains."""

    def __init__(self, sizes: Sequence[int], capacity: int) -> None:
        self.counts = array("q", [0] * (capacity + 1))
        self.present = 0
        self.put_back(sizes)

    def take(self, sizes: Sequence[int]) -> None:
        for size in sizes:
            self.counts[size] -= 1
            self.present ^= (not self.counts[size]) << size

    def put_back(self, sizes: Sequence[int]) -> None:
        for size in sizes:
            self.counts[size] += 1
            self.present |= 1 << size

    def largest(self, limit: int) -> int:
        """Return the largest remaining size that is at most ``limit``, or -1 if there is none."""
        return _highest_bit(self.present, limit)

    def sizes(self) -> list[int]:
        return np.repeat(np.arange(len(self.counts)), self.counts).tolist()

    def unavoidable_waste(self) -> int:
        """Return a lower bound on waste: items over half capacity need separate bins, whose gaps fit only small items."""
        half = len(self.counts) // 2
        if not self.present >> half:
            return 0
        counts = np.frombuffer(self.counts, np.int64)
        return int(
            (np.arange(half) * (counts[::-1][:half] - counts[:half])).cumsum().max()
        )

    def could_improve(self, completion: Bin, waste: int) -> bool:
        """Check if the completion is dominated: an unpacked item can be added, or replace one or more smaller items."""
        single_sizes, multi_item_sums = set(), set()
        for size in completion:
            multi_item_sums |= {
                size + subtotal for subtotal in single_sizes | multi_item_sums
            }
            single_sizes.add(size)
        if any(self.largest(size + waste) > size for size in (0, *single_sizes)):
            return True
        return any(self.largest(total + waste) >= total for total in multi_item_sums)


class _BinCompletionSearch:
    def __init__(self, sizes: Sequence[int], capacity: int, max_steps: float) -> None:
        self._stock = _UnpackedSizes(sizes, capacity)
        self._capacity = capacity
        self._unpacked = sum(sizes)
        self._incumbent = best_fit_decreasing(sizes, capacity)
        self._steps_left = max_steps
        self._bins: list[Bin] = []

    def run(self) -> list[Bin]:
        """Run the search. ``tried_counts`` tracks each level's position so that an evicted iterator can be rebuilt."""
        lower_bound = self._fewest_bins()
        tried_counts = [0]
        cached_iterators = {}
        max_depth = 0
        while (
            tried_counts and len(self._incumbent) > lower_bound and self._steps_left > 0
        ):
            depth = len(self._bins)
            candidates = cached_iterators.pop(depth, None) or islice(
                self._completions(), tried_counts[-1], None
            )
            tried_counts[-1] += 1
            if candidate := next(candidates, None):
                cached_iterators[depth] = candidates
                cached_iterators.pop(depth - _SUSPENDED_LEVELS, None)
                if self._close_if_promising(candidate):
                    tried_counts.append(0)
                continue
            if depth > max_depth or not self._unpacked:
                max_depth = depth
                self._finish_by_best_fit()
            tried_counts.pop()
            if tried_counts:
                self._reopen()
        self._finish_by_best_fit()
        return self._incumbent

    def _fewest_bins(self) -> int:
        return len(self._bins) + math.ceil(
            (self._unpacked + self._stock.unavoidable_waste()) / self._capacity
        )

    def _finish_by_best_fit(self) -> None:
        remaining_sizes = self._stock.sizes()
        self._steps_left -= len(remaining_sizes)
        self._incumbent = min(
            self._incumbent,
            self._bins + best_fit_decreasing(remaining_sizes, self._capacity),
            key=len,
        )

    def _close_if_promising(self, candidate: Bin) -> bool:
        self._stock.take(candidate)
        self._bins.append(candidate)
        self._unpacked -= sum(candidate)
        self._steps_left -= len(candidate)
        waste = self._capacity - sum(candidate)
        if self._stock.could_improve(
            candidate[1:], waste
        ) or self._fewest_bins() >= len(self._incumbent):
            self._reopen()
            return False
        return True

    def _reopen(self) -> None:
        self._unpacked += sum(self._bins[-1])
        self._stock.put_back(self._bins.pop())

    def _completions(self) -> Iterator[Bin]:
        """Yield bins that contain the largest remaining item and stay within the waste budget, fullest first.

        Ties favor the bin whose smallest item is larger, which saves small items for the last bins. Subset sums are
        stored as integer bitsets. Each layer holds a size, its count and the sums reachable with larger sizes, so
        the enumeration never hits a dead end.
        """
        unpacked = self._stock
        largest = self._stock.largest(self._capacity)
        if largest < 0:
            return
        free_space, layers = self._capacity - largest, []
        sum_mask = (2 << free_space) - 1
        # At most one item larger than half the free space can fit.
        other_sizes = unpacked.present ^ (unpacked.counts[largest] == 1) << largest
        reachable_sums = base_sums = (
            1 | (other_sizes & sum_mask) >> free_space // 2 + 1 << free_space // 2 + 1
        )

        def iter_subsets(total: int, layer_range: range) -> Iterator[Bin]:
            if layer_range.start == 0 and base_sums >> total & 1:
                yield [largest, total] if total else [largest]
            for layer in range(
                max(layer_range.start, 1), layer_range.stop if total else 0
            ):
                size, num_available, larger_sums = layers[layer - 1]
                self._steps_left -= 1
                for num_used in range(1, min(num_available, total // size) + 1):
                    if larger_sums >> (remainder := total - num_used * size) & 1:
                        yield from (
                            prefix + [size] * num_used
                            for prefix in iter_subsets(remainder, range(layer))
                        )

        yield from iter_subsets(free_space, range(1))
        size = free_space // 2 + 1
        while (size := unpacked.largest(size - 1)) > 0:
            layers.append(
                (size, unpacked.counts[size] - (size == largest), reachable_sums)
            )
            yield from iter_subsets(free_space, range(len(layers), len(layers) + 1))
            for _ in range(min(layers[-1][1], free_space // size)):
                reachable_sums |= reachable_sums << size & sum_mask
        total = free_space
        while (
            total
            and (total := _highest_bit(reachable_sums, total - 1))
            >= free_space - self._spare_room()
        ):
            yield from iter_subsets(total, range(len(layers) + 1))

    def _spare_room(self) -> int:
        """Return how much space the remaining bins can waste while still using one bin fewer than the incumbent."""
        return (
            len(self._incumbent) - 1 - len(self._bins)
        ) * self._capacity - self._unpacked


def _highest_bit(bits: int, limit: int) -> int:
    return (bits & (2 << limit) - 1).bit_length() - 1
