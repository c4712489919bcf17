"""Byte-pair encoding (BPE) merges using a segment tree over the ranks of adjacent pairs.

Each leaf packs the rank of the pair starting at its position (high bits) with that position (low bits). Each internal
node holds the minimum of its children, so the root identifies the leftmost lowest-ranked pair. Merging that pair
updates three leaves, each propagated upward in O(log n) steps. This repeats until no mergeable pair remains.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pandas as pd

from vouchmark.llm.arrays import lengths_to_offsets, concat_ranges

_POSITION_MASK = 2**32 - 1
_NO_PAIR = 2**62
# Sentinel for positions vacated by a merge and for the padding at the end of each word.
_GAP = 2**30
# Words shorter than 2 ** _LOCKSTEP_DEPTH symbols are merged in vectorized batches of _LOCKSTEP_LEAVES leaves.
_LOCKSTEP_DEPTH = 8
_LOCKSTEP_LEAVES = 2**16


class MergeTable:
    """BPE merge rules in rank order, given as rows of (left ID, right ID, merged ID)."""

    def __init__(self, merges: np.ndarray) -> None:
        self._pairs = pd.Index(merges[:, 0] << 32 | merges[:, 1])
        self._merged = merges[:, 2].copy()

    def merge(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply merges to each word (a list of symbol IDs) until none apply, and return the new symbols and offsets."""
        symbols = symbols.copy()
        lengths = np.diff(offsets)
        depths = np.frexp(lengths)[1]
        for depth in range(2, _LOCKSTEP_DEPTH + 1):
            words_at_depth = np.flatnonzero(depths == depth)
            batch_size = _LOCKSTEP_LEAVES >> depth
            for start in range(0, len(words_at_depth), batch_size):
                words = words_at_depth[start : start + batch_size]
                symbol_indices = concat_ranges(offsets[words], lengths[words])
                leaf_indices = concat_ranges(
                    np.arange(len(words)) << depth, lengths[words]
                )
                padded = np.full(len(words) << depth, _GAP)
                padded[leaf_indices] = symbols[symbol_indices]
                symbols[symbol_indices] = self._merge_side_by_side(padded, depth)[
                    leaf_indices
                ]
        long_words = np.flatnonzero(depths > _LOCKSTEP_DEPTH)
        ranks = (
            {pair: rank for rank, pair in enumerate(self._pairs.tolist())}
            if len(long_words)
            else {}
        )
        for word in long_words:
            word_symbols = symbols[offsets[word] : offsets[word + 1]]
            word_symbols[:] = self._merge_long_word(
                word_symbols, int(depths[word]), ranks
            )
        keep_mask = symbols != _GAP
        return symbols[keep_mask], lengths_to_offsets(keep_mask)[offsets]

    def _leaves(
        self, left: np.ndarray, right: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        ranks = self._pairs.get_indexer(left << 32 | right)
        return np.where(ranks < 0, _NO_PAIR, ranks << 32 | positions)

    def _trees(self, symbols: np.ndarray, depth: int) -> list[np.ndarray]:
        """Build one segment tree per block of ``2 ** depth`` symbols and return the levels, from leaves to roots."""
        levels = [self._leaves(symbols, np.roll(symbols, -1), np.arange(len(symbols)))]
        for _ in range(depth):
            levels.append(np.minimum(levels[-1][::2], levels[-1][1::2]))
        return levels

    def _merge_side_by_side(self, symbols: np.ndarray, depth: int) -> np.ndarray:
        """Merge a batch of words in lockstep, applying one merge per iteration to every word that still has one."""
        levels = self._trees(symbols, depth)
        prev_pos = np.arange(len(symbols)) - 1
        next_pos = np.arange(len(symbols)) + 1
        while len(best := levels[-1][levels[-1] != _NO_PAIR]):
            pos = best & _POSITION_MASK
            before, removed = prev_pos[pos], next_pos[pos]
            after = next_pos[removed]
            symbols[pos], symbols[removed] = self._merged[best >> 32], _GAP
            next_pos[pos], prev_pos[after] = after, pos
            changed = np.concatenate([before, pos])
            levels[0][changed] = self._leaves(
                symbols[changed], symbols[np.concatenate([pos, after])], changed
            )
            levels[0][removed] = _NO_PAIR
            nodes = np.concatenate([changed, removed])
            for children, parents in pairwise(levels):
                nodes >>= 1
                parents[nodes] = np.minimum(children[::2][nodes], children[1::2][nodes])
        return symbols

    def _merge_long_word(
        self, word: np.ndarray, depth: int, ranks: dict[int, int]
    ) -> list[int]:
        """Run the same algorithm on Python integers, which is faster than NumPy for a single, unbatched word."""
        padded = np.append(word, np.full(2**depth - len(word), _GAP))
        symbols = padded.tolist()
        levels = [level.tolist() for level in self._trees(padded, depth)]
        prev_pos = list(range(-1, len(symbols)))
        next_pos = list(range(1, len(symbols)))
        while (best := levels[-1][0]) != _NO_PAIR:
            pos = best & _POSITION_MASK
            before, removed = prev_pos[pos], next_pos[pos]
            after = next_pos[removed]
            symbols[pos], symbols[removed] = int(self._merged[best >> 32]), _GAP
            next_pos[pos], prev_pos[after] = after, pos
            for node, right in ((before, pos), (pos, after), (removed, after)):
                rank = ranks.get(symbols[node] << 32 | symbols[right])
                levels[0][node] = _NO_PAIR if rank is None else rank << 32 | node
                for children, parents in pairwise(levels):
                    min_child = min(children[node], children[node ^ 1])
                    node = node >> 1
                    if parents[node] == min_child:
                        break
                    parents[node] = min_child
        return symbols[: len(word)]
