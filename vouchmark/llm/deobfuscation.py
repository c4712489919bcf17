"""Restore obfuscated words with a noisy-channel model.

Each character in a span has a few candidates: the character itself, a letter it stands for in leetspeak, or deletion
if it is an inserted separator or a repeated letter. Every candidate has a channel cost, and a character language model
trained on the corpus scores the resulting spelling. Viterbi decoding finds the lowest-cost path through this lattice.
All costs are in nats.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vouchmark.llm.arrays import (
    DictEncodedTexts,
    make_byte_mask,
    cut,
    mix64,
    lengths_to_offsets,
    parent_indices,
    run_start_mask,
    split_words,
    from_utf8_buffers,
    sums,
    to_utf8_buffers,
)
from vouchmark.llm.corpus import CHUNK_BYTES, with_text_columns, aggregate_text_chunks

# The letters that each digit or symbol can stand for.
LEET_SUBSTITUTIONS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "il",
    "$": "s",
    "(": "c",
    "+": "t",
    "@": "a",
    "|": "il",
}
# Characters that can be inserted to break up a word: whitespace, punctuation and some invisible characters.
SEPARATORS = " \t*,-./_~\u00ad\u00b7\u200b\u200c\u200d"
# Lattices are memory-intensive, so chunks are smaller than for other operators.
RESTORE_CHUNK_BYTES = CHUNK_BYTES // 2

# The language model uses 4-grams of 5-bit symbols: 0 outside words, 1 to 26 for a to z, the rest for other letters.
_ORDER, _BITS = 4, 5
_NUM_CONTEXTS = 2 ** (_BITS * (_ORDER - 1))
_DROPPED = -1
_ASCII_CASE_OFFSET = 0x20
_MAX_CANDIDATES = 4
# Spans up to this length are decoded in a vectorised batch, longer ones individually. Both give the same path.
_SHORT_SPAN = 256
# Costs are quantised to multiples of the step so that sums are exact. A much smaller penalty per edit breaks ties.
_COST_STEP, _ANY_CHANGE = 2.0**-10, 2.0**-22
# Matches single characters delimited by punctuation or separators.
_ISOLATED_CHARS_PATTERN = r"^{0}?\S(?:{0}+\S)*{0}*\s*$".format(
    rf"[\pP{re.escape(''.join(SEPARATORS.split()))}]"
)
_WHITESPACE_MASK = make_byte_mask(b" \t\n\v\f\r")


@dataclass(frozen=True)
class NoisyChannel:
    """The cost of each kind of obfuscation. ``stray`` is the cost of keeping a digit or symbol that precedes a letter.

    A run of separators counts once, regardless of length. It is ``irregular`` if it matches neither adjacent run.
    """

    leet: float = 1.5
    stray: float = 4.0
    spacer_after_lone_letter: float = 0.3
    spacer: float = 5.0
    irregular: float = 1.0
    stretched_letter: float = 0.7
    doubled_letter: float = 7.0


class _Lattice(NamedTuple):
    """One row per character or separator run, and one column per candidate. Missing candidates have infinite cost.

    ``rows`` maps each character to its row, and ``offsets`` delimits the rows of each span.
    """

    points: np.ndarray
    symbols: np.ndarray
    costs: np.ndarray
    rows: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class Deobfuscator:
    """Noisy-channel decoder. ``spelling_costs`` holds the cost of each 4-gram's last symbol given the first three."""

    spelling_costs: np.ndarray
    channel: NoisyChannel

    def restore(self, texts: pa.Array) -> DictEncodedTexts:
        """Return the texts as restored spans. Each distinct span is decoded once, and only if it is ambiguous."""
        spans = _split_spans(texts)
        code_points, offsets = _to_code_points(spans.distinct)
        lattice = self._lattice(code_points, offsets)
        starts = lattice.offsets[:-1]
        lengths = np.diff(lattice.offsets)
        is_ambiguous = (
            sums(
                np.isfinite(lattice.costs[:, 1]) | np.isfinite(lattice.costs[:, -1]),
                lattice.offsets,
            )
            > 0
        )
        is_short = is_ambiguous & (lengths <= _SHORT_SPAN)
        is_long = is_ambiguous & (lengths > _SHORT_SPAN)
        choices = self._viterbi(lattice, starts[is_short], lengths[is_short])
        for start, length in zip(starts[is_long].tolist(), lengths[is_long].tolist()):
            for row, candidate in self._changes_in_long_span(
                lattice, range(start, start + length)
            ):
                choices[row] = candidate
        choices = choices[lattice.rows]
        decoded = np.where(choices, lattice.points[lattice.rows, choices], code_points)
        keep_mask = choices != _MAX_CANDIDATES - 1
        byte_widths = (
            1 + (decoded > 0x7F) + (decoded > 0x7FF) + (decoded > 0xFFFF)
        ) * keep_mask
        data = np.frombuffer(
            decoded[keep_mask].tobytes().decode("utf-32-le").encode(), np.uint8
        )
        return spans._replace(
            distinct=from_utf8_buffers(data, lengths_to_offsets(byte_widths)[offsets])
        )

    def _lattice(self, code_points: np.ndarray, offsets: np.ndarray) -> _Lattice:
        rows, offsets, code_points, separator_hashes = _collapse_separator_runs(
            code_points, offsets
        )
        channel = self.channel
        span_ids = parent_indices(offsets)
        symbols = _symbols(code_points)
        is_letter = symbols > 0
        letters_before = lengths_to_offsets(is_letter)
        follows_letters = letters_before[:-1] > letters_before[offsets[:-1]][span_ids]
        precedes_letters = letters_before[1:] < letters_before[offsets[1:]][span_ids]
        shape = len(code_points), _MAX_CANDIDATES
        candidate_arrays = (
            np.zeros(shape, "<u4"),
            np.full(shape, _DROPPED, "i1"),
            np.full(shape, np.inf, "f4"),
        )
        lattice = _Lattice(*candidate_arrays, rows, offsets)
        lattice.points[:, 0], lattice.symbols[:, 0], lattice.costs[:, 0] = (
            code_points,
            symbols,
            0,
        )

        non_letter_rows = np.flatnonzero(
            ~is_letter & (follows_letters | precedes_letters)
        )
        for leet_char, letters in LEET_SUBSTITUTIONS.items():
            leet_rows = non_letter_rows[code_points[non_letter_rows] == ord(leet_char)]
            lattice.costs[leet_rows, 0] = channel.stray * precedes_letters[leet_rows]
            for candidate, letter in enumerate(letters, 1):
                (
                    lattice.points[leet_rows, candidate],
                    lattice.symbols[leet_rows, candidate],
                ) = (ord(letter), ord(letter) - 96)
                lattice.costs[leet_rows, candidate] = channel.leet

        def shift_in_span(mask: np.ndarray, step: int) -> np.ndarray:
            return np.roll(mask, -step) & (
                np.roll(np.append(span_ids, [-1, -1]), -step)[:-2] == span_ids
            )

        is_letter_like = is_letter | np.isfinite(lattice.costs[:, 1])
        is_inner_separator = (
            (separator_hashes != 0)
            & shift_in_span(is_letter_like, -1)
            & shift_in_span(is_letter_like, 1)
        )
        follows_word = shift_in_span(is_letter_like, -2)[is_inner_separator]
        lattice.costs[is_inner_separator, -1] = np.where(
            follows_word, channel.spacer, channel.spacer_after_lone_letter
        )
        matches_previous = (
            is_inner_separator
            & shift_in_span(is_inner_separator, -2)
            & (np.roll(separator_hashes, 2) == separator_hashes)
        )
        lattice.costs[
            is_inner_separator & ~matches_previous & ~np.roll(matches_previous, -2), -1
        ] += channel.irregular
        is_repeat = (
            shift_in_span(is_letter_like, -1)
            & is_letter_like
            & (
                np.roll(code_points, 1) | _ASCII_CASE_OFFSET
                == code_points | _ASCII_CASE_OFFSET
            )
        )
        is_stretched = (shift_in_span(is_repeat, -1) | shift_in_span(is_repeat, 1))[
            is_repeat
        ]
        lattice.costs[is_repeat, -1] = np.where(
            is_stretched, channel.stretched_letter, channel.doubled_letter
        )
        return lattice._replace(costs=_quantize_costs(lattice.costs))

    def _viterbi(
        self, lattice: _Lattice, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the best candidate for each row. All spans advance in lockstep; a state is a (row, context) pair."""
        rows = starts
        is_span_end = np.zeros(len(lattice.costs), bool)
        is_span_end[starts + lengths - 1] = True
        context = np.zeros(len(rows), int)
        cost = np.zeros(len(rows))
        states = np.arange(len(rows))
        backpointers = []
        while len(rows):
            source, candidate = np.nonzero(np.isfinite(lattice.costs[rows]))
            rows, context, symbol = (
                rows[source],
                context[source],
                lattice.symbols[rows[source], candidate],
            )
            is_emitted = symbol != _DROPPED
            ngram = context << _BITS | np.maximum(symbol, 0)
            cost = (
                cost[source]
                + lattice.costs[rows, candidate]
                + is_emitted * self.spelling_costs[ngram]
            )
            cost += (candidate > 0) * _ANY_CHANGE
            context = np.where(
                is_emitted, ngram % _NUM_CONTEXTS * (symbol > 0), context
            )
            cost += is_span_end[rows] * self.spelling_costs[context << _BITS]
            context *= ~is_span_end[rows]
            order = np.lexsort((cost, rows * _NUM_CONTEXTS + context))
            best = order[run_start_mask(rows[order], context[order])]
            backpointers.append((states[source[best]], rows[best], candidate[best]))
            states = np.flatnonzero(~is_span_end[rows[best]])
            rows = rows[best[states]] + 1
            context = context[best[states]]
            cost = cost[best[states]]

        choices = np.zeros(len(is_span_end), int)
        for parents, rows, candidate in reversed(backpointers):
            states = np.append(states, np.flatnonzero(is_span_end[rows]))
            choices[rows[states]] = candidate[states]
            states = parents[states]
        return choices

    def _changes_in_long_span(
        self, lattice: _Lattice, rows: range
    ) -> Iterator[tuple[int, int]]:
        """Viterbi-decode one span in chunks of rows and yield its edits. Each context tracks its cost and edits."""
        spelling_costs = memoryview(self.spelling_costs)
        states = {0: (0.0, None)}
        for start in rows[:: 16 * _SHORT_SPAN]:
            chunk = slice(start, min(start + 16 * _SHORT_SPAN, rows.stop))
            channel_costs = lattice.costs[chunk] + _ANY_CHANGE * (
                np.arange(_MAX_CANDIDATES) > 0
            )
            for row, symbols, costs in zip(
                count(start), lattice.symbols[chunk].tolist(), channel_costs.tolist()
            ):
                arcs = [
                    arc for arc in zip(count(), symbols, costs) if arc[-1] < math.inf
                ]
                prev_states, states = sorted(states.items()), {}
                for (context, (cost, edits)), (
                    candidate,
                    symbol,
                    channel_cost,
                ) in product(prev_states, arcs):
                    cost += channel_cost
                    if symbol != _DROPPED:
                        ngram = context << _BITS | symbol
                        cost = cost + spelling_costs[ngram]
                        context = ngram % _NUM_CONTEXTS if symbol else 0
                    if row == rows[-1]:
                        cost = cost + spelling_costs[context << _BITS]
                        context = 0
                    if context not in states or cost < states[context][0]:
                        states[context] = cost, (
                            (row, candidate, edits) if candidate else edits
                        )
        _, edits = states[0]
        while edits:
            *edit, edits = edits
            yield edit


def fit_deobfuscator(
    docs: DataFrame, channel: NoisyChannel = NoisyChannel()
) -> Deobfuscator:
    """Fit a character 4-gram model on all texts, smoothed with Witten-Bell interpolation.

    There are about a million possible 4-grams, so the model size is independent of the corpus size.
    """
    partial_counts = aggregate_text_chunks(docs, _count_ngrams, "gram int, count long")
    ngram_counts = (
        partial_counts.groupBy("gram").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.zeros(_NUM_CONTEXTS << _BITS)
    alphabet_size = 2**_BITS
    counts[ngram_counts["gram"].to_numpy()] = ngram_counts["count"].to_numpy()
    probs = np.full(alphabet_size, 1 / alphabet_size)
    for order in range(1, _ORDER + 1):
        order_counts = counts.reshape(-1, *[alphabet_size] * order).sum(axis=0)
        num_continuations = np.maximum(
            (order_counts > 0).sum(axis=-1, keepdims=True), 1
        )
        probs = (order_counts + num_continuations * probs) / (
            order_counts.sum(axis=-1, keepdims=True) + num_continuations
        )
    costs = _quantize_costs(-np.log(probs).ravel().astype(np.float32))
    costs[0] = 0
    return Deobfuscator(costs, channel)


def deobfuscate_texts(docs: DataFrame, deobfuscator: Deobfuscator) -> DataFrame:
    """Add or replace ``restored``, the full deobfuscated text (empty for null). Ties keep the original text."""
    return with_text_columns(
        docs,
        lambda texts: [join_spans(deobfuscator.restore(texts))],
        "restored string",
        RESTORE_CHUNK_BYTES,
    )


def join_spans(spans: DictEncodedTexts) -> pa.Array:
    """Concatenate the spans back into full texts."""
    data, offsets = to_utf8_buffers(spans.distinct.take(spans.codes))
    return from_utf8_buffers(data, offsets[spans.offsets])


def _split_spans(texts: pa.Array) -> DictEncodedTexts:
    """Split into words with trailing whitespace. Runs of isolated characters may spell a word, so they stay whole."""
    is_whitespace = _WHITESPACE_MASK[to_utf8_buffers(texts)[0]]
    is_span_start = np.roll(is_whitespace, 1) & ~is_whitespace
    words = cut(texts, is_span_start)
    is_isolated = pc.match_substring_regex(
        words.distinct, _ISOLATED_CHARS_PATTERN
    ).to_numpy(False)[words.codes]
    word_offsets = lengths_to_offsets(
        pc.binary_length(words.distinct).to_numpy()[words.codes]
    )
    is_span_start[word_offsets[1:-1][is_isolated[:-1] & is_isolated[1:]]] = False
    return cut(texts, is_span_start)


def _collapse_separator_runs(
    code_points: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each character's row, the span offsets in rows, and each row's first code point and separator hash."""
    is_separator = np.isin(code_points, list(map(ord, SEPARATORS)))
    is_row_start = ~(is_separator & np.roll(is_separator, 1))
    is_row_start[offsets[:-1]] = True
    rows_before = lengths_to_offsets(is_row_start)
    rows = rows_before[1:] - 1
    separator_hashes = np.bincount(
        rows[is_separator],
        1 + (mix64(code_points[is_separator]) >> np.uint64(44)),
        rows_before[-1],
    )
    return rows, rows_before[offsets], code_points[is_row_start], separator_hashes


def _quantize_costs(costs: np.ndarray) -> np.ndarray:
    return np.rint(costs / _COST_STEP) * _COST_STEP


def _to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    code_points = np.frombuffer(
        str(to_utf8_buffers(texts)[0], "utf-8").encode("utf-32-le"), "<u4"
    )
    return code_points, lengths_to_offsets(pc.utf8_length(texts).to_numpy())


def _symbols(code_points: np.ndarray) -> np.ndarray:
    lookup = np.bincount(code_points, minlength=1)
    for code_point in np.flatnonzero(lookup):
        lower = chr(code_point).lower()[0]
        lookup[code_point] = lower.isalpha() * (
            ord(lower) - 96 if lower.isascii() else 27 + ord(lower) % 5
        )
    return lookup.astype(np.int8)[code_points]


def _count_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Count character n-grams per word (a run of letters). The context starts empty, and the word end is a symbol."""
    words = split_words(texts)
    code_points, offsets = _to_code_points(words.distinct)
    symbols = np.insert(_symbols(code_points), offsets[1:], 0).astype(np.int32)
    ngrams, in_word = symbols.copy(), True
    for lag in range(1, _ORDER):
        prev_symbols = np.roll(symbols, lag) * in_word
        ngrams = ngrams | prev_symbols << _BITS * lag
        in_word = prev_symbols > 0
    counts = np.bincount(
        ngrams, np.repeat(np.bincount(words.codes), np.diff(offsets) + 1)
    )
    observed = 1 + np.flatnonzero(counts[1:])
    return observed, counts[observed].astype(np.int64)
