"""Executor-side tasks for the language model's Gibbs sampler. Each maps the records of one node to new records.

A node, identified by the ``station`` column, is a chunk of texts, a shard of bigrams, an aggregator of per-word totals
(``ledger`` in method and field names), or a relay that forwards messages between them. Customers, tables and
restaurants have their usual meaning in the Chinese restaurant process.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping
from enum import IntEnum
from itertools import count
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext

from vouchmark.llm.arrays import iter_chunk_slices, mix64
from vouchmark.llm.bigram_shards import (
    BIGRAM_CHUNK_BYTES,
    BigramPostings,
    bigram_keys,
    sum_by_index,
)
from vouchmark.llm.packed_columns import pack, unpack
from vouchmark.llm.routing import Message, Router
from vouchmark.llm.seating import PitmanYorConfig

RECORD_SCHEMA = pa.schema(
    {
        "kind": pa.int32(),
        "station": pa.int64(),
        "sweep": pa.int32(),
        "body": pa.binary(),
        "sums": pa.list_(pa.int64()),
    }
)

_SHARDS_PER_LEDGER = 4
# A prime larger than the number of chunks per partition, so that chunk ids are spread evenly across the relays.
_ADDRESS_STEP = 1_000_003
# Token log10 probabilities are quantised to multiples of this step before being sent.
_SCORE_STEP = -(2.0**-24)


class RecordKind(IntEnum):
    """The type of payload in a record."""

    MAIL = 0
    # A chunk's row metadata and bigram postings.
    ROSTER = 1
    # A shard's bigram counts, by source chunk.
    COUNTS = 2
    # A shard's bigrams with multiple customers, and the per-word table counts of its singleton bigrams.
    DISHES = 3
    # The table counts of the multi-customer bigrams after a sweep.
    SEATING = 4
    # An aggregator's word counts, and the word index of each entry in the shards' reports.
    WORDS = 5
    # An aggregator's partial sums for ``CorpusStats``.
    SUMS = 6


class CorpusStats(NamedTuple):
    tokens: int
    vocabulary: int
    root_customers: int
    root_tables: int


class GibbsTasks:
    def __init__(self, config: PitmanYorConfig, layout: Broadcast) -> None:
        self._model = config
        self._layout = layout
        self.router = Router(layout.value.shards)
        self.shards = layout.value.shards
        self.ledgers = math.ceil(layout.value.shards / _SHARDS_PER_LEDGER)

    def deal(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Route each chunk's bigrams to their shards, and store its row metadata and postings."""
        chunks = (
            batch[rows]
            for batch in batches
            for rows in iter_chunk_slices(
                pc.binary_length(batch[2]), BIGRAM_CHUNK_BYTES
            )
        )
        for chunk, chunk_id in zip(
            chunks, count(TaskContext.get().partitionId() * _ADDRESS_STEP)
        ):
            doc_ids = chunk["doc_id"].fill_null(0).to_numpy()
            held_out = chunk["held_out"].to_numpy(False)
            bigrams, postings = self._layout.value.deal(chunk["text"], trains=~held_out)
            state = {
                RecordKind.ROSTER: [
                    doc_ids.view(np.uint32),
                    chunk["doc_id"].is_null().to_numpy(False),
                    held_out,
                    *postings,
                ]
            }
            yield from _build_records(
                chunk_id, 0, self.router.send(chunk_id, *bigrams), state
            ).to_batches()

    def relay(self, records: pa.Table, hop: int) -> pa.Table:
        return _build_records(
            0, records["sweep"][0].as_py(), self.router.relay(records["body"], hop), {}
        )

    def open_shard(self, records: pa.Table) -> pa.Table:
        """Initialise a shard with ``customers ** discount`` tables. Only this first report has word ids and counts."""
        senders, word, context, train_counts = self.router.receive(records["body"])
        word_indices, word_ids = pd.factorize(np.append(word, context), sort=True)
        entries = [*np.split(word_indices, 2), train_counts]
        word, context, customers, _ = _merged(*entries)
        hashes = self._layout.value.hashes_of(word_ids)
        is_repeated = customers > 1
        aggregator_ids = (mix64(hashes) % self.ledgers).astype(np.int64)
        singleton_tables = [
            sum_by_index(indices, customers == 1, len(word_ids))
            for indices in (context, word)
        ]
        rng_keys = bigram_keys(
            hashes[context[is_repeated]], hashes[word[is_repeated]]
        ) >> np.uint64(32)
        shard = _ShardState(
            aggregator_ids,
            *singleton_tables,
            context[is_repeated],
            word[is_repeated],
            customers[is_repeated],
            rng_keys,
        )
        table_counts = np.ceil(shard.customers**self._model.contexts.discount).astype(
            np.int64
        )
        report = (
            *shard.tables_per_word(table_counts),
            word_ids,
            sum_by_index(word, customers, len(word_ids)),
        )
        state = {
            RecordKind.COUNTS: [aggregator_ids, senders, *entries],
            RecordKind.DISHES: shard,
            RecordKind.SEATING: [table_counts],
        }
        return self._sending(records, 0, aggregator_ids, report, state)

    def open_ledger(self, records: pa.Table) -> pa.Table:
        """Initialise an aggregator, with one root table for each word seen in training."""
        shard_ids, *reported_tables, word_ids, counts = self.router.receive(
            records["body"]
        )
        word_indices, word_ids = pd.factorize(word_ids)
        word_counts = _WordCounts(
            word_indices,
            sum_by_index(word_indices, counts, len(word_ids)),
            self._layout.value.hashes_of(word_ids) % 2**32,
        )
        tables, root_customers = map(word_counts.totals, reported_tables)
        return self._replying(
            records,
            0,
            shard_ids,
            word_counts,
            (tables, root_customers, np.minimum(root_customers, 1)),
        )

    def reseat_shard(
        self, records: pa.Table, sweep: int, stats: CorpusStats
    ) -> pa.Table:
        shard, [table_counts] = _ShardState(
            *_unpack_state(records, RecordKind.DISHES, 0)
        ), _unpack_state(records, RecordKind.SEATING, sweep - 1)
        totals = self._totals(records, sweep - 1, shard.ledgers)
        root = self._model.root
        word = shard.word
        prob_per_table = 1 / (root.strength + stats.root_customers)
        # Removing a bigram's tables from the root can also empty root tables, but one is kept for it to rejoin.
        discounted_counts = (
            totals.root_customers[word] - root.discount * totals.root_tables[word]
        )
        parent_probs = self._root_chances(totals, stats)[
            word
        ] - prob_per_table * np.minimum(table_counts, discounted_counts + root.discount)
        other_tables = totals.tables[shard.context] - table_counts
        seeds = self._lots(shard.lots, sweep)
        table_counts = self._model.contexts.reseat(
            shard.customers, other_tables, parent_probs, prob_per_table, seeds
        )
        return self._sending(
            records,
            sweep,
            shard.ledgers,
            shard.tables_per_word(table_counts),
            {RecordKind.SEATING: [table_counts]},
        )

    def reseat_ledger(
        self, records: pa.Table, sweep: int, stats: CorpusStats
    ) -> pa.Table:
        shard_ids, *reported_tables = self.router.receive(
            _filter_payloads(records, RecordKind.MAIL, sweep)
        )
        word_counts = _WordCounts(*_unpack_state(records, RecordKind.WORDS, 0))
        base_prob = 1 / (stats.vocabulary + 1)
        (tables, customers), seeds = map(
            word_counts.totals, reported_tables
        ), self._lots(word_counts.lots, sweep)
        root_tables = self._model.root.reseat(
            customers, stats.root_tables - 1, base_prob, 0.0, seeds
        )
        return self._replying(
            records, sweep, shard_ids, word_counts, (tables, customers, root_tables)
        )

    def answer(self, records: pa.Table, samples: Mapping[int, CorpusStats]) -> pa.Table:
        """Send each chunk its word counts and its bigram log probabilities under the average of the Gibbs samples."""
        aggregator_ids, senders, *entries = _unpack_state(records, RecordKind.COUNTS, 0)
        (word, context, customers, bigram_indices), prob_sums = _merged(*entries), 0
        for sweep, stats in samples.items():
            totals = self._totals(records, sweep, aggregator_ids)
            tables = np.minimum(customers, 1)
            [tables[customers > 1]] = _unpack_state(records, RecordKind.SEATING, sweep)
            # Every word is followed by a token, so its count equals the number of customers in its restaurant.
            context_totals = (totals.counts[context], totals.tables[context])
            parent_probs = self._root_chances(totals, stats)
            prob_sums += self._model.contexts.predict(
                (customers, tables), context_totals, parent_probs[word]
            )
        scores = np.rint(np.log10(prob_sums / len(samples)) / _SCORE_STEP)
        return self._sending(
            records, 0, senders, (scores[bigram_indices], totals.counts[entries[0]]), {}
        )

    def score_chunk(self, records: pa.Table, stats: CorpusStats) -> pa.Table:
        id_halves, id_is_null, held_out, *posting_arrays = _unpack_state(
            records, RecordKind.ROSTER, 0
        )
        (_, scores, counts), postings = self.router.receive(
            _filter_payloads(records, RecordKind.MAIL, 0)
        ), BigramPostings(*posting_arrays)
        columns = {
            "doc_id": pa.array(
                id_halves.astype(np.uint32).view(np.int64), mask=id_is_null > 0
            ),
            "held_out": held_out > 0,
            "n_tokens": np.bincount(postings.texts),
            "n_known": postings.per_text(counts > 0).astype(np.int64),
            "train_tokens": np.full(len(held_out), stats.tokens),
            "base_score": postings.per_text(
                np.log10((counts + 1) / (stats.tokens + stats.vocabulary + 1))
            ),
            "score": postings.per_text(scores) * _SCORE_STEP,
        }
        return pa.table(columns)

    def _sending(
        self,
        records: pa.Table,
        sweep: int,
        recipients: np.ndarray,
        columns: tuple,
        state: Mapping,
    ) -> pa.Table:
        node_id = records["station"][0].as_py()
        return _build_records(
            node_id, sweep, self.router.send(node_id, recipients, *columns), state
        )

    def _replying(
        self,
        records: pa.Table,
        sweep: int,
        shard_ids: np.ndarray,
        word_counts: _WordCounts,
        seating_counts: tuple,
    ) -> pa.Table:
        totals = _WordTotals(word_counts.counts, *seating_counts)
        reply = tuple(column[word_counts.places] for column in totals)
        stats_columns = (
            totals.counts,
            totals.counts > 0,
            totals.root_customers,
            totals.root_tables,
        )
        stats_record = pa.Table.from_pylist(
            [
                {
                    "kind": RecordKind.SUMS,
                    "sums": [int(column.sum()) for column in stats_columns],
                }
            ],
            RECORD_SCHEMA,
        )
        state = {} if sweep else {RecordKind.WORDS: word_counts}
        return pa.concat_tables(
            [self._sending(records, sweep, shard_ids, reply, state), stats_record]
        )

    def _totals(
        self, records: pa.Table, sweep: int, aggregator_ids: np.ndarray
    ) -> _WordTotals:
        _, *replies = self.router.receive(
            _filter_payloads(records, RecordKind.MAIL, sweep)
        )
        totals_by_word = np.empty((len(replies), len(aggregator_ids)), np.int64)
        totals_by_word[:, np.argsort(aggregator_ids, kind="stable")] = replies
        return _WordTotals(*totals_by_word)

    def _root_chances(self, totals: _WordTotals, stats: CorpusStats) -> np.ndarray:
        per_word = (totals.root_customers, totals.root_tables)
        overall = (stats.root_customers, stats.root_tables)
        return self._model.root.predict(per_word, overall, 1 / (stats.vocabulary + 1))

    def _lots(self, keys: np.ndarray, sweep: int) -> np.ndarray:
        return mix64(keys) ^ mix64(np.array([self._model.seed << 20 | sweep]))


class _WordTotals(NamedTuple):
    """Per-word totals: training count, tables in the word's restaurant, and its customers and tables in the root."""

    counts: np.ndarray
    tables: np.ndarray
    root_customers: np.ndarray
    root_tables: np.ndarray


class _ShardState(NamedTuple):
    """A shard's fixed state. The first three fields have one entry per word, the rest one per multi-customer bigram."""

    ledgers: np.ndarray
    lone_as_context: np.ndarray
    lone_as_word: np.ndarray
    context: np.ndarray
    word: np.ndarray
    customers: np.ndarray
    lots: np.ndarray

    def tables_per_word(
        self, table_counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the shard's table counts summed by context word and by predicted word."""
        groupings = (self.lone_as_context, self.context), (self.lone_as_word, self.word)
        return tuple(
            singletons + sum_by_index(indices, table_counts, len(singletons))
            for singletons, indices in groupings
        )


class _WordCounts(NamedTuple):
    places: np.ndarray
    counts: np.ndarray
    lots: np.ndarray

    def totals(self, values: np.ndarray) -> np.ndarray:
        return sum_by_index(self.places, values, len(self.counts))


def _merged(
    word: np.ndarray, context: np.ndarray, train_counts: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the word, context and customer count of each distinct bigram, and the bigram index of each entry."""
    pairs, bigram_indices = np.unique(word << 32 | context, return_inverse=True)
    return (
        (pairs >> 32).astype(np.int32),
        pairs.astype(np.int32),
        sum_by_index(bigram_indices, train_counts, len(pairs)),
        bigram_indices,
    )


def _build_records(
    node_id: int,
    sweep: int,
    messages: Iterable[Message],
    state: Mapping[RecordKind, Iterable[np.ndarray]],
) -> pa.Table:
    rows = [(RecordKind.MAIL, *message) for message in messages] + [
        (kind, node_id, pack(arrays)) for kind, arrays in state.items()
    ]
    return pa.Table.from_pylist(
        [dict(zip(("kind", "station", "body"), row), sweep=sweep) for row in rows],
        RECORD_SCHEMA,
    )


def _filter_payloads(
    records: pa.Table, kind: RecordKind, sweep: int
) -> list[pa.Scalar]:
    mask = (records["kind"].to_numpy() == kind) & (records["sweep"].to_numpy() == sweep)
    return [records["body"][row] for row in np.flatnonzero(mask).tolist()]


def _unpack_state(records: pa.Table, kind: RecordKind, sweep: int) -> list[np.ndarray]:
    [payload] = _filter_payloads(records, kind, sweep)
    return unpack(payload)
