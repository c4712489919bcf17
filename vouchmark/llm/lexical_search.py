"""BM25 ranking of all documents against a set of query items, without building a document index.

The query terms are compiled into an Aho-Corasick automaton, which is broadcast. Each term is wrapped in delimiters, so
only whole terms match. The texts are scanned twice: first for corpus statistics, then for term frequencies, whose
scores are added to the items containing each term. Each task keeps only its top-k documents per item. Document text is
therefore never shuffled or stored, and shuffle size scales with the number of items, not with the documents' terms.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc, floor, octet_length

from vouchmark.llm.arrays import (
    iter_chunk_slices,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_start_mask,
    sums,
    to_utf8_buffers,
)
from vouchmark.llm.corpus import CHUNK_BYTES, clean_text
from vouchmark.operators.ordered import (
    count_before,
    add_running_measures,
    sum_before,
    top_n_per_group,
)
from vouchmark.operators.reshape import create_literal_df, union_all
from vouchmark.workspace import materialize

_TERM_DELIMITER = ord(" ")
# Lowercases ASCII letters and maps non-alphanumeric ASCII characters to the delimiter.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else _TERM_DELIMITER
    for byte in range(256)
).lower()
# Limits how many score matrix cells and per-item term scores a task holds in memory at once.
_MAX_SCORE_CELLS = 2**20
_HITS_SCHEMA = "item long, doc_id long, score long"


@dataclass(frozen=True)
class Bm25:
    """BM25 parameters, with ``k1`` in tenths and ``b`` in percent. Integer arithmetic keeps ties exact."""

    k1_tenths: int = 8
    b_percent: int = 90


class _CorpusStats(NamedTuple):
    """The number of documents with at least one term, their total term count, and each query term's IDF weight."""

    documents: int
    terms: int
    weights: np.ndarray


class _TermCounts(NamedTuple):
    """Each text's length in terms, and its matched query ``terms`` and their ``frequencies`` in CSR layout."""

    lengths: np.ndarray
    terms: np.ndarray
    frequencies: np.ndarray
    offsets: np.ndarray


class _ItemMatcher:
    """An Aho-Corasick automaton over the query terms' UTF-8 bytes, with an inverted index from terms to items."""

    def __init__(self, texts: list[str]) -> None:
        postings: dict[bytes, list[int]] = {}
        for item, text in enumerate(texts):
            for term in dict.fromkeys(_tokenize(text)):
                postings.setdefault(term, []).append(item)
        self.n_items = len(texts)
        self.n_terms = len(postings)
        self.terms = list(postings)
        self.holders = np.fromiter(chain.from_iterable(postings.values()), np.int32)
        self.n_holders = np.fromiter(map(len, postings.values()), np.int64)
        self.first_holder = lengths_to_offsets(self.n_holders)
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for term_id, term in enumerate(postings):
            self._automaton.add_word(f" {term.decode('latin-1')} ", term_id)
        self._automaton.make_automaton()

    def count(self, texts: pa.Array) -> _TermCounts:
        data, offsets = to_utf8_buffers(texts)
        # Insert a delimiter before each text and after the last one.
        normalized = (
            np.insert(data, offsets, _TERM_DELIMITER)
            .tobytes()
            .translate(_NORMALIZATION_TABLE)
        )
        starts = offsets + range(len(offsets))
        in_term = np.frombuffer(normalized, np.uint8) != _TERM_DELIMITER
        matches = (
            self._automaton.iter(normalized.decode("latin-1")) if self.n_terms else ()
        )
        ends, term_ids = (
            np.fromiter(chain.from_iterable(matches), np.int64).reshape(-1, 2).T
        )
        keys, frequencies = np.unique(
            parent_indices(np.searchsorted(ends, starts, "right")) << 32 | term_ids,
            return_counts=True,
        )
        match_offsets = np.searchsorted(keys, np.arange(len(offsets)) << 32)
        return _TermCounts(
            sums(in_term[1:] > in_term[:-1], starts),
            keys % 2**32,
            frequencies,
            match_offsets,
        )


class _TopKAccumulator:
    """Tracks each item's top-k documents so far and the minimum score needed to enter the top k."""

    def __init__(self, n_items: int, top: int) -> None:
        self._top = top
        self._to_beat = np.ones(n_items, np.int64)
        self.hits = pa.table(
            {name: pa.array([], pa.int64()) for name in ("item", "doc_id", "score")}
        )

    def add(self, doc_ids: pa.Array, scores: np.ndarray) -> None:
        """Update the top-k hits from ``scores``, a matrix of shape (documents, items)."""
        doc_indices, items = np.nonzero(scores >= self._to_beat)
        if not len(items):
            return
        candidates = pa.table(
            {
                "item": items,
                "doc_id": doc_ids.take(doc_indices),
                "score": scores[doc_indices, items],
            }
        )
        needs_rerank = np.isin(self.hits["item"].to_numpy(), items)
        sort_keys = [
            ("item", "ascending"),
            ("score", "descending"),
            ("doc_id", "ascending"),
        ]
        ranked = pa.concat_tables([self.hits.filter(needs_rerank), candidates]).sort_by(
            sort_keys
        )
        items = ranked["item"].to_numpy()
        ranks = concat_ranges(
            1, np.diff(np.flatnonzero(np.append(run_start_mask(items), True)))
        )
        self._to_beat[items[ranks == self._top]] = ranked["score"].to_numpy()[
            ranks == self._top
        ]
        top_hits = ranked.filter(ranks <= self._top)
        self.hits = pa.concat_tables(
            [self.hits.filter(~needs_rerank), top_hits]
        ).combine_chunks()


def search_documents(
    docs: DataFrame,
    items: DataFrame,
    top: int = 10,
    bm25: Bm25 = Bm25(),
    block_bytes: int = 2**21,
) -> DataFrame:
    """Return ``item_id, rank, doc_id, score`` for the ``top`` documents matching each ``item_id, text`` row.

    Terms are runs of letters, digits and non-ASCII characters, with A-Z lowercased. Only positive scores are returned,
    so null or empty items and documents never match. Ties are broken by ascending ``doc_id``, nulls last. Duplicate
    documents are counted and ranked separately. Duplicate items are deduplicated, and different texts with the same
    ``item_id`` are ranked independently. Other columns are ignored. If either input is empty, so is the result.

    Items are processed in blocks of about ``block_bytes`` of text to bound the broadcast size. Each block scans all
    texts without truncation. Blocks share one statistics scan as long as their distinct terms fit in ``block_bytes``.
    """
    texts = docs.select(col("doc_id").cast("long"), clean_text().alias("text"))
    distinct_items = items.select("item_id", clean_text().alias("text")).distinct()
    items_with_offsets = add_running_measures(
        distinct_items,
        [],
        ["item_id", "text"],
        item=count_before(),
        at=sum_before(octet_length("text") + 1),
    )
    indexed_items = materialize(
        items_with_offsets.withColumn("block", floor(col("at") / block_bytes))
    )
    hits = [create_literal_df(docs.sparkSession, [], f"{_HITS_SCHEMA}, rank int")]
    sc = docs.sparkSession.sparkContext
    for blocks, vocabulary in _iter_vocabularies(indexed_items, block_bytes):
        vocab_matcher = sc.broadcast(_ItemMatcher([b" ".join(vocabulary).decode()]))
        corpus_stats, term_to_id = _statistics(texts, vocab_matcher), {
            term: i for i, term in enumerate(vocab_matcher.value.terms)
        }
        vocab_matcher.destroy()
        for block in blocks:
            first_item, item_texts = _get_block_items(indexed_items, block)
            matcher = sc.broadcast(_ItemMatcher(item_texts))
            idf_weights = corpus_stats.weights[
                [term_to_id[term] for term in matcher.value.terms]
            ]
            candidates = _top_k_per_partition(
                texts, matcher, corpus_stats._replace(weights=idf_weights), bm25, top
            )
            ranked = top_n_per_group(
                candidates,
                ["item"],
                [desc("score"), asc_nulls_last("doc_id")],
                top,
                "rank",
            )
            hits.append(
                materialize(ranked.withColumn("item", col("item") + first_item))
            )
            matcher.destroy()
    return (
        union_all(hits)
        .join(indexed_items.select("item", "item_id"), "item")
        .select("item_id", "rank", "doc_id", "score")
    )


def _tokenize(text: str) -> list[bytes]:
    return text.encode().translate(_NORMALIZATION_TABLE).split()


def _get_block_items(indexed_items: DataFrame, block: int) -> tuple[int, list[str]]:
    """Return the index of the block's first item and the texts of all its items, in order."""
    block_items = (
        indexed_items.where(col("block") == block)
        .select("item", "text")
        .toArrow()
        .sort_by("item")
    )
    return block_items["item"][0].as_py(), block_items["text"].to_pylist()


def _iter_vocabularies(
    indexed_items: DataFrame, max_bytes: int
) -> Iterator[tuple[list[int], set[bytes]]]:
    """Yield groups of consecutive blocks with their vocabulary, which exceeds ``max_bytes`` only for a single block."""
    blocks, vocabulary = [], set()
    for (block,) in sorted(indexed_items.select("block").distinct().collect()):
        terms = set(_tokenize(" ".join(_get_block_items(indexed_items, block)[1])))
        if blocks and sum(len(term) + 1 for term in vocabulary | terms) > max_bytes:
            yield blocks, vocabulary
            blocks, vocabulary = [], set()
        blocks.append(block)
        vocabulary |= terms
    if blocks:
        yield blocks, vocabulary


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch[rows]
        for batch in batches
        for rows in iter_chunk_slices(pc.binary_length(batch["text"]), CHUNK_BYTES)
    )


def _statistics(texts: DataFrame, matcher: Broadcast) -> _CorpusStats:
    """Compute corpus statistics from one vector per task: document frequencies, then the document and term totals."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(matcher.value.n_terms + 2, np.int64)
        for chunk in _split_batches(batches):
            counts = matcher.value.count(chunk["text"])
            totals += np.bincount(counts.terms, minlength=len(totals))
            totals[-2:] += np.count_nonzero(counts.lengths), counts.lengths.sum()
        yield pa.record_batch(
            {"place": np.flatnonzero(totals), "total": totals[totals > 0]}
        )

    partial_counts = texts.select("text").mapInArrow(
        count_partition, "place long, total long"
    )
    aggregated = (
        partial_counts.groupBy("place").agg(F.sum("total").alias("total")).toArrow()
    )
    totals = np.zeros(matcher.value.n_terms + 2, np.int64)
    totals[aggregated["place"].to_numpy()] = aggregated["total"].to_numpy()
    *doc_freqs, n_docs, total_terms = totals.tolist()
    idf_weights = [
        math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freq + 1)))
        for doc_freq in doc_freqs
    ]
    return _CorpusStats(n_docs, total_terms, np.array(idf_weights, np.int32))


def _top_k_per_partition(
    texts: DataFrame,
    matcher: Broadcast,
    corpus_stats: _CorpusStats,
    bm25: Bm25,
    top: int,
) -> DataFrame:
    """Return ``item, doc_id, score`` for each item's ``top`` documents within each partition."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_k = _TopKAccumulator(matcher.value.n_items, top)
        for chunk in _split_batches(batches):
            counts = matcher.value.count(chunk["text"])
            for rows, scores in _item_scores(
                matcher.value, counts, _term_scores(counts, corpus_stats, bm25)
            ):
                top_k.add(chunk["doc_id"][rows], scores)
        yield from top_k.hits.to_batches()

    return texts.mapInArrow(search_partition, _HITS_SCHEMA)


def _term_scores(
    counts: _TermCounts, corpus_stats: _CorpusStats, bm25: Bm25
) -> np.ndarray:
    # Use Python integers because this product overflows int64 on a large corpus.
    relative_lengths = (
        counts.lengths.astype(object)
        * (bm25.b_percent * corpus_stats.documents)
        // max(corpus_stats.terms, 1)
    )
    length_norm = bm25.k1_tenths * (
        100 - bm25.b_percent + relative_lengths.astype(np.int64)
    )
    saturated_tf = (
        10**9
        * counts.frequencies
        // (1000 * counts.frequencies + length_norm[parent_indices(counts.offsets)])
    )
    return corpus_stats.weights[counts.terms] * saturated_tf


def _item_scores(
    matcher: _ItemMatcher, counts: _TermCounts, term_scores: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield the row slice and the (texts, items) score matrix for each chunk of texts."""
    fan_out = matcher.n_holders[counts.terms]
    text_indices = parent_indices(counts.offsets)
    for rows in iter_chunk_slices(
        pa.array(sums(fan_out, counts.offsets) + matcher.n_items), _MAX_SCORE_CELLS
    ):
        matches = slice(counts.offsets[rows.start], counts.offsets[rows.stop])
        flat_indices = np.repeat(
            (text_indices[matches] - rows.start) * matcher.n_items, fan_out[matches]
        )
        flat_indices += matcher.holders[
            concat_ranges(matcher.first_holder[counts.terms[matches]], fan_out[matches])
        ]
        scores = np.zeros((rows.stop - rows.start) * matcher.n_items, np.int64)
        np.add.at(
            scores, flat_indices, np.repeat(term_scores[matches], fan_out[matches])
        )
        yield rows, scores.reshape(-1, matcher.n_items)
