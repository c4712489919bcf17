import math
import random
import zlib
from collections import defaultdict
from itertools import accumulate, chain

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.compare import assert_same_rows
from tests.llm.texts import documents, make_edge_case_rows, generate_text
from tests.rows import create_df
from vouchmark.llm import bin_completion
from vouchmark.llm.bin_completion import best_fit_decreasing, pack_sizes
from vouchmark.llm.jobs import packed_documents
from vouchmark.llm.packing import pack_sequences, assign_to_sequences
from vouchmark.llm.tokenizing import WORD_TOKENIZER_FILE, read_tokenizer


def brute_force_min_bins(sizes, capacity):
    """Return the minimum bin count, using a bitmask DP that stores the best (bin count, last bin load) per subset."""
    best = {0: (0, capacity)}
    for subset in range(1, 2 ** len(sizes)):
        prev_states = (
            (*best[subset ^ 1 << i], size)
            for i, size in enumerate(sizes)
            if subset >> i & 1
        )
        best[subset] = min(
            (n, load + size) if load + size <= capacity else (n + 1, size)
            for n, load, size in prev_states
        )
    return best[2 ** len(sizes) - 1][0]


def reference_pieces(rows, capacity):
    reference_tokenizer = Tokenizer.from_str(read_tokenizer(WORD_TOKENIZER_FILE))
    for doc_id, text, *_ in rows:
        ids = reference_tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        yield from (
            (doc_id, start // capacity, ids[start : start + capacity])
            for start in range(0, len(ids), capacity)
        )


def count_contiguous_sequences(assignments, capacity):
    sequences = defaultdict(list)
    for row in assignments:
        sequences[row.sequence_id].append((row.offset, row.length))
    for pieces in sequences.values():
        offsets, lengths = zip(*sorted(pieces))
        assert (
            list(offsets) == [0, *accumulate(lengths)][:-1] and sum(lengths) <= capacity
        )
    return len(sequences)


@pytest.mark.parametrize("suspended_levels", [1, 64])
def test_unbounded_search_is_optimal_and_often_beats_best_fit(
    monkeypatch, suspended_levels
):
    monkeypatch.setattr(bin_completion, "_SUSPENDED_LEVELS", suspended_levels)
    rng, num_improved = random.Random(0), 0
    for _ in range(400):
        capacity = rng.choice([10, 31, 100])
        low, high = rng.choice(
            [
                (1, capacity),
                (capacity // 5, capacity // 2),
                (capacity // 8 + 1, 2 * capacity // 3),
            ]
        )
        sizes = [
            rng.randint(low, high) for _ in range(rng.choice([0, 1, 8, 9, 10, 10]))
        ]
        bins = pack_sizes(sizes, capacity)
        assert sorted(chain(*bins)) == sorted(sizes) and all(
            sum(bin_items) <= capacity for bin_items in bins
        )
        assert len(bins) == brute_force_min_bins(sizes, capacity)
        num_improved += len(bins) < len(best_fit_decreasing(sizes, capacity))
    assert num_improved >= 10


def test_step_limited_search_packs_all_items_no_worse_than_best_fit():
    rng = random.Random(1)
    sizes = [rng.randint(180, 520) for _ in range(300)]
    for max_steps in [*range(40), 1_000, 100_000]:
        bins = pack_sizes(sizes, 1_000, max_steps)
        assert sorted(chain(*bins)) == sorted(sizes) and max(map(sum, bins)) <= 1_000
        assert len(bins) <= len(best_fit_decreasing(sizes, 1_000)) - (max_steps > 1_000)


def test_skewed_lengths_pack_tightly_across_pools_in_any_row_order(spark):
    rng = random.Random(2)
    rows = [
        (n, 17 if n % 3 == 0 else rng.randint(1, 64), "junk", "junk")
        for n in range(3_000)
    ]
    pieces_df = create_df(
        spark, rows, "doc_id long, length long, offset string, rank string"
    )
    assignments = assign_to_sequences(pieces_df, 64, pool_pieces=500).collect()
    assert sorted((row.doc_id, row.length, row.rank) for row in assignments) == [
        row[:3] for row in rows
    ]
    assert (
        count_contiguous_sequences(assignments, 64)
        <= len(best_fit_decreasing([row[1] for row in rows], 64)) + 6
    )
    assert_same_rows(
        assign_to_sequences(pieces_df.repartition(5), 64, pool_pieces=500).collect(),
        assignments,
    )


def test_sequences_preserve_token_ids_of_edge_case_rows(spark):
    rows = [(n, generate_text(n, n)) for n in range(60)] + make_edge_case_rows()
    tokenizer = read_tokenizer(WORD_TOKENIZER_FILE)
    actual = []
    for sequence in pack_sequences(
        documents(spark, rows, ["piece", "ids", "key"]), tokenizer, 0, 50
    ).collect():
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        assert len(ids) == sum(part.length for part in sequence.pieces) <= 50
        actual += [
            (part.doc_id, part.piece, ids[part.offset :][: part.length])
            for part in sequence.pieces
        ]
    assert_same_rows(actual, list(reference_pieces(rows, 50)))
    assert pack_sequences(documents(spark, []), tokenizer, 0, 50).collect() == []


def test_sample_documents_pack_into_minimum_number_of_sequences(spark, medium_dir):
    rows = [
        (row["doc_id"], row["text"])
        for row in pq.read_table(f"{medium_dir}/documents.parquet").to_pylist()
    ]
    pieces = reference_pieces(rows, 2_048)
    assignments = packed_documents(spark, medium_dir).collect()
    expected = [
        (doc_id, n, 2_048 * n, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for doc_id, n, ids in pieces
    ]
    assert_same_rows([row[:5] for row in assignments], expected)
    assert count_contiguous_sequences(assignments, 2_048) == math.ceil(
        sum(row.length for row in assignments) / 2_048
    )
