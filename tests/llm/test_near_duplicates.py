import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, expr, lit, size, zeroifnull

from tests.brute_force import transitive_closure
from tests.compare import assert_same_rows
from tests.llm.texts import documents, make_edge_case_rows, generate_text
from tests.rows import create_df
from vouchmark.llm import corpus, linked_groups, near_duplicates, tiles
from vouchmark.llm.arrays import flatten_list_array
from vouchmark.llm.minhash import MinHash, compute_shingle_sets
from vouchmark.llm.near_duplicates import find_near_duplicate_groups


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def brute_force_duplicate_groups(rows):
    shingle_sets = [shingles(row[1]) for row in rows]
    pairs = combinations(enumerate(shingle_sets), 2)
    edges = [
        (i, j)
        for (i, a), (j, b) in pairs
        if a and 175 * len(a & b) >= 75 * (len(a) + len(b))
    ]
    components = transitive_closure(edges + [edge[::-1] for edge in edges])
    min_ids = [
        min({rows[i][0] for i in components.get(node, [node])} - {None}, default=None)
        for node in range(len(rows))
    ]
    return [
        (row[0], len(shingle_set), min_id, row[0] == min_id)
        for row, shingle_set, min_id in zip(rows, shingle_sets, min_ids)
    ]


def make_edge_case_texts():
    """Return chained near-duplicates, variants near the threshold, texts sharing a passage, and texts under five words."""
    rng = random.Random(1)
    words = [f"w{i}" for i in range(400)]
    chain = [" ".join(words[start : start + 74]) for start in range(0, 200, 10)]
    base_words = generate_text("family", 130).split()
    variants = [
        " ".join(f"x{n}" if rng.random() < 0.035 else word for word in base_words)
        for n in range(70)
    ]
    with_passage = [
        f"{generate_text('passage', 64)} {generate_text(n, 3 + n // 2)}"
        for n in range(60)
    ]
    return [
        *chain,
        *variants,
        *with_passage,
        "Two words",
        "two\tWORDS ",
        "two words more",
        "É",
        "é",
    ]


def test_groups_match_brute_force(spark):
    rows = (
        list(enumerate(make_edge_case_texts()))
        + make_edge_case_rows()
        + [(None, generate_text("twice")), (1000, generate_text("long", 59_000))]
    )
    result_df = find_near_duplicate_groups(
        documents(spark, rows, ["row", "node", "kept"])
    )
    assert_same_rows(result_df.collect(), brute_force_duplicate_groups(rows))


@pytest.mark.parametrize("block_shingles, max_broadcast", [(4_000, 10**6), (15_000, 0)])
def test_filters_and_small_tiles_alone_find_all_edges(
    spark, monkeypatch, block_shingles, max_broadcast
):
    monkeypatch.setattr(tiles, "BLOCK_SHINGLES", block_shingles)
    monkeypatch.setattr(corpus, "MAX_BROADCAST_ROWS", max_broadcast)
    monkeypatch.setattr(
        near_duplicates,
        "_links_to_smallest",
        lambda *_: spark.sql("SELECT 0L src, 0L dst"),
    )
    rows = list(enumerate(make_edge_case_texts()))
    assert_same_rows(
        find_near_duplicate_groups(documents(spark, rows)).collect(),
        brute_force_duplicate_groups(rows),
    )


def test_shuffle_volume_scales_linearly_with_templated_pages(spark, monkeypatch):
    """Pages share 164 of 204 words, which is below the threshold. Only the 1% with fewer unique words are near-duplicates."""
    shuffled_set_counts = []

    def track_shuffled_sets(func_name, sets_per_row):
        original_func = getattr(near_duplicates, func_name)

        def wrapper(*args):
            df = original_func(*args)
            shuffled_set_counts[-1] += df.agg(zeroifnull(F.sum(sets_per_row))).first()[
                0
            ]
            return df

        monkeypatch.setattr(near_duplicates, func_name, wrapper)

    track_shuffled_sets("_likeliest_pairs", lit(2))
    track_shuffled_sets("deal_hands", lit(1))
    track_shuffled_sets("plan_tiles", size("tiles"))
    unique_words = expr(
        "transform(sequence(1, IF(id % 100 = 0, 20, 40)), n -> concat(id, '-', n))"
    )
    for num_pages in (20_000, 40_000):
        shuffled_set_counts.append(0)
        docs_df = (
            spark.range(num_pages)
            .select("id", concat_ws(" ", lit(generate_text("page", 164)), unique_words))
            .toDF("doc_id", "text")
        )
        dropped = find_near_duplicate_groups(docs_df).where("NOT kept").collect()
        assert sorted((row.doc_id, row.component_id) for row in dropped) == [
            (n, 0) for n in range(100, num_pages, 100)
        ]
    assert shuffled_set_counts[1] <= 2.1 * shuffled_set_counts[0] <= 2.1 * 5 * 20_000


def test_connected_components_merge_chains_and_hubs_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(linked_groups, "LINKS_PER_TASK", 60)
    nodes = random.Random(2).sample(range(-(10**12), 10**12), 400)
    edges = [
        *zip(nodes[:150], nodes[1:151]),
        *((nodes[200], leaf) for leaf in nodes[201:398]),
        tuple(nodes[398:]),
    ]
    actual = dict(
        linked_groups.find_connected_components(
            create_df(spark, edges, "src long, dst long")
        ).collect()
    )
    assert actual == {
        node: min(component)
        for node, component in transitive_closure(
            edges + [edge[::-1] for edge in edges]
        ).items()
    }


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []


@pytest.mark.parametrize("bits", [1, 2, 4])
@pytest.mark.parametrize("shared", [0, 100, 180])
def test_corrected_jaccard_estimate_is_unbiased(bits, shared):
    minhash = MinHash(shingle_words=1, bits=bits)
    starts = (0, 200 - shared)
    texts = [
        " ".join(f"{pair}-{start + i}" for i in range(200))
        for pair in range(100)
        for start in starts
    ]
    signatures = flatten_list_array(
        minhash.sketch(*compute_shingle_sets(pa.array(texts), 1))[1]
    )[0].reshape(len(texts), -1)
    estimates = minhash.estimate_many(signatures[::2], signatures[1::2])
    assert signatures.shape[1] * 64 == bits * minhash.permutations
    assert np.mean(estimates) == pytest.approx(shared / (400 - shared), abs=0.02)
