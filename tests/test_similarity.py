import random

import pytest

from tests.brute_force import is_edit_distance_one, transitive_closure
from tests.compare import assert_same_rows
from tests.plans import shuffle_reads
from tests.rows import configured, create_df
from vouchmark.operators import joins
from vouchmark.operators.similarity import (
    build_one_edit_edges,
    count_one_edit_neighbours,
)

# With AQE and broadcast joins disabled, only the operator's own salting can split a skewed key.
NO_AQE_OR_BROADCAST_CONF = {
    "spark.sql.adaptive.enabled": False,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.shuffle.partitions": 32,
}


def sample_texts():
    rng = random.Random(5)
    short_texts = {
        (rng.choice("st"), "".join(rng.choices("aab😀é ", k=rng.randint(1, 5))))
        for _ in range(250)
    }
    base = "".join(rng.choices("abc", k=3000))
    long_variants = [
        base,
        "x" + base,
        base + "x",
        base[:1500] + "y" + base[1501:],
        base[:700] + base[701:],
        "zz" + base,
    ]
    return sorted(short_texts | {("s", text) for text in long_variants})


@pytest.mark.parametrize("crowded_rows", [2, joins.CROWDED_ROWS])
def test_neighbour_counts_match_brute_force(spark, monkeypatch, crowded_rows):
    monkeypatch.setattr(joins, "CROWDED_ROWS", crowded_rows)
    texts = sample_texts()
    expected = []
    for scope, text in texts:
        if neighbours := [
            other
            for other_scope, other in texts
            if other_scope == scope and is_edit_distance_one(text, other)
        ]:
            expected.append((scope, text, len(neighbours), min(neighbours)))
    df = create_df(
        spark,
        texts + texts[:20] + [("s", None), (None, "a")],
        "scope string, text string",
    )
    assert_same_rows(count_one_edit_neighbours(df, "scope", "text").collect(), expected)


def test_edges_are_valid_and_connect_all_one_edit_pairs(spark):
    texts = [text for scope, text in sample_texts() if scope == "s"]
    df = create_df(spark, [("s", text) for text in texts], "scope string, text string")
    edges = [
        (row.text, row.neighbour)
        for row in build_one_edit_edges(df, "scope", "text").collect()
    ]
    assert all(is_edit_distance_one(*edge) for edge in edges)
    reachable = transitive_closure(edges + [edge[::-1] for edge in edges])
    assert all(
        other in reachable[text]
        for text in texts
        for other in texts
        if is_edit_distance_one(text, other)
    )


def test_duplicate_texts_and_skewed_blocking_keys_are_balanced_across_tasks(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "CROWDED_ROWS", 250)
    base = "abcdefghijklmnopqrst"
    letters = [chr(0x4E00 + offset) for offset in range(200)]
    variants = [
        base[:i] + letter + base[i:] for i in range(len(base) + 1) for letter in letters
    ]
    df = create_df(
        spark,
        [("desk", text) for text in variants + [base] * len(variants)],
        "scope string, text string",
    )
    with configured(spark, NO_AQE_OR_BROADCAST_CONF), shuffle_reads(spark) as stages:
        actual = {
            row.text: row.neighbours
            for row in count_one_edit_neighbours(df, "scope", "text").collect()
        }
    assert actual == {base: len(variants)} | dict.fromkeys(variants, len(letters))
    max_task_shares = [
        max(task_reads) / sum(task_reads)
        for task_reads in stages
        if sum(task_reads) >= len(variants)
    ]
    assert (
        max_task_shares
        and max(max_task_shares)
        < 2 / NO_AQE_OR_BROADCAST_CONF["spark.sql.shuffle.partitions"]
    )
