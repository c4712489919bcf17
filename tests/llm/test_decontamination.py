import math
import random
import re
from itertools import accumulate, product

import pytest

from tests.compare import assert_same_rows
from tests.llm.texts import documents, make_edge_case_rows, generate_text
from tests.rows import create_df
from vouchmark.llm import decontamination
from vouchmark.llm.decontamination import find_leaks, flag_contamination

ITEMS_SCHEMA = "item_id bigint, text string"


def make_word_problem(
    name_a="Alice",
    name_b="Bob",
    n="12",
    m="3.5",
    unit="miles",
    again=None,
    once_more=None,
):
    """Build a synthetic word problem. ``again`` and ``once_more`` override the second mention of each name."""
    return (
        f"{name_a} walks {n} {unit} to the house of {name_b}, and then {again or name_a} rides {m} {unit} back with "
        f"{once_more or name_b} by bus. How far?"
    )


def within_prose(passage):
    return f"{generate_text(1)}. {passage}\n{generate_text(2)}"


@pytest.fixture
def benchmark(spark):
    items = [
        (1, make_word_problem()),
        (1, make_word_problem()),
        (2, generate_text("item", 40)),
        (3, "name the five largest lakes"),
        (4, "yes"),
    ]
    return create_df(
        spark,
        items
        + [
            (None, generate_text("unnumbered", 20)),
            (5, None),
            (6, ""),
            (7, "7 8 9 " * 5),
        ],
        ITEMS_SCHEMA,
    )


@pytest.mark.parametrize("max_broadcast", [0, 1_000])
def test_detects_only_copies_and_consistent_variants(
    spark, monkeypatch, benchmark, max_broadcast
):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_WINDOWS", max_broadcast)
    passages = {
        1: make_word_problem(),
        2: make_word_problem().upper().replace(",", " |"),
        3: make_word_problem("Zoë", "Ravi", "1,200", "40", "km"),
        4: make_word_problem("Zoë", "Ravi", "7", "9", again="Mia", once_more="Ola"),
        5: make_word_problem("Zoë", "Zoë", "7", "9"),
        6: generate_text("item", 13),
        7: generate_text("item", 12),
        8: "Name the five largest lakes.",
        9: "yes " + "1 2 3 " * 5,
        10: generate_text("unnumbered", 20),
        11: "7 8 9 " * 5,
    }
    docs = documents(
        spark, [(doc_id, within_prose(passage)) for doc_id, passage in passages.items()]
    )
    expected = [
        (1, 1, 22, False),
        (2, 1, 22, False),
        (3, 1, 22, True),
        (6, 2, 13, False),
        (8, 3, 5, False),
    ]
    expected += [(10, None, 20, False), (11, 7, 15, False)]
    assert_same_rows(find_leaks(docs, benchmark).drop("item_words").collect(), expected)


def test_returns_one_result_per_edge_case_row(spark, benchmark):
    two_item_text = f"{generate_text('long', 60_000)} {make_word_problem()} {generate_text('item', 22)}"
    rows = make_edge_case_rows() + [
        (None, make_word_problem()),
        (9007, two_item_text),
        (9007, two_item_text),
    ]
    actual = flag_contamination(
        documents(spark, rows, ["row", "words", "item_id"]), benchmark
    ).collect()
    clean_rows = [(row[0], False, None, 0, False) for row in make_edge_case_rows()]
    assert_same_rows(
        actual,
        clean_rows + [(None, True, 1, 22, False)] + [(9007, True, 1, 22, False)] * 2,
    )


def test_empty_tables(spark, benchmark):
    assert flag_contamination(documents(spark, []), benchmark).collect() == []
    assert (
        not flag_contamination(
            documents(spark, [(1, make_word_problem())]),
            create_df(spark, [], ITEMS_SCHEMA),
        )
        .first()
        .contaminated
    )


def test_detects_short_unsegmented_and_slot_heavy_items_without_treating_first_word_as_name(
    spark,
):
    items = [
        "小明有5个苹果，吃了2个，还剩几个苹果？",
        "Who wrote Moby Dick?",
        "Tom has 5 kg, Ann has 7 kg, Sam has 9 kg. Total?",
        make_word_problem(),
        "What is the capital of France?",
        "Wer ist der beste Spieler von Lyon?",
        "yes",
    ]
    leaked = [
        "题目：小明有5个苹果，吃了2个，还剩几个苹果？答案如下",
        "小明有12个苹果，吃了7个，还剩几个苹果？",
        items[1],
        "Lea has 2 lbs, Omar has 11 lbs, Kai has 4 lbs. Total?",
        make_word_problem("Mary Ann", "John Smith"),
        make_word_problem(
            "Mary-Ann Smith", "John Smith", again="Mary-Ann", once_more="John"
        ),
        "What is the capital of New Zealand?",
    ]
    clean = [
        "Ottawa is the capital of Canada.",
        "Anna ist der beste Spieler von Ulm.",
        "und wer ist das",
        "yes",
    ]
    texts = [*map(within_prose, leaked), "Yes!", *map(within_prose, clean)]
    actual = flag_contamination(
        documents(spark, enumerate(texts)),
        create_df(spark, list(enumerate(items)), ITEMS_SCHEMA),
    )
    assert [row.item_id for row in sorted(actual.collect())] == [
        0,
        0,
        1,
        2,
        3,
        3,
        4,
        6,
    ] + [None] * len(clean)


@pytest.mark.parametrize("preamble_words, in_documents", [(12, 12), (30, 30), (30, 11)])
def test_join_size_stays_linear_with_shared_preamble(
    spark, monkeypatch, preamble_words, in_documents
):
    preamble = generate_text("preamble", preamble_words).split()
    join_sizes = []
    original_fn = decontamination._covered_words
    monkeypatch.setattr(
        decontamination,
        "_covered_words",
        lambda df: join_sizes.append(df.count()) or original_fn(df),
    )
    items = [
        (n, " ".join([*preamble, generate_text(f"item {n}", 20, "bb")]))
        for n in range(200)
    ]
    rows = [
        (n, " ".join([*preamble[-in_documents:], generate_text(n, 20)]))
        for n in range(500)
    ] + [(500, items[77][1])]
    flagged = (
        flag_contamination(
            documents(spark, rows), create_df(spark, items, ITEMS_SCHEMA)
        )
        .where("contaminated")
        .collect()
    )
    assert sorted(row.item_id for row in flagged) == [0] * 500 * (
        in_documents >= 13
    ) + [77]
    assert sum(join_sizes) <= 2 * preamble_words * (len(rows) + len(items))


def brute_force_match(text, item):
    """Return the number of item words matched and whether any were substituted, or None if there is no leak."""

    def tokenize(text, as_template):
        spans = re.findall(
            r"[A-Z][a-z]+(?: [A-Z][a-z]+)*|\w+" if as_template else r"\w+", text
        )
        kinds = [
            "#" if span.isdigit() else "@" if span[0].isupper() else span
            for span in spans
        ]
        kinds = [
            "%" if prev == "#" and kind in ("kg", "km") else kind
            for prev, kind in zip(["", *kinds], kinds)
        ]
        return [
            (kind if as_template else span.lower(), span.lower().split())
            for kind, span in zip(kinds, spans)
        ]

    def has_conflict(left, right):
        one_to_many = left[1] == right[1] and not set(left[2]) & set(right[2])
        many_to_one = (
            left[0] == "@" and left[2] == right[2] and not set(left[1]) & set(right[1])
        )
        return left[0] == right[0] and left[0] in "#%@" and (one_to_many or many_to_one)

    substituted = {}
    has_literal_match = False
    words = re.findall(r"\w+", item)
    for as_template in (False, True):
        item_tokens, doc_tokens = tokenize(item, as_template), tokenize(
            text, as_template
        )
        width, offsets = min(8, len(item_tokens)), [
            0,
            *accumulate(len(span_words) for _, span_words in item_tokens),
        ]
        for shift in range(-len(item_tokens), len(doc_tokens)):
            aligned = (
                (i, *item_tokens[i], *doc_tokens[i + shift])
                for i in range(len(item_tokens))
                if 0 <= i + shift < len(doc_tokens)
            )
            pairs = {
                i: (kind, item_value, doc_value)
                for i, kind, item_value, doc_kind, doc_value in aligned
                if kind == doc_kind
            }
            windows = [
                range(i, i + width)
                for i in pairs
                if set(range(i, i + width)) <= set(pairs)
            ]
            matched = [pairs[i] for i in set().union(*windows)]
            has_literal_match |= any(kind not in "#%@" for kind, _, _ in matched)
            consistent = (
                window
                for window in windows
                if not any(
                    has_conflict(pairs[i], pair) for i in window for pair in matched
                )
            )
            for i in set().union(*consistent):
                for pos in range(offsets[i], offsets[i + 1]):
                    substituted[pos] = (
                        substituted.get(pos, True) and pairs[i][1] != pairs[i][2]
                    )
    meets_threshold = len(substituted) >= max(
        min(13, math.ceil(len(words) / 2)), min(8, len(words))
    )
    if (
        meets_threshold
        and has_literal_match
        and sum(len(words[pos]) + 1 for pos in substituted if not substituted[pos])
        >= 12
    ):
        return len(substituted), any(substituted.values())


def test_leaks_and_flags_match_brute_force_alignment(spark):
    rng = random.Random(3)
    pools = (
        ["Ann", "Bo", "Cy Lee", "Di"],
        ["1", "2", "30"],
        ["kg", "km"],
        ["to", "has", "of"],
    )
    phrases = [
        [
            rng.choice(rng.choices(pools, [2, 3, 1, 5])[0])
            for _ in range(rng.randint(3, 11))
        ]
        for _ in range(12)
    ]

    def perturb(words):
        swaps = {
            word: rng.choice(pool)
            for pool in pools[:3]
            for word in pool
            if rng.random() < 0.3
        }
        return [
            (
                swaps.get(word, word)
                if rng.random() < 0.96
                else rng.choice(pools[0] + pools[1])
            )
            for word in words
        ]

    item_words = [sum(rng.sample(phrases, rng.randint(1, 4)), []) for _ in range(25)]
    items = list(enumerate(map(" ".join, item_words)))
    excerpts = (
        perturb(rng.choice(item_words)[rng.randint(0, 6) :][: rng.randint(8, 25)])
        for _ in range(120)
    )
    rows = [
        (doc_id, " ".join([*excerpt, generate_text(doc_id, 12)]))
        for doc_id, excerpt in enumerate(excerpts)
    ]
    pairs = (
        (row[0], item[0], brute_force_match(row[1], item[1]))
        for row, item in product(rows, items)
    )
    expected = [(doc_id, item_id, *leak) for doc_id, item_id, leak in pairs if leak]

    docs = documents(spark, rows)
    benchmark = create_df(spark, items, ITEMS_SCHEMA)
    assert_same_rows(find_leaks(docs, benchmark).drop("item_words").collect(), expected)
    flagged_ids = {
        row.doc_id
        for row in flag_contamination(docs, benchmark).where("contaminated").collect()
    }
    assert flagged_ids == {leak[0] for leak in expected} and 20 < len(flagged_ids) < 100
