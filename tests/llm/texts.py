"""Helpers for building small test corpora. All text here and in this package's tests is synthetic, including the insults."""

import random

from tests.rows import create_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"

SYLLABLES = {
    "aa": ("ka", "to", "mi", "ra", "su", "ne", "ho"),
    "bb": ("sch", "ung", "ei", "ver", "keit", "ü", "ach"),
    "cc": ("жи", "ла", "ско", "про", "ть", "ов", "ни"),
}


def generate_text(seed, words=80, lang="aa"):
    rng = random.Random(f"{lang}{seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4))) for _ in range(words)
    )


def make_edge_case_rows():
    """Return rows covering nulls in every column, empty and very long texts, a duplicate row, and an ID with different texts."""
    return [
        (9001, None, "aa", "web"),
        (9002, "", "aa", "web"),
        (9003, " \t\n ", None, "web"),
        (9004, "12 + 30 = 42", "aa", None),
        (9005, generate_text("long", words=60_000), "aa", "web"),
        (9006, generate_text("twice"), "aa", "web"),
        (9006, generate_text("twice"), "aa", "web"),
        (9007, generate_text("one"), None, None),
        (9007, generate_text("other"), "aa", "web"),
        (None, generate_text("anonymous"), "aa", "web"),
        (None, None, None, None),
    ]


def documents(spark, rows, conflicting_columns=()):
    """Create a documents DataFrame, padding rows with nulls and adding a dummy column for each of ``conflicting_columns``."""
    padded_rows = [
        (*row, *[None] * (4 - len(row)), *["junk"] * len(conflicting_columns))
        for row in rows
    ]
    return create_df(
        spark,
        padded_rows,
        ", ".join(
            [DOCUMENTS_SCHEMA, *(f"`{name}` string" for name in conflicting_columns)]
        ),
    )
