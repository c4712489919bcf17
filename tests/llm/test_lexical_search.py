import math
import re
from collections import Counter
from unittest.mock import patch

import duckdb
import pytest

from tests.compare import assert_same_rows
from tests.llm.texts import documents, make_edge_case_rows, generate_text
from tests.rows import create_df
from vouchmark import sqlspec
from vouchmark.llm import lexical_search
from vouchmark.llm.jobs import benchmark_search
from vouchmark.llm.lexical_search import search_documents

ITEMS_SCHEMA = "item_id bigint, text string"


def terms(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force_bm25(rows, items, top_k):
    term_freqs = [(row[0], Counter(terms(row[1]))) for row in rows if terms(row[1])]
    num_docs = len(term_freqs)
    total_terms = sum(tf.total() for _, tf in term_freqs)
    doc_freqs = Counter(term for _, tf in term_freqs for term in tf)

    def score_term(tf, term):
        idf = math.log((2 * num_docs + 2) / (2 * doc_freqs[term] + 1))
        length_norm = 8 * (10 + 90 * tf.total() * num_docs // total_terms)
        return math.floor(1000 * idf) * (
            10**9 * tf[term] // (1000 * tf[term] + length_norm)
        )

    for item_id, text in set(items):
        scored = [
            (doc_id, sum(score_term(tf, term) for term in set(terms(text))))
            for doc_id, tf in term_freqs
        ]
        ranked = sorted(
            (hit for hit in scored if hit[1]),
            key=lambda hit: (-hit[1], hit[0] is None, hit[0] or 0),
        )
        yield from ((item_id, rank, *hit) for rank, hit in enumerate(ranked[:top_k], 1))


@pytest.mark.parametrize("block_bytes", [300, 2**21])
def test_edge_case_rankings_match_brute_force_bm25(spark, block_bytes):
    edge_cases = [
        "cat",
        "Cat cat,CAT",
        "concatenate cats",
        "_cat_",
        "É é",
        "cat dog",
        "猫 a\x00b",
        "ca",
        "t",
    ]
    rows = [
        *enumerate(edge_cases),
        *((n, generate_text(n)) for n in range(20, 80)),
        *make_edge_case_rows(),
    ]
    rows += [(doc_id, "the same tie") for doc_id in (None, 103, -5, 101, 102, 100)]
    rows += [(None, "dog"), (2**63 - 1, "dog")]
    items = [
        (1, "cat"),
        (1, "cat"),
        (1, "dog"),
        (2, "É b 猫"),
        (3, "tie TIE"),
        (None, generate_text(21)),
    ]
    items += [(4, generate_text("twice")), (5, None), (6, ""), (7, "?!"), (8, "unseen")]
    docs = documents(spark, rows, ["item", "score", "rank"]).repartition(3)
    actual = search_documents(
        docs, create_df(spark, items, ITEMS_SCHEMA), top=4, block_bytes=block_bytes
    )
    assert_same_rows(actual.collect(), list(brute_force_bm25(rows, items, 4)))


def test_query_blocks_share_statistics_scan_until_terms_exceed_block_size(spark):
    texts = [
        "ant bee cow",
        "ant cow bee",
        "ant cow doe",
        "bee cow ant",
        "bee doe ant",
        "cow ant doe",
    ]
    texts += ["elk fox gnu", "hen jay koi"]
    rows = items = list(enumerate(texts))
    with patch.object(
        lexical_search, "_statistics", wraps=lexical_search._statistics
    ) as statistics_spy:
        actual = search_documents(
            documents(spark, rows),
            create_df(spark, items, ITEMS_SCHEMA),
            top=3,
            block_bytes=24,
        ).collect()
    assert_same_rows(actual, list(brute_force_bm25(rows, items, 3)))
    assert statistics_spy.call_count == 2


@pytest.mark.parametrize(
    "texts, queries", [([], ["a"]), (["a"], []), (["-"], ["a"]), (["a"], [""])]
)
def test_returns_no_hits_when_documents_or_queries_have_no_terms(spark, texts, queries):
    rows = list(enumerate(texts))
    items = list(enumerate(queries))
    assert (
        search_documents(
            documents(spark, rows), create_df(spark, items, ITEMS_SCHEMA)
        ).collect()
        == []
    )


def test_sample_search_matches_reference_sql(spark, medium_dir):
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark"):
            conn.read_parquet(f"{medium_dir}/{name}.parquet").create_view(name)
        expected = conn.sql(sqlspec.load_statement("benchmark_search")).fetchall()
    actual = benchmark_search(spark, medium_dir)
    assert actual.dtypes == [
        ("item_id", "bigint"),
        ("rank", "int"),
        ("doc_id", "bigint"),
        ("score", "bigint"),
    ]
    assert_same_rows(actual.collect(), expected)
