import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.compare import assert_same_rows
from tests.llm.texts import documents, make_edge_case_rows, generate_text
from tests.rows import create_df
from vouchmark.llm import quantiles
from vouchmark.llm.jobs import document_quality
from vouchmark.llm.quality import QUALITY_RULES, evaluate_quality

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def reference_text_metrics(text):
    words = WORD_PATTERN.findall(text)
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    n_symbols, base_failed = len(re.findall("[#*$%&|<>]", text)), len(
        words
    ) < 50 or 2 * n_repeat_words > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_metrics_match_reference_on_edge_case_rows(spark):
    rng = random.Random(1)
    fragments = ["a", "A", "b#", "é", "🙂", " ", " ", " ", "\n", "\r\n", "\x0b", "\xa0"]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=doc_id * 3))) for doc_id in range(150)
    ] + make_edge_case_rows()
    columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    quality_df = evaluate_quality(documents(spark, rows, ["kept", "group", "n_words"]))
    actual = quality_df.select("doc_id", *columns, "kept").collect()
    assert_same_rows(
        [row[:-1] for row in actual],
        [(row[0], *reference_text_metrics(row[1] or "")) for row in rows],
    )
    assert not any(row.kept and row.base_failed for row in actual)


def test_thresholds_are_relative_to_peer_group(spark):
    table_text = " | ".join(generate_text("table").split())
    rows = [(i, generate_text(i), "aa", "books") for i in range(500)]
    rows += [
        (1_000 + i, " | ".join(generate_text(i).split()), "aa", None)
        for i in range(100)
    ]
    rows += [
        (-1, table_text, "aa", "books"),
        (-2, table_text, "aa", None),
        (-3, table_text, "aa", "tiny"),
        (-4, table_text, "zz", "tiny"),
    ]
    rejected = evaluate_quality(documents(spark, rows)).where("NOT kept").collect()
    assert sorted(row.doc_id for row in rejected) == [-4, -3, -1]
    assert all("symbols" in row.broken_rules for row in rejected)


def test_quality_filter_agrees_with_sample_labels(spark, medium_dir):
    quality_df = document_quality(spark, medium_dir).where("n_words >= 50")
    rows = quality_df.join(
        spark.read.parquet(f"{medium_dir}/labels.parquet"), "doc_id"
    ).collect()
    assert np.mean([row.kept for row in rows if row.quality]) > 0.98
    assert np.mean([row.kept for row in rows if not row.quality]) < 0.02


def test_merged_sketches_estimate_quantiles_within_relative_error(spark):
    values = [0.0] * 300 + np.random.default_rng(0).lognormal(0, 3, 2_000).tolist()
    rows = [("all", i % 7, value) for i, value in enumerate([*values, None])]
    df = create_df(spark, rows, "k string, part int, v double")
    merged_df = quantiles.merge(quantiles.sketch(df, ["k", "part"], "v"), ["k"])
    actual = quantiles.estimate_quantiles(
        merged_df, ["k"], low=0.1, middle=0.5, high=0.99
    ).first()
    exact = np.quantile(values, [0.1, 0.5, 0.99], method="inverted_cdf")
    assert actual[1:] == pytest.approx(
        (len(values), *exact), rel=quantiles.RELATIVE_ERROR
    )


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(documents(spark, [])).collect() == []


def test_thresholds_adapt_to_source_without_hard_size_cutoff(spark):
    rows = [(doc_id, generate_text(doc_id), "aa", "books") for doc_id in range(1_500)]
    rows += [
        (-1, " | ".join(generate_text(n).split()), "aa", f"{size}")
        for size in (2, 12, 99, 100)
        for n in range(size)
    ]
    kept_by_source = Counter(
        row.source
        for row in evaluate_quality(documents(spark, rows)).where("kept").collect()
    )
    assert kept_by_source == {"books": 1_500, "12": 12, "99": 99, "100": 100}


def test_quality_filter_matches_reference_iqr_fences(spark, medium_dir):
    rows = evaluate_quality(
        spark.read.parquet(f"{medium_dir}/documents.parquet")
    ).collect()
    valid_rows = [row for row in rows if not row.base_failed]
    gamma = 1.01 / 0.99
    outlier_ids = set()

    def get_ratios_with_prior(rule, group_rows, prior):
        ratios = (row[rule.count] / row[rule.per] for row in group_rows)
        bucketed = [
            2 * gamma ** math.ceil(math.log(ratio, gamma)) / (gamma + 1) if ratio else 0
            for ratio in ratios
        ]
        return sorted(
            bucketed
            + [
                prior[math.ceil((n + 0.5) * len(prior) / 20) - 1]
                for n in range(20)
                if prior
            ]
        )

    for rule in QUALITY_RULES:
        corpus_ratios = get_ratios_with_prior(rule, valid_rows, [])
        for lang, source in {(row.lang, row.source) for row in valid_rows}:
            lang_rows = [row for row in valid_rows if row.lang == lang]
            source_rows = [row for row in lang_rows if row.source == source]
            peer_ratios = get_ratios_with_prior(
                rule, source_rows, get_ratios_with_prior(rule, lang_rows, corpus_ratios)
            )
            q1, q3 = np.quantile(peer_ratios, [0.25, 0.75], method="inverted_cdf")
            margin = 3 * max(q3 - q1, rule.min_spread)
            lower_fence = q1 - margin if rule.two_sided else 0
            outlier_ids |= {
                row.doc_id
                for row in source_rows
                if not lower_fence <= row[rule.count] / row[rule.per] <= q3 + margin
            }
    assert (
        outlier_ids
        and {row.doc_id for row in rows if row.kept}
        == {row.doc_id for row in valid_rows} - outlier_ids
    )


def test_value_equal_to_fence_is_kept(spark):
    rows = [
        (doc_id, generate_text(doc_id) + "#" * (doc_id == 0)) for doc_id in range(9)
    ]
    rejected_df = evaluate_quality(
        documents(spark, rows), QUALITY_RULES[1:2], fence=0
    ).where("NOT kept")
    assert [row.doc_id for row in rejected_df.collect()] == [0]
