"""Quality rules whose thresholds adapt to each language and source.

Typical values vary by group: German words are long, and a table-heavy source has many pipe characters. Each text
metric is therefore checked against Tukey fences around its group's quartiles, which are estimated from quantile
sketches over all documents. Unlike a percentile cutoff, fences reject nothing in a group that has no outliers.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    greatest,
    lit,
    map_from_entries,
    size,
    struct,
    try_divide,
    when,
)

from vouchmark.llm import quantiles
from vouchmark.llm.arrays import (
    DictEncodedTexts,
    make_byte_mask,
    mix64,
    lengths_to_offsets,
    parent_indices,
    split_words,
    sums,
    to_utf8_buffers,
)
from vouchmark.llm.corpus import with_text_columns, join_lookup
from vouchmark.operators.reshape import explode_records
from vouchmark.workspace import materialize

COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_capitals",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
)

_CHAR_START_MASK = ~make_byte_mask(bytes(range(0x80, 0xC0)))
_SYMBOL_MASK = make_byte_mask(b"#*$%&|<>")
_UPPERCASE_MASK = make_byte_mask(bytes(range(65, 91)))


@dataclass(frozen=True)
class QualityRule:
    """A limit on the ratio of two counts. ``min_spread`` is a floor on the IQR for groups with little variation."""

    name: str
    count: str
    per: str
    min_spread: float
    two_sided: bool = False

    @property
    def ratio(self) -> Column:
        return try_divide(self.count, self.per)


QUALITY_RULES = (
    QualityRule("word_length", "word_chars", "n_words", 0.6, two_sided=True),
    QualityRule("symbols", "n_symbols", "n_words", 0.03),
    QualityRule("capitals", "n_capitals", "word_chars", 0.08),
    QualityRule("repeated_words", "n_repeat_words", "n_words", 0.1),
    QualityRule("repeated_lines", "n_dup_lines", "n_lines", 0.1),
)


def compute_text_metrics(docs: DataFrame) -> DataFrame:
    """Add the ``COUNTS`` columns, computed over each full text. All are 0 for a null or empty text.

    Words are delimited by ASCII whitespace. ``n_repeat_words`` counts words covered by a trigram that occurs more than
    once, ``n_lines`` counts non-blank lines, and ``n_dup_lines`` counts non-blank lines that duplicate an earlier line.
    """
    return with_text_columns(docs, _count, ", ".join(f"{name} long" for name in COUNTS))


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = QUALITY_RULES,
    fence: float = 3.0,
    prior_documents: int = 20,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Return ``doc_id, lang, source``, the ``COUNTS``, ``base_failed``, ``broken_rules`` and ``kept`` for each row.

    Texts that are too short or too repetitive, including null and empty texts, fail the base checks and are excluded
    from threshold estimation. Other texts violate a rule if they are more than ``fence`` interquartile ranges outside
    their group's quartiles; a value exactly on the threshold passes. A null language or source forms its own group.
    Duplicate rows are each counted and returned, other columns are ignored, and empty input returns no rows.
    """
    too_repetitive = 100 * col("n_repeat_words") > max_repeat_percent * col("n_words")
    metrics = materialize(
        compute_text_metrics(docs.select("doc_id", "lang", "source", "text")).drop(
            "text"
        )
    ).withColumns(
        {
            "base_failed": (col("n_words") < min_words) | too_repetitive,
            "group": struct("lang", "source"),
        }
    )
    thresholds = compute_adaptive_thresholds(
        metrics.where(~col("base_failed")), rules, fence, prior_documents
    )
    thresholds_by_rule = map_from_entries(
        collect_list(struct("rule", struct("low", "high")))
    ).alias("limits")
    joined = join_lookup(
        metrics,
        thresholds.groupBy(struct("lang", "source").alias("group")).agg(
            thresholds_by_rule
        ),
        "group",
    )

    def flag_violation(rule: QualityRule) -> Column:
        bounds = col("limits")[rule.name]
        return when(
            (rule.ratio < bounds["low"]) | (rule.ratio > bounds["high"]), rule.name
        )

    evaluated = joined.withColumn(
        "broken_rules", array_compact(array(*map(flag_violation, rules)))
    )
    passed = ~col("base_failed") & (size("broken_rules") == 0)
    return evaluated.select(
        "doc_id",
        "lang",
        "source",
        *COUNTS,
        "base_failed",
        "broken_rules",
        passed.alias("kept"),
    )


def compute_adaptive_thresholds(
    metrics: DataFrame, rules: Sequence[QualityRule], fence: float, prior_documents: int
) -> DataFrame:
    """Compute ``lang, source, rule, low, high`` from document metrics. ``low`` is null for one-sided rules.

    Each group's sketch is smoothed with its language's sketch, weighted as ``prior_documents`` documents, and each
    language's sketch with that of the corpus. The larger a group is, the more its own documents outweigh the prior.
    """
    ratios = explode_records(
        [dict(rule=lit(rule.name), ratio=rule.ratio) for rule in rules]
    )
    keys = ["rule", "language", "source"]
    values = metrics.select(struct("lang").alias("language"), "source", ratios)
    sketches = materialize(quantiles.sketch(values, keys, "ratio"))

    smoothed = quantiles.merge(sketches, keys[:1])
    for level_keys in (keys[:2], keys):
        smoothed = quantiles.merge_with_parent(
            quantiles.merge(sketches, level_keys), level_keys, smoothed, prior_documents
        )
    quartiles = quantiles.estimate_quantiles(smoothed, keys, first=0.25, third=0.75)
    q1 = col("first")
    q3 = col("third")
    rule = col("rule")
    min_spread = coalesce(*(when(rule == r.name, r.min_spread) for r in rules))
    margin = fence * greatest(q3 - q1, min_spread)
    low = when(rule.isin([r.name for r in rules if r.two_sided]), q1 - margin)
    return quartiles.select(
        "language.lang", "source", "rule", low.alias("low"), (q3 + margin).alias("high")
    )


def _count(texts: pa.Array) -> list[np.ndarray]:
    words = split_words(texts)
    data, offsets = to_utf8_buffers(words.distinct)
    per_word = [
        sums(mask[data], offsets)[words.codes]
        for mask in (_CHAR_START_MASK, _SYMBOL_MASK, _UPPERCASE_MASK)
    ]
    per_text = [
        sums(counts, words.offsets)
        for counts in (*per_word, _repeated_ngram_mask(words))
    ]
    return [np.diff(words.offsets), *per_text, *_count_lines(texts)]


def _repeated_ngram_mask(words: DictEncodedTexts) -> np.ndarray:
    text_index = parent_indices(words.offsets)
    codes = words.codes.astype(np.int64)
    starts = np.flatnonzero(text_index[:-2] == text_index[2:])
    trigram_hashes = mix64(text_index[starts] << 32 | codes[starts]).view(np.int64) ^ (
        codes[starts + 1] << 32 | codes[starts + 2]
    )
    trigram_ids = pa.array(trigram_hashes).dictionary_encode().indices.to_numpy()
    repeated_starts = starts[np.bincount(trigram_ids)[trigram_ids] > 1]
    mask = np.zeros(len(codes), bool)
    mask[repeated_starts[:, None] + np.arange(3)] = True
    return mask


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    line_lists = pc.split_pattern(texts, "\n")
    lines = DictEncodedTexts.of(
        line_lists.flatten(), lengths_to_offsets(line_lists.value_lengths().to_numpy())
    )
    has_word = pc.match_substring_regex(lines.distinct, r"[^\x20\x09-\x0D]").to_numpy(
        False
    )[lines.codes]
    distinct_lines = np.unique(
        (parent_indices(lines.offsets) << 32 | lines.codes)[has_word]
    )
    n_lines = sums(has_word, lines.offsets)
    return n_lines, n_lines - np.bincount(distinct_lines >> 32, minlength=len(texts))
