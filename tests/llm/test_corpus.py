import random

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, nullif
from tokenizers import Tokenizer

from tests.compare import assert_same_rows
from vouchmark.llm import bloom, corpus, tokenizing
from vouchmark.llm.arrays import to_list_array
from vouchmark.llm.tokenizing import WORD_TOKENIZER_FILE, WordTokenizer, read_tokenizer


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    candidates_df, rejected_df = bloom.split_by_bloom_filter(
        spark.range(200_000), spark.range(0, 200_000, 10), "id", 20_000, "helper"
    )
    assert rejected_df.where("id % 10 = 0").isEmpty()
    assert (
        candidates_df.count() == 200_000 - rejected_df.count() < 20_000 + 0.02 * 180_000
    )


@pytest.mark.parametrize(
    "how, max_pages", [("left", 1), ("left", 99), ("left_anti", 1), ("left_semi", 1)]
)
def test_non_broadcast_lookup_matches_plain_join(spark, monkeypatch, how, max_pages):
    monkeypatch.setattr(corpus, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(bloom, "MAX_PAGES", max_pages)
    df = spark.range(3_000).select(
        col("id").alias("doc_id"), nullif(col("id") % 1_000, lit(7)).alias("key")
    )
    lookup_df = spark.range(0, 1_200, 3).select(
        col("id").alias("key"), (-col("id")).alias("found")
    )
    expected = df.join(lookup_df, "key", how)
    assert_same_rows(
        corpus.join_lookup(df, lookup_df, "key", how)
        .select(*expected.columns)
        .collect(),
        expected.collect(),
    )


def test_missing_tokenizer_dir_raises_helpful_error(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR", raising=False)
    with pytest.raises(FileNotFoundError, match="set TOKENIZER_DIR"):
        read_tokenizer(WORD_TOKENIZER_FILE)


def test_cached_word_ids_match_reference_tokenizer(monkeypatch):
    monkeypatch.setattr(tokenizing, "_MAX_REMEMBERED_BYTES", 200_000)
    rng = random.Random(0)
    tokenizer_json = read_tokenizer(WORD_TOKENIZER_FILE)
    fragments = [*map(chr, range(256)), *["the", "Na", " ", " ", "é"] * 40]
    fragments += ["'s", "ΟΣ", "İ", "e\u0301", "猫", "<|endoftext|>"]
    tokenizer = WordTokenizer(tokenizer_json)
    reference = Tokenizer.from_str(tokenizer_json)
    for _ in range(10):
        texts = ["".join(rng.choices(fragments, k=size)) for size in range(150)]
        expected = [
            encoding.ids
            for encoding in reference.encode_batch(texts, add_special_tokens=False)
        ]
        assert to_list_array(*tokenizer.encode(pa.array(texts))).to_pylist() == expected
