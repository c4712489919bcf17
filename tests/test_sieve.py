import pytest
from pyspark.sql.functions import col

from vouchmark.operators import sieve
from vouchmark.operators.sieve import BloomFilter, bloom_anti_join


@pytest.mark.parametrize(("words", "most"), [(1, 10_000), (100, 1_600), (2**20, 1_010)])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, words, most
):
    monkeypatch.setattr(sieve, "WORDS", words)
    df = spark.range(10_000)
    keys_df = df.where(col("id") < 1_000)
    candidate_ids = {row.id for row in BloomFilter(keys_df).passing(df).collect()}
    assert candidate_ids >= set(range(1_000)) and len(candidate_ids) <= most
    assert sorted(row.id for row in bloom_anti_join(df, keys_df).collect()) == list(
        range(1_000, 10_000)
    )
