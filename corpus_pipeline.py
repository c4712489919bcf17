"""Preprocess raw documents into token ids: language and toxicity filters, near-dedup, decontamination, tokenization.

Each stage takes a session, the previous stage's output, and the source table directory. Its output is checkpointed
as Parquet in the cluster's shared directory, so losing an executor recomputes at most part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vouchmark.llm.bpe import ByteVocabulary, encode
from vouchmark.llm.corpus import read_table
from vouchmark.llm.decontamination import drop_contaminated
from vouchmark.llm.deobfuscation import fit_deobfuscator
from vouchmark.llm.language import drop_unidentified, fit_language_id_model
from vouchmark.llm.near_duplicates import drop_near_duplicates
from vouchmark.llm.tokenizing import BYTE_TOKENIZER_FILE, read_tokenizer
from vouchmark.llm.toxicity import drop_toxic, fit_toxicity
from vouchmark.sources.files import Location
from vouchmark.workspace import new_folder_path, scratch_scope


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or is of ambiguous language. The model is trained on ``lang``.

    Texts are never truncated, duplicate rows are kept or dropped together, and a tie between languages is ambiguous.
    """
    return drop_unidentified(docs, fit_language_id_model(docs))


def keep_civil(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic after deobfuscation. The model is trained on the documents in ``labels``.

    Texts are never truncated, and duplicate rows are kept or dropped together. Null and empty texts get the minimum
    score. A score of exactly 0.5 counts as toxic.
    """
    return drop_toxic(
        docs,
        fit_toxicity(docs, read_table(spark, sf_dir, "labels"), fit_deobfuscator(docs)),
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate each near-duplicate group, keeping the row with the smallest id. Texts are never truncated.

    Null and empty texts are not grouped. If rows are exact duplicates or tie for the smallest id, only one is kept.
    """
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents contaminated by an item in ``benchmark``. Null and empty texts are kept.

    Texts are never truncated, and duplicate rows are kept or dropped together. The word overlap threshold is inclusive.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id, n_tokens, ids`` for every row, including duplicates. Null and empty texts produce no tokens.

    Texts are never truncated. When BPE merges tie in rank, the leftmost is applied first.
    """
    encoded = encode(docs, ByteVocabulary(read_tokenizer(BYTE_TOKENIZER_FILE)))
    return encoded.selectExpr("doc_id", "bigint(size(ids)) AS n_tokens", "ids")


STAGES = [
    ("language_id", keep_identified),
    ("toxicity", keep_civil),
    ("near_dedup", keep_one_per_group),
    ("decontamination", keep_uncontaminated),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Filters preserve all columns, of any name; empty input gives empty output."""
    docs = read_table(spark, sf_dir, "documents")
    previous_output = None
    for name, stage in STAGES:
        output_path = new_folder_path(spark, name)
        with scratch_scope():
            stage(spark, docs, sf_dir).write.parquet(output_path)
        if previous_output:
            previous_output.remove()
        docs = spark.read.parquet(output_path)
        previous_output = Location(spark, output_path)
    return docs
