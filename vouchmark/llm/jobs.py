"""Jobs that run each corpus operator on a directory of Parquet tables and return the results as a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    concat,
    conv,
    crc32,
    length,
    lit,
    lpad,
    sha1,
    sha2,
    size,
    struct,
    translate,
)

from vouchmark.llm.bpe import ByteVocabulary, encode_and_decode
from vouchmark.llm.clustering import cluster_vectors, quantize
from vouchmark.llm.corpus import in_fold, read_table, clean_text
from vouchmark.llm.decontamination import flag_contamination
from vouchmark.llm.deobfuscation import fit_deobfuscator
from vouchmark.llm.language import fit_language_id_model, identify_languages
from vouchmark.llm.language_model import score_documents
from vouchmark.llm.lexical_search import search_documents
from vouchmark.llm.near_duplicates import find_near_duplicate_groups
from vouchmark.llm.packing import tokenize_and_split, assign_to_sequences
from vouchmark.llm.quality import evaluate_quality
from vouchmark.llm.sharding import assign_shards
from vouchmark.llm.token_files import read_token_files, write_token_files
from vouchmark.llm.tokenizing import (
    BYTE_TOKENIZER_FILE,
    WORD_TOKENIZER_FILE,
    read_tokenizer,
)
from vouchmark.llm.toxicity import fit_toxicity, score_toxicity
from vouchmark.llm.warc_reader import read_warc
from vouchmark.llm.warc_writer import PAGE_ID_HEADER, write_warc
from vouchmark.operators.joins import salted_join
from vouchmark.operators.reshape import create_literal_df
from vouchmark.workspace import materialize, resolve_output_folder


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language. One fifth are ``held_out`` from training to measure accuracy."""
    docs = read_table(spark, source, "documents").withColumn("held_out", in_fold(5, 0))
    predictions = identify_languages(
        docs, fit_language_id_model(docs.where(~col("held_out")))
    )
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", "margin", "ambiguous"
    )


def document_tokens(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Round-trip each document through byte-level BPE and return digests of the token IDs and the decoded text."""
    vocabulary = ByteVocabulary(read_tokenizer(BYTE_TOKENIZER_FILE, tokenizer_dir))
    return encode_and_decode(read_table(spark, source, "documents"), vocabulary).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def archived_pages(
    spark: SparkSession, source: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages to ``<output_dir>/warc``, read them back, and resolve each revisit record to its response."""
    warc_dir = f"{resolve_output_folder(spark, output_dir)}/warc"
    write_warc(read_table(spark, source, "pages"), warc_dir)
    headers = col("headers")
    records = materialize(
        read_warc(spark, warc_dir).select(
            headers[PAGE_ID_HEADER.lower()].cast("long").alias("page_id"),
            headers["warc-type"].alias("record_type"),
            headers["warc-record-id"].alias("record_id"),
            headers["warc-refers-to"].alias("target"),
            length("payload").cast("long").alias("size"),
            sha1("payload").alias("sha1"),
        )
    )
    responses = records.where(col("record_type") == "response")
    targets = responses.select("record_id", struct("page_id", "size", "sha1")).toDF(
        "target", "original"
    )
    return salted_join(
        records, targets.distinct(), "target", "left", "record_id"
    ).select(
        "page_id",
        coalesce("original.size", "size").alias("payload_bytes"),
        _hex_to_base32(coalesce("original.sha1", "sha1")).alias("payload_digest"),
        "record_type",
        col("original.page_id").alias("refers_to"),
    )


def document_quality(spark: SparkSession, source: str) -> DataFrame:
    """Compute each document's quality metrics and evaluate them relative to its language and source."""
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    quality_df = evaluate_quality(read_table(spark, source, "documents"))
    return quality_df.select(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        array_join("broken_rules", ",").alias("reasons"),
    )


def document_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the document to keep from each group."""
    return find_near_duplicate_groups(read_table(spark, source, "documents"))


def document_contamination(spark: SparkSession, source: str) -> DataFrame:
    """Flag whether each document is contaminated by a ``benchmark`` item."""
    return flag_contamination(
        read_table(spark, source, "documents"), read_table(spark, source, "benchmark")
    )


def document_toxicity(spark: SparkSession, source: str) -> DataFrame:
    """Score each document for toxicity. One fifth of the ``labels`` are ``held_out`` to measure accuracy."""
    docs = read_table(spark, source, "documents")
    held_out = in_fold(5, 0)
    model = fit_toxicity(
        docs,
        read_table(spark, source, "labels").where(~held_out),
        fit_deobfuscator(docs),
    )
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def stored_tokens(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write token IDs to ``<output_dir>/tokens``, read them back, and return each document's offset and CRC."""
    tokens_dir = f"{resolve_output_folder(spark, output_dir)}/tokens"
    tokenizer = read_tokenizer(WORD_TOKENIZER_FILE, tokenizer_dir)
    write_token_files(
        read_table(spark, source, "documents"), tokens_dir, tokenizer, end_id=2
    )
    tokens_df = read_token_files(spark, tokens_dir, packed=True)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def document_perplexity(spark: SparkSession, source: str) -> DataFrame:
    """Score each document with a language model trained on the corpus. One seventh are ``held_out`` from training."""
    return score_documents(
        read_table(spark, source, "documents"), held_out=in_fold(7, 2)
    )


def document_shards(spark: SparkSession, source: str, shards: int = 8) -> DataFrame:
    """Assign the documents to shards of nearly equal byte size, and give each a slot number within its shard.

    Assignments are not stable when the shard count changes, so ``grown_shard`` is always null.
    """
    docs = read_table(spark, source, "documents").select(
        "doc_id", "text", "lang", "source"
    )
    sharded_df = assign_shards(
        docs.withColumn("text_crc32", crc32(clean_text().cast("binary"))), shards=shards
    )
    balance_strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharded_df.select(
        "doc_id", "size", "text_crc32", balance_strategy, "shard", "slot", grown_shard
    )


def embedding_clusters(spark: SparkSession, source: str) -> DataFrame:
    """Cluster the embeddings and return each one's cluster, distance, cluster and total inertia, and centroid hash."""
    vectors = quantize(read_table(spark, source, "embeddings"), dimensions=64, scale=64)
    centroids, assignments = cluster_vectors(vectors, clusters=16, iterations=3, seed=1)
    inertias = dict(assignments.groupBy("cluster").agg(F.sum("distance")).collect())
    cluster_rows = [
        dict(cluster=i, cluster_inertia=inertia, centroid=centroids[i].tolist())
        for i, inertia in inertias.items()
    ]
    clusters = create_literal_df(
        spark, cluster_rows, "cluster int, cluster_inertia long, centroid array<long>"
    )
    return assignments.join(broadcast(clusters), "cluster").select(
        *("vec_id", "cluster", "distance", "cluster_inertia"),
        lit(sum(inertias.values())).cast("long").alias("inertia"),
        sha2(array_join(col("centroid").cast("array<string>"), ","), 256).alias(
            "centroid_sha256"
        ),
    )


def packed_documents(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack the documents into 2,048-token sequences and return each segment's position and token ID CRC."""
    tokenizer = read_tokenizer(WORD_TOKENIZER_FILE, tokenizer_dir)
    segments = tokenize_and_split(
        read_table(spark, source, "documents"), tokenizer, end_id=0, capacity=2_048
    )
    return assign_to_sequences(
        segments.withColumn("ids_crc32", crc32("ids")).drop("ids"), capacity=2_048
    )


def benchmark_search(spark: SparkSession, source: str) -> DataFrame:
    """Return the top 10 documents by BM25 score for each ``benchmark`` item."""
    return search_documents(
        read_table(spark, source, "documents"),
        read_table(spark, source, "benchmark"),
        top=10,
    )


def _hex_to_base32(sha1_hex: Column) -> Column:
    """Convert a hex SHA-1 digest to RFC 4648 base32, mapping every 10 hex digits to 8 base32 digits."""
    digits = concat(
        *(
            lpad(conv(sha1_hex.substr(pos, 10), 16, 32), 8, "0")
            for pos in range(1, 41, 10)
        )
    )
    return translate(
        digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    )
