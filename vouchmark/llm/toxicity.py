"""Toxicity scoring for deobfuscated text.

The scorer is a noisy-OR model over whole-word and word-prefix features (``cues``). Each feature independently makes
a text toxic with its own probability; a word that occurs ``n`` times has a term weight of ``log2(1 + n)``. Scores are
therefore not diluted by text length, and learned prefixes generalize to word forms absent from the training data.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    lit,
    log,
    pmod,
    when,
    xxhash64,
)

from vouchmark.llm.arrays import (
    DictEncodedTexts,
    iter_chunk_slices,
    flatten_list_array,
    to_list_array,
    mix64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_start_mask,
    split_words,
    sums,
    to_utf8_buffers,
)
from vouchmark.llm.corpus import (
    with_text_columns,
    apply_text_udf,
    aggregate_text_chunks,
    clean_text,
    with_struct_fields,
)
from vouchmark.llm.deobfuscation import RESTORE_CHUNK_BYTES, Deobfuscator
from vouchmark.llm.minhash import compute_signatures, compute_shingle_sets
from vouchmark.operators.reshape import union_all
from vouchmark.workspace import materialize

# Minimum length of a prefix feature, in bytes. Whole words are always features.
_STEM_BYTES = 4
# Minimum log-likelihood ratio, in nats, for a candidate feature.
_MIN_EVIDENCE = 3.0
# Pseudo-count of non-toxic texts added to each feature, which shrinks redundant features toward zero.
_EVIDENCE_PENALTY = 1.0
_EM_ITERATIONS = 30
_MIN_STRENGTH = 1e-3


@dataclass(frozen=True)
class ToxicityModel:
    """Noisy-OR model. A feature with probability ``p`` has strength ``-log(1 - p)``; ``leak`` is the bias term."""

    restorer: Deobfuscator
    cues: np.ndarray
    strengths: np.ndarray
    leak: float


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    deobfuscator: Deobfuscator,
    sample_rows: int = 10_000,
) -> ToxicityModel:
    """Fit a model on a class-balanced sample of at most ``sample_rows`` texts, using ``doc_id, toxic`` labels.

    Null labels and ids are ignored, and a document with conflicting labels is treated as toxic. With no toxic
    examples, the model has no features and gives every text the same score, below 0.5.
    """
    sample_df, sampling_fractions = _sample_training_data(docs, labels, sample_rows)
    features = _select_candidate_features(sample_df, deobfuscator)

    def featurize(texts: pa.Array) -> tuple[pa.Array, ...]:
        signatures = compute_signatures(
            *compute_shingle_sets(texts, 5), permutations=9
        ).view(np.int64)
        indices, term_weights, offsets = _extract_text_features(
            deobfuscator.restore(texts), features
        )
        return (
            to_list_array(indices, offsets),
            to_list_array(term_weights, offsets),
            pa.array(signatures.tolist()),
        )

    schema = "cues array<int>, times array<float>, marks array<long>"
    examples = (
        with_text_columns(sample_df, featurize, schema, RESTORE_CHUNK_BYTES)
        .drop("text")
        .toArrow()
        .sort_by("draw")
        .combine_chunks()
    )
    if not examples.num_rows:
        return ToxicityModel(deobfuscator, features, np.zeros(0), 0.0)
    is_toxic = examples["toxic"].to_numpy()
    sample_weights = 1 / _estimate_near_duplicate_counts(
        flatten_list_array(examples["marks"].combine_chunks())[0].reshape(
            len(is_toxic), -1
        )
    )
    sample_weights *= np.where(
        is_toxic, 1, sampling_fractions.get(True, 1) / sampling_fractions.get(False, 1)
    )
    strengths, leak = _fit_noisy_or(
        examples.to_batches()[0], sample_weights, len(features)
    )
    keep_mask = strengths >= _MIN_STRENGTH
    return ToxicityModel(deobfuscator, features[keep_mask], strengths[keep_mask], leak)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` between 0 and 1 and a ``predicted`` label, which is 1 when the score is at least 0.5.

    Null or empty texts have no features and get the minimum score. Every row, including duplicates, is scored
    independently on its full text. Existing columns with these names are overwritten.
    """
    return with_struct_fields(docs, _build_score_column(model))


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Filter out the rows that ``score_toxicity`` predicts to be toxic, leaving the columns unchanged."""
    return docs.where(_build_score_column(model)["predicted"] == 0)


def _build_score_column(model: ToxicityModel) -> Column:
    def score_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        indices, term_weights, offsets = _extract_text_features(
            model.restorer.restore(texts), model.cues
        )
        scores = -np.expm1(
            -model.leak - sums(model.strengths[indices] * term_weights, offsets, float)
        )
        return scores, (scores >= 0.5).astype(np.int32)

    return apply_text_udf(
        score_texts, "score double, predicted int", RESTORE_CHUNK_BYTES
    )


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, sample_rows: int
) -> tuple[DataFrame, dict[bool, float]]:
    """Return a stratified sample of distinct ``text, toxic, draw`` rows and the sampling fraction of each class."""
    valid_labels = labels.select("doc_id", col("toxic").cast("boolean")).dropna()
    doc_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    fractions = {
        toxic: min(1.0, sample_rows / 2 / count)
        for toxic, count in valid_labels.groupBy("toxic").count().collect()
    }
    sample_key = pmod(xxhash64("doc_id"), lit(2**52)) / 2**52
    sampled_labels = doc_labels.where(
        sample_key
        < when(col("toxic"), fractions.get(True, 1)).otherwise(fractions.get(False, 1))
    )
    labelled_docs = docs.select("doc_id", clean_text().alias("text")).join(
        broadcast(sampled_labels.orderBy(sample_key).limit(sample_rows)), "doc_id"
    )
    sample_df = materialize(
        labelled_docs.select("text", "toxic")
        .distinct()
        .withColumn("draw", xxhash64("text", "toxic"))
    )
    # One doc_id can match many texts, so reapply the row limit after the join.
    hash_cutoff = (
        sample_df.select("draw")
        .orderBy("draw")
        .limit(sample_rows)
        .agg(F.max("draw"))
        .first()[0]
    )
    return sample_df.where(col("draw") <= lit(hash_cutoff)), fractions


def _select_candidate_features(
    sample_df: DataFrame, deobfuscator: Deobfuscator
) -> np.ndarray:
    """Return the sorted hashes of features overrepresented in toxic texts, by a log-likelihood ratio test."""

    def count_doc_frequencies(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words, _ = _words(deobfuscator.restore(texts))
        hashes, offsets = _hash_word_features(words.distinct)
        codes, features = pd.factorize(hashes)
        return features, np.bincount(
            _count_distinct_codes(*words.expand(codes, offsets))[0],
            minlength=len(features),
        )

    base_rate = sample_df.agg((count_if("toxic") + 1) / (F.count("*") + 2)).first()[0]
    partial_counts = union_all(
        aggregate_text_chunks(
            class_df, count_doc_frequencies, "cue long, n long", RESTORE_CHUNK_BYTES
        ).withColumn("toxic", lit(label))
        for label, class_df in (
            (False, sample_df.where(~sample_df.toxic)),
            (True, sample_df.where(sample_df.toxic)),
        )
    )
    doc_count = F.sum("n")
    toxic_count = F.sum(col("n") * col("toxic").cast("int"))

    def llr_term(observed: Column, expected_rate: float) -> Column:
        return when(
            observed > 0, observed * log(observed / (doc_count * expected_rate))
        ).otherwise(0)

    llr = when(
        toxic_count > doc_count * base_rate,
        llr_term(toxic_count, base_rate)
        + llr_term(doc_count - toxic_count, 1 - base_rate),
    )
    candidates = (
        partial_counts.groupBy("cue")
        .agg(llr.alias("evidence"))
        .where(col("evidence") >= _MIN_EVIDENCE)
    )
    return np.sort(candidates.select("cue").toArrow()["cue"].to_numpy())


def _words(texts: DictEncodedTexts) -> tuple[DictEncodedTexts, np.ndarray]:
    """Tokenize each text into lowercase runs of letters and return its distinct words with their counts."""
    words = split_words(
        pc.replace_substring_regex(pc.utf8_lower(texts.distinct), r"[^\pL\pM ]", " ")
    )
    codes, counts, offsets = _count_distinct_codes(
        *texts.expand(words.codes, words.offsets)
    )
    return DictEncodedTexts(words.distinct, codes, offsets), counts


def _count_distinct_codes(
    codes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct codes in each list, their counts, and the new list offsets."""
    pairs = np.sort(parent_indices(offsets) << 32 | codes)
    is_first = run_start_mask(pairs)
    return (
        pairs[is_first].astype(np.int32),
        np.diff(np.flatnonzero(is_first), append=len(pairs)),
        lengths_to_offsets(is_first)[offsets],
    )


def _hash_word_features(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of each word's prefix and whole-word features, with per-word offsets."""
    data, offsets = to_utf8_buffers(words)
    data = np.insert(data, offsets[1:], ord(" "))
    lengths = np.diff(offsets) + 1
    positions = concat_ranges(0, lengths)
    offsets = lengths_to_offsets(lengths)
    prefix_sums = lengths_to_offsets(mix64(positions << 8 | data).view(np.int64))
    is_feature = (positions >= _STEM_BYTES - 1) | (data == ord(" "))
    return (prefix_sums[1:] - np.repeat(prefix_sums[offsets[:-1]], lengths))[
        is_feature
    ], lengths_to_offsets(is_feature)[offsets]


def _extract_text_features(
    texts: DictEncodedTexts, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's matches as indices into ``features``, log-scaled term weights, and per-text offsets."""
    words, counts = _words(texts)
    hashes, offsets = _hash_word_features(words.distinct)
    indices = pd.Index(features).get_indexer(hashes)
    word_offsets = lengths_to_offsets(indices >= 0)[offsets]
    matched_indices, text_offsets = words.expand(
        indices[indices >= 0].astype(np.int32), word_offsets
    )
    return (
        matched_indices,
        np.log2(
            1 + np.repeat(counts, np.diff(word_offsets)[words.codes]), dtype=np.float32
        ),
        text_offsets,
    )


def _estimate_near_duplicate_counts(signatures: np.ndarray) -> np.ndarray:
    """Estimate each text's near-duplicate count from its MinHash signature.

    Used to downweight duplicates, which would otherwise make all of their words look predictive.
    """
    _, inverse, counts = np.unique(signatures, return_inverse=True, return_counts=True)
    return np.median(counts[inverse.reshape(signatures.shape)], axis=1)


def _fit_noisy_or(
    examples: pa.RecordBatch, sample_weights: np.ndarray, n_features: int
) -> tuple[np.ndarray, float]:
    """Fit by expectation-maximization, splitting responsibility for each toxic text among its features and the leak."""
    is_toxic = examples["toxic"].to_numpy(False)
    slices = iter_chunk_slices(examples["cues"].value_lengths(), 2**16)
    chunks = [
        (
            rows,
            flatten_list_array(examples["cues"][rows])[0],
            *flatten_list_array(examples["times"][rows]),
        )
        for rows in slices
    ]

    def sum_by_feature(values: np.ndarray) -> np.ndarray:
        return sum(
            np.bincount(
                indices,
                values[rows][parent_indices(offsets)] * term_weights,
                n_features,
            )
            for rows, indices, term_weights, offsets in chunks
        )

    feature_totals = sum_by_feature(sample_weights) + _EVIDENCE_PENALTY
    probs = sum_by_feature(sample_weights * is_toxic) / feature_totals / 2
    leak = 0.01
    for _ in range(_EM_ITERATIONS):
        feature_log_nontoxic = np.log1p(-probs)
        text_log_nontoxic = np.concatenate(
            [
                sums(feature_log_nontoxic[indices] * term_weights, offsets, float)
                for _, indices, term_weights, offsets in chunks
            ]
        )
        responsibility_scale = (
            sample_weights * is_toxic / -np.expm1(np.log1p(-leak) + text_log_nontoxic)
        )
        probs = probs * sum_by_feature(responsibility_scale) / feature_totals
        leak = (leak * responsibility_scale.sum() + 0.5) / (
            sample_weights.sum() + 1 + _EVIDENCE_PENALTY
        )
    return -np.log1p(-probs), float(-np.log1p(-leak))
