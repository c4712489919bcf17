"""Language identification using error-correcting output codes (ECOC).

Each language is assigned a codeword of +1 and -1 bits. One binary classifier per bit is trained on hashed byte n-grams
of the full text. Loss-weighted decoding (Escalera, Pujol and Radeva, 2010) then selects the nearest codeword, weighting
each bit by its training accuracy for that language, so a few misclassified bits don't change the prediction.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, create_map, lit, pmod, xxhash64

from vouchmark.llm.arrays import make_byte_mask, parent_indices, to_utf8_buffers
from vouchmark.llm.corpus import apply_text_udf, with_struct_fields

UNDETERMINED = "und"

_MAX_NGRAM_ORDER = 3
_BUCKET_BITS = 12
_NUM_BUCKETS = 2**_BUCKET_BITS
_CHUNK_ROWS = 128
_SPARSE_DTYPE = np.dtype([("bucket", "<u2"), ("value", "<f4")])
# Maps non-letter ASCII characters to a space.
_NORMALIZATION_TABLE = np.where(
    make_byte_mask(bytes([*range(97, 123), *range(128, 256)])), np.arange(256), 32
).astype(np.uint32)
# UTF-8 lead bytes of letters, by script: Latin, Greek, Cyrillic, Armenian, Hebrew, Arabic, Indic and
# Thai, Georgian and Ethiopic, kana, Han, Hangul.
_SCRIPT_LEAD_BYTES = (
    [*range(65, 91), *range(97, 123), *range(0xC3, 0xCA)],
    *(
        range(0xCE, 0xD0),
        range(0xD0, 0xD4),
        range(0xD4, 0xD7),
        [0xD7],
        range(0xD8, 0xE0),
        [0xE0],
    ),
    *([0xE1], [0xE3], range(0xE4, 0xEA), range(0xEA, 0xEE)),
)
_SCRIPT_MASKS = np.stack(
    [make_byte_mask(bytes(lead_bytes)) for lead_bytes in _SCRIPT_LEAD_BYTES], axis=1
).astype(float)
_MIN_SCRIPT_SHARE = 0.05
_EPOCHS = 20
_BATCH_ROWS = 64
_LEARNING_RATE = 1.0
_MIN_STEPS = 300


@dataclass(frozen=True)
class LanguageIdModel:
    """A fitted ECOC language classifier.

    ``codewords`` and ``trust`` (the decoding weights) have shape (languages, bits), and ``weights`` has shape
    (buckets, bits). ``scripts`` is a mask of the scripts used by at least one of the languages.
    """

    languages: list[str]
    codewords: np.ndarray
    weights: np.ndarray
    trust: np.ndarray
    scripts: np.ndarray = field(
        default_factory=lambda: np.ones(len(_SCRIPT_LEAD_BYTES), bool)
    )

    def distances(self, bit_scores: np.ndarray) -> np.ndarray:
        """Return the weighted logistic loss between the bit scores and each language's codeword."""
        loss_if_set = np.logaddexp(0, -bit_scores)
        loss_if_clear = np.logaddexp(0, bit_scores)
        is_set = self.codewords > 0
        return (
            loss_if_set @ (self.trust * is_set).T
            + loss_if_clear @ (self.trust * ~is_set).T
        )

    def decode(self, bit_scores: np.ndarray) -> np.ndarray:
        """Return the probability of each language."""
        distances = self.distances(bit_scores)
        # Codewords differ in about half their bits, so twice the difference in distance approximates the log-odds.
        odds = np.exp(2 * (distances.min(axis=1, keepdims=True) - distances))
        return odds / odds.sum(axis=1, keepdims=True)


def fit_language_id_model(
    labelled_df: DataFrame, sample_rows: int = 6_000
) -> LanguageIdModel:
    """Train on ``text`` and ``lang``, using at most ``sample_rows`` distinct texts, balanced across languages.

    Rows with no language or no letters are ignored. Sampling is based on text hashes, so the model is
    independent of row order and partitioning.
    """
    features = apply_text_udf(
        _vectorize_sparse, "vector binary, scripts binary", chunk_rows=_CHUNK_ROWS
    )
    sample_df = with_struct_fields(
        _sample_training_rows(labelled_df, sample_rows), features
    )
    rows = sorted(sample_df.select("draw", "lang", "vector", "scripts").collect())
    if not rows:
        return LanguageIdModel(
            [UNDETERMINED], np.ones((1, 0)), np.ones((_NUM_BUCKETS, 0)), np.ones((1, 0))
        )
    languages, labels = np.unique([row.lang for row in rows], return_inverse=True)
    vectors = [np.frombuffer(row.vector, _SPARSE_DTYPE) for row in rows]

    codewords = make_codewords(len(languages))
    weights = _fit_bit_classifiers(vectors, codewords[labels])
    is_correct = (
        np.stack([vector["value"] @ weights[vector["bucket"]] for vector in vectors])
        * codewords[labels]
        > 0
    )
    bit_weights = np.stack(
        [is_correct[labels == label].sum(axis=0) + 1 for label in range(len(languages))]
    )
    # A language uses a script if the script's mean share of that language's texts is at least _MIN_SCRIPT_SHARE.
    shares = np.stack([np.frombuffer(row.scripts, np.uint8) for row in rows])
    max_shares = (
        np.max(
            [shares[labels == label].mean(axis=0) for label in range(len(languages))],
            axis=0,
        )
        / 255
    )
    bit_weights = bit_weights / bit_weights.sum(axis=1, keepdims=True)
    return LanguageIdModel(
        languages.tolist(),
        codewords,
        weights.astype(float),
        bit_weights,
        max_shares >= _MIN_SCRIPT_SHARE,
    )


def identify_languages(
    docs: DataFrame, model: LanguageIdModel, min_margin: float = 0.1
) -> DataFrame:
    """Add ``lang_pred``, its probability ``score``, its ``margin`` over the runner-up, and an ``ambiguous`` flag.

    A prediction is ambiguous if the margin is below ``min_margin``, if the nearest codeword is no closer than chance,
    or if most of the text is in scripts that none of the languages uses, where the bit scores are meaningless.

    Null texts and texts with no letters are ambiguous and get ``und`` with score 0. A model fitted on no data also
    predicts ``und`` for all other texts, but doesn't flag them as ambiguous. Ties are broken by language name. Each
    row, including duplicates, is classified independently on its full text. Existing output columns are overwritten.
    """
    return with_struct_fields(docs, _predict_language(model, min_margin))


def drop_unidentified(
    docs: DataFrame, model: LanguageIdModel, min_margin: float = 0.1
) -> DataFrame:
    """Drop the rows that ``identify_languages`` flags as ambiguous, leaving the schema unchanged."""
    return docs.where(~_predict_language(model, min_margin)["ambiguous"])


def make_codewords(n_languages: int) -> np.ndarray:
    """Build an exhaustive code for up to six languages, or else the best-separated of 50 random codes."""
    if n_languages <= 6:
        return 1 - 2 * (
            np.arange(1, 2 ** (n_languages - 1)) >> np.arange(n_languages)[:, None] & 1
        )
    codes = np.random.default_rng(0).choice(
        [-1, 1], (50, n_languages, math.ceil(10 * math.log2(n_languages)))
    )
    best_code = min(
        codes, key=lambda code: np.triu(code @ code.T + code.shape[1], 1).max()
    )
    return best_code[:, np.abs(best_code.sum(axis=0)) < n_languages]


def _predict_language(model: LanguageIdModel, min_margin: float) -> Column:
    languages = np.array(model.languages, object)

    def predict_batch(texts: pa.Array) -> tuple:
        bit_scores = _vectorize(texts) @ model.weights
        probs = model.decode(bit_scores)
        probs *= pc.match_substring_regex(texts, r"\pL").to_numpy(False)[:, None]
        second, best = np.sort(np.pad(probs, ((0, 0), (1, 0))), axis=1)[:, -2:].T
        predicted = np.where(best > 0, languages[probs.argmax(axis=1)], UNDETERMINED)
        is_outlier = model.distances(bit_scores).min(axis=1) >= math.log(2)
        is_unknown_script = _script_shares(texts) @ ~model.scripts > 0.5
        return (
            predicted,
            best,
            best - second,
            (best == 0) | (best - second < min_margin) | is_outlier | is_unknown_script,
        )

    schema = "lang_pred string, score double, margin double, ambiguous boolean"
    return apply_text_udf(predict_batch, schema, chunk_rows=_CHUNK_ROWS)


def _sample_training_rows(labelled_df: DataFrame, sample_rows: int) -> DataFrame:
    df = labelled_df.select(col("lang").cast("string"), "text").where(
        col("lang") != UNDETERMINED
    )
    counts = df.groupBy("lang").count().limit(sample_rows + 1).collect()
    if len(counts) > sample_rows:
        raise ValueError(f"A sample of {sample_rows} rows can't hold every language.")
    fractions = create_map(
        *(
            lit(x)
            for lang, count in counts
            for x in (lang, sample_rows / len(counts) / count)
        )
    )
    hashed_df = df.withColumn("draw", pmod(xxhash64("text"), lit(2**52)) / 2**52)
    sample_df = hashed_df.where(
        (col("draw") < fractions.cast("map<string,double>")[col("lang")])
        & df.text.rlike(r"\p{L}")
    )
    return sample_df.distinct().orderBy("draw", "lang").limit(sample_rows)


def _vectorize(texts: pa.Array) -> np.ndarray:
    """Return L2-normalized hashed n-gram counts per text, log-scaled so that repeated words don't dominate."""
    padding = pa.scalar(" " * _MAX_NGRAM_ORDER, texts.type)
    data, offsets = to_utf8_buffers(
        pc.binary_join_element_wise(
            padding, pc.utf8_lower(texts), pa.scalar("", texts.type)
        )
    )
    normalized = _NORMALIZATION_TABLE[np.append(data, data[:_MAX_NGRAM_ORDER])]
    row_offsets = parent_indices(offsets) * _NUM_BUCKETS
    ngrams = np.zeros(len(data), np.uint32)
    counts = 0
    for order in range(_MAX_NGRAM_ORDER):
        ngrams = ngrams << 8 | normalized[order : order + len(data)]
        buckets = (ngrams * np.uint32(0x9E3779B1)) >> (32 - _BUCKET_BITS)
        counts = counts + np.bincount(
            row_offsets + buckets, minlength=len(texts) * _NUM_BUCKETS
        )
    vectors = np.log1p(counts.reshape(-1, _NUM_BUCKETS), dtype=np.float32)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _vectorize_sparse(texts: pa.Array) -> list[list[bytes]]:
    entries = (
        (np.flatnonzero(vector), vector[vector > 0]) for vector in _vectorize(texts)
    )
    script_shares = np.rint(255 * _script_shares(texts)).astype(np.uint8)
    return [
        [np.rec.fromarrays(entry, _SPARSE_DTYPE).tobytes() for entry in entries],
        list(map(bytes, script_shares)),
    ]


def _script_shares(texts: pa.Array) -> np.ndarray:
    """Return the fraction of each text's letters that belong to each script."""
    data, offsets = to_utf8_buffers(texts)
    counts = (
        np.stack(
            [
                np.bincount(data[start:stop], minlength=256)
                for start, stop in pairwise(offsets)
            ]
        )
        @ _SCRIPT_MASKS
    )
    return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)


def _fit_bit_classifiers(vectors: list[np.ndarray], bits: np.ndarray) -> np.ndarray:
    """Fit one logistic regression per column of ``bits``, all together, using mini-batch AdaGrad."""
    weights = np.zeros((_NUM_BUCKETS, bits.shape[1]), np.float32)
    grad_sq_sum = np.full_like(weights, 1e-6)
    targets = (bits > 0).astype(np.float32)
    rng = np.random.default_rng(0)
    for _ in range(max(_MIN_STEPS, _EPOCHS * len(vectors) // _BATCH_ROWS)):
        indices = rng.integers(len(vectors), size=_BATCH_ROWS)
        batch = np.zeros((_BATCH_ROWS, _NUM_BUCKETS), np.float32)
        for dense_row, i in zip(batch, indices):
            dense_row[vectors[i]["bucket"]] = vectors[i]["value"]
        gradient = (
            batch.T
            @ ((1 + np.tanh(batch @ weights / 2)) / 2 - targets[indices])
            / _BATCH_ROWS
        )
        grad_sq_sum += gradient**2
        weights -= _LEARNING_RATE * gradient / np.sqrt(grad_sq_sum)
    return weights
