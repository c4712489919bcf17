import math
import re
from collections import Counter
from dataclasses import replace
from itertools import product

import numpy as np
import pytest

from tests.llm.texts import SYLLABLES, documents, make_edge_case_rows, generate_text
from vouchmark.llm.jobs import document_languages
from vouchmark.llm.language import (
    LanguageIdModel,
    fit_language_id_model,
    identify_languages,
    make_codewords,
)

TRAINING_ROWS = [
    (doc_id, generate_text(doc_id, 30, lang), lang)
    for lang in SYLLABLES
    for doc_id in range(40)
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_id_model(
        documents(spark, TRAINING_ROWS + make_edge_case_rows(), ["draw", "values"])
    )


def test_predicts_language_of_held_out_documents(spark, medium_dir):
    labeled_df = spark.read.parquet(f"{medium_dir}/documents.parquet")
    held_out = (
        document_languages(spark, medium_dir)
        .where("held_out")
        .join(labeled_df, "doc_id")
        .drop("text")
        .collect()
    )
    assert len(held_out) > 150
    assert np.mean([row.lang_pred == row.lang for row in held_out]) >= 0.98


def test_edge_case_rows_get_well_defined_predictions(spark, model):
    rows = (
        identify_languages(
            documents(spark, make_edge_case_rows(), ["score", "lang_pred"]), model
        )
        .drop("text")
        .collect()
    )
    assert [row.lang_pred for row in rows] == ["und"] * 4 + ["aa"] * 6 + ["und"]
    assert all(
        (row.score == 0) == row.ambiguous == (row.lang_pred == "und") and row.score <= 1
        for row in rows
    )


def test_uses_full_text_and_has_lower_confidence_on_mixed_languages(spark, model):
    prefixed_text = (
        generate_text(1, 2_000, "aa") + " " + generate_text(2, 60_000, "cc").upper() * 8
    )
    texts = [
        prefixed_text,
        generate_text(3, 40, "cc"),
        generate_text(4, 20, "aa") + " " + generate_text(5, 20, "bb"),
    ]
    prefixed, monolingual, mixed = identify_languages(
        documents(spark, enumerate(texts)), model, 0.99
    ).collect()
    assert prefixed.lang_pred == monolingual.lang_pred == "cc"
    assert (monolingual.ambiguous, mixed.ambiguous) == (False, True)


def test_partitioning_does_not_change_the_model(spark):
    model_a, model_b = (
        fit_language_id_model(documents(spark, rows).repartition(3), 60)
        for rows in (TRAINING_ROWS, TRAINING_ROWS[::-1])
    )
    assert np.array_equal(model_a.weights, model_b.weights)


@pytest.mark.parametrize("training, expected", [([], "und"), (TRAINING_ROWS[:5], "aa")])
def test_predicts_when_trained_on_zero_or_one_language(spark, training, expected):
    fitted = fit_language_id_model(documents(spark, training))
    assert (
        identify_languages(documents(spark, [(1, "word")]), fitted).first().lang_pred
        == expected
    )
    assert identify_languages(documents(spark, []), fitted).collect() == []


@pytest.mark.parametrize("languages", [4, 6, 40])
def test_decoding_corrects_single_bit_error(languages):
    codewords = make_codewords(languages)
    decoder = LanguageIdModel(
        [], codewords, np.zeros(0), np.full(codewords.shape, 1 / codewords.shape[1])
    )
    for flip in 1 - 2 * np.eye(codewords.shape[1]):
        assert decoder.decode(5.0 * codewords * flip).argmax(axis=1).tolist() == list(
            range(languages)
        )
    assert np.allclose(decoder.decode(np.zeros((1, codewords.shape[1]))), 1 / languages)


def test_unseen_scripts_are_ambiguous(spark):
    latin_model = fit_language_id_model(
        documents(spark, [row for row in TRAINING_ROWS if row[2] != "cc"])
    )
    texts = [
        "Сегодня хорошая погода, пойдём гулять. " * 5,
        "今天天气很好，我们去公园散步吧。" * 5,
    ]
    texts.append(f"{generate_text(1)} 北京")
    actual = identify_languages(
        documents(spark, enumerate(texts)), latin_model
    ).collect()
    assert [row.ambiguous for row in actual] == [True, True, False]


def test_breaks_language_ties_alphabetically(spark, model):
    actual = identify_languages(
        documents(spark, [(1, "word")]), replace(model, weights=0 * model.weights)
    ).first()
    assert (actual.lang_pred, actual.ambiguous) == ("aa", True)


def test_predictions_match_reference_implementation(spark, model):
    def reference_predict(text):
        data = b"   " + re.sub(rb"[^a-z\x80-\xff]", b" ", text.lower().encode())
        ngrams = (
            int.from_bytes((data + b"  ")[i : i + n])
            for i in range(len(data))
            for n in (1, 2, 3)
        )
        counts = Counter(ngram * 0x9E3779B1 % 2**32 >> 20 for ngram in ngrams)
        norm = math.hypot(*map(math.log1p, counts.values()))
        scores = sum(
            math.log1p(count) / norm * model.weights[bucket]
            for bucket, count in counts.items()
        )
        likelihoods = [
            math.exp(
                -2
                * sum(
                    w * math.log1p(math.exp(-bit * s))
                    for w, bit, s in zip(bit_weights, codeword, scores)
                )
            )
            for bit_weights, codeword in zip(model.trust, model.codewords)
        ]
        return model.languages[likelihoods.index(max(likelihoods))], pytest.approx(
            max(likelihoods) / sum(likelihoods), rel=1e-5
        )

    cases = product((1, 9), SYLLABLES, SYLLABLES)
    texts = [
        f"{generate_text(n, n, lang_a)}, {generate_text(n, 4, lang_b).upper()}!"
        for n, lang_a, lang_b in cases
    ]
    actual = identify_languages(documents(spark, enumerate(texts)), model).collect()
    assert [(row.lang_pred, row.score) for row in actual] == list(
        map(reference_predict, texts)
    )
