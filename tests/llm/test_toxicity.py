"""The insults and their obfuscated forms are synthetic test data."""

import math
import re
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.texts import documents, make_edge_case_rows, generate_text
from tests.rows import create_df
from vouchmark.llm import deobfuscation, toxicity
from vouchmark.llm.deobfuscation import (
    NoisyChannel,
    Deobfuscator,
    fit_deobfuscator,
    join_spans,
    deobfuscate_texts,
)
from vouchmark.llm.jobs import document_toxicity
from vouchmark.llm.toxicity import fit_toxicity, score_toxicity

LABELS_SCHEMA = "doc_id bigint, toxic int"
INSULTS = ("nitwit", "dullard", "blockhead")
OBFUSCATED_INSULTS = {
    "n1tw!t": "nitwit",
    "bl0ckh3@d": "blockhead",
    "du11ard": "dullard",
    "n i t w i t": "nitwit",
    "D.U.L.L.A.R.D.": "DULLARD.",
    "niiiitwiiiiiiit": "nitwit",
    "dulllllard": "dullard",
    "block​head": "blockhead",
    "b-l-0-c-k-h-3-4-d": "blockhead",
    "n. i. t. w. i. t": "nitwit",
    "d - u - l - l - a - r - d": "dullard",
    "n  i  t  w  1  t": "nitwit",
    "n ~~ i.t  w _ i...t": "nitwit",
}


@pytest.fixture(scope="module")
def model(spark):
    clean = [(doc_id, generate_text(doc_id)) for doc_id in range(200)]
    toxic = [
        (
            doc_id,
            f"{generate_text(doc_id, 30)} {INSULTS[doc_id % 3]} {generate_text(-doc_id, 30)}",
        )
        for doc_id in range(200, 260)
    ]
    near_duplicates = [
        (
            doc_id,
            f"{generate_text('copied')} teapot {generate_text('too')} nitwit {doc_id}",
        )
        for doc_id in range(260, 300)
    ]
    docs_df = documents(
        spark,
        clean + toxic + near_duplicates + make_edge_case_rows(),
        ["toxic", "cues"],
    )
    labels = [(doc_id, int(doc_id >= 200)) for doc_id in range(300)] + [
        (None, 1),
        (9001, 0),
        (9006, None),
        (200, 0),
    ]
    return fit_toxicity(
        docs_df, create_df(spark, labels, LABELS_SCHEMA), fit_deobfuscator(docs_df)
    )


def test_deobfuscates_insults_and_leaves_plain_text_unchanged(spark, model):
    plain = [
        generate_text("plain"),
        "Kato, 2024: 3.50 € (mira)!\n\n🙂",
        "x7" * 3_000 + " ",
    ]
    texts = (
        [f"kato {obfuscated} mira" for obfuscated in OBFUSCATED_INSULTS]
        + plain[:2]
        + [None, plain[2] + "n1twit"]
    )
    actual = [
        row.restored
        for row in deobfuscate_texts(
            documents(spark, enumerate(texts)), model.restorer
        ).collect()
    ]
    assert actual[:-1] == [
        f"kato {word} mira" for word in OBFUSCATED_INSULTS.values()
    ] + plain[:2] + [""]
    assert actual[-1].endswith(" nitwit")


@pytest.mark.parametrize(
    "span", ["n1tw!t", "k 4 t 0", "m!!r@", "$$uu.n3", "k. 4. t - 0"]
)
def test_viterbi_finds_minimum_cost_path(model, span):
    deobfuscator = model.restorer
    lattice = deobfuscator._lattice(*deobfuscation._to_code_points(pa.array([span])))

    def compute_path_cost(path):
        total = sum(lattice.costs[i, candidate] for i, candidate in enumerate(path))
        context = 0
        for symbol in [
            int(lattice.symbols[i, candidate]) for i, candidate in enumerate(path)
        ] + [0]:
            if symbol >= 0:
                total += deobfuscator.spelling_costs[context * 32 + symbol]
                context = (context * 32 + symbol) % 32**3 if symbol else 0
        return total

    min_cost = min(
        map(
            compute_path_cost,
            product(*(np.flatnonzero(np.isfinite(costs)) for costs in lattice.costs)),
        )
    )
    assert compute_path_cost(
        deobfuscator._viterbi(lattice, np.array([0]), lattice.offsets[1:])
    ) == pytest.approx(min_cost, rel=1e-5)


def test_detects_single_obfuscated_insult_even_at_end_of_long_text(spark, model):
    texts = [
        f"{generate_text(obfuscated)} {obfuscated}" for obfuscated in OBFUSCATED_INSULTS
    ] + [f"{generate_text('long', 60_000)} N1TW1T!!"]
    assert {
        row.predicted
        for row in score_toxicity(documents(spark, enumerate(texts)), model).collect()
    } == {1}


def test_edge_case_rows_and_benign_words_from_near_duplicates_are_not_flagged(
    spark, model
):
    rows = make_edge_case_rows() + [(1, "a teapot")]
    actual = score_toxicity(
        documents(spark, rows, ["score", "predicted"]), model
    ).collect()
    assert [row.predicted for row in actual] == [0] * len(rows)
    assert 0 <= actual[0].score == actual[1].score == min(row.score for row in actual)


def test_model_fitted_on_empty_tables_flags_nothing(spark):
    empty_df = documents(spark, [])
    untrained_model = fit_toxicity(
        empty_df, create_df(spark, [], LABELS_SCHEMA), fit_deobfuscator(empty_df)
    )
    assert (
        score_toxicity(documents(spark, [(1, "n1twit")]), untrained_model)
        .first()
        .predicted
        == 0
    )
    assert score_toxicity(empty_df, untrained_model).collect() == []


def test_predicts_held_out_labels(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scored_df = document_toxicity(spark, data_dir).join(
        spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id"
    )
    rows = scored_df.where("held_out").collect()
    assert np.mean([row.predicted for row in rows if row.toxic]) > 0.85
    assert np.mean([row.predicted for row in rows if not row.toxic]) < 0.015


def restored(deobfuscator, texts):
    return join_spans(deobfuscator.restore(pa.array(texts))).to_pylist()


def test_deobfuscation_is_independent_of_offset_within_span(model):
    offsets = [*range(240, 260), *range(2_030, 2_050), *range(4_080, 4_100)]
    for obfuscated in ("b-l-0-c-k-h-3-4-d", "niiiitw!t", "du11ard"):
        [baseline] = restored(model.restorer, [f"={obfuscated}="])
        actual = restored(
            model.restorer, ["=" * offset + f"{obfuscated}=" for offset in offsets]
        )
        assert (
            actual == ["=" * (offset - 1) + baseline for offset in offsets]
            and baseline.strip("=") in INSULTS
        )


def test_long_and_short_span_decoding_agree(model, monkeypatch):
    rng = np.random.default_rng(0)
    texts = [
        "".join(rng.choice(list("kkaaAtoi1!04$  ..-é"), size)) for size in range(200)
    ] + ["o" * 300_000]
    short_span_results = restored(model.restorer, texts[:-1])
    monkeypatch.setattr(deobfuscation, "_SHORT_SPAN", 1)
    assert restored(model.restorer, texts)[:-1] == short_span_results


def test_tied_costs_leave_text_unchanged():
    zero_cost_deobfuscator = Deobfuscator(
        np.zeros(32**4, np.float32), NoisyChannel(*[0] * 7)
    )
    texts = [*OBFUSCATED_INSULTS, "n.1." * 200]
    assert restored(zero_cost_deobfuscator, texts) == texts


def test_scores_match_reference_noisy_or(spark, model):
    feature_probs = dict(zip(model.cues.tolist(), -np.expm1(-model.strengths)))

    def compute_expected_score(text):
        non_toxic_prob = math.exp(-model.leak)
        for word, count in Counter(re.findall(r"[^\W\d_]+", text.lower())).items():
            for feature in toxicity._hash_word_features(pa.array([word]))[0].tolist():
                non_toxic_prob *= (1 - feature_probs.get(feature, 0)) ** math.log2(
                    1 + count
                )
        return pytest.approx(1 - non_toxic_prob)

    texts = [
        "",
        generate_text(1),
        "Nitwits!",
        "dull " * 2,
        "dull " * 3,
        "dull " * 40,
        f"{generate_text(2)} bl0cks, nitwit",
    ]
    scores = [
        row.score
        for row in score_toxicity(documents(spark, enumerate(texts)), model).collect()
    ]
    assert (
        scores == list(map(compute_expected_score, restored(model.restorer, texts)))
        and scores[3] < scores[4] < scores[5]
    )


def test_two_letter_word_can_be_learned_as_feature(spark, model):
    docs_df = documents(
        spark,
        [
            (doc_id, generate_text(doc_id) + " qx" * (doc_id < 30))
            for doc_id in range(120)
        ],
    )
    labels_df = create_df(
        spark, [(doc_id, int(doc_id < 30)) for doc_id in range(5, 115)], LABELS_SCHEMA
    )
    flagged = (
        score_toxicity(docs_df, fit_toxicity(docs_df, labels_df, model.restorer))
        .where("predicted = 1")
        .collect()
    )
    assert sorted(row.doc_id for row in flagged) == list(range(30))
