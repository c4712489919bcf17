import math
import random
from collections import Counter, defaultdict
from dataclasses import replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from tests.compare import assert_same_rows
from tests.llm.texts import documents, make_edge_case_rows, generate_text
from vouchmark.llm import routing, seating
from vouchmark.llm.arrays import mix64
from vouchmark.llm.bigram_shards import plan_shard_layout
from vouchmark.llm.jobs import document_perplexity
from vouchmark.llm.language_model import PitmanYorConfig, score_documents
from vouchmark.llm.packed_columns import HASH_RANGE
from vouchmark.llm.routing import Router
from vouchmark.llm.seating import RestaurantParams


def tokens(text):
    return [*(text or "").encode().lower().split(), "end"]


def exact_table_count_distribution(
    restaurant, num_customers, other_tables, parent_prob, gain
):
    """Compute the exact conditional distribution of the table count using the Chinese restaurant process recurrence."""
    log_weights = np.zeros(1)
    for seated in range(1, num_customers):
        tables = np.arange(1, seated + 1)
        log_existing = log_weights + np.log(seated - restaurant.discount * tables)
        new_table_weight = (
            restaurant.strength + restaurant.discount * (other_tables + tables)
        ) * (parent_prob + gain * tables)
        log_weights = np.logaddexp(
            np.append(log_existing, -np.inf),
            np.append(-np.inf, log_weights + np.log(new_table_weight)),
        )
    return np.exp(log_weights - np.logaddexp.reduce(log_weights))


@pytest.mark.parametrize("customers", [2, 9, 64, 65, 2_048, 2_049, 3_000])
def test_resampled_table_counts_follow_exact_conditional(customers):
    restaurant = RestaurantParams(0.8, 5.0)
    given = (900, 0.02, 1e-5)
    num_samples = 5_000
    samples = restaurant.reseat(
        np.full(num_samples, customers), *given, mix64(np.arange(num_samples))
    )
    tables = np.arange(1, customers + 1)
    probs = exact_table_count_distribution(restaurant, customers, *given)
    mean = tables @ probs
    assert samples.mean() == pytest.approx(mean, rel=0.03)
    assert samples.std() == pytest.approx(
        math.sqrt((tables - mean) ** 2 @ probs), rel=0.15
    )


def test_counts_are_exact_and_results_are_independent_of_partitioning(spark):
    skewed_rows = [
        (doc_id, f"Of THE of the {generate_text(doc_id, 20)} of the")
        for doc_id in range(300)
    ]
    rows = skewed_rows + make_edge_case_rows() + [(7_000, "never seen before")]
    docs = documents(spark, rows, ["document", "score", "shard"])
    held_out = col("doc_id") % 7 == 0
    actual = score_documents(docs, held_out).collect()
    assert_same_rows(
        score_documents(docs.repartition(5), held_out, shard_tokens=3_000).collect(),
        actual,
    )

    held_out_mask = [row[0] is not None and row[0] % 7 == 0 for row in rows]
    counts = Counter(
        token
        for row, is_held_out in zip(rows, held_out_mask)
        if not is_held_out
        for token in tokens(row[1])
    )
    expected = []
    for row, is_held_out in zip(rows, held_out_mask):
        token_counts = [counts[token] for token in tokens(row[1])]
        base_score = math.fsum(
            math.log10((count + 1) / (counts.total() + len(counts) + 1))
            for count in token_counts
        )
        expected.append(
            (
                row[0],
                is_held_out,
                len(token_counts),
                sum(map(bool, token_counts)),
                counts.total(),
                base_score,
            )
        )
    assert_same_rows([row[:6] for row in actual], expected)
    assert all(
        row.score < 0
        and row.perplexity == pytest.approx(10 ** (-row.score / row.n_tokens))
        for row in actual
    )


def test_scores_match_closed_form_when_seating_is_deterministic(spark):
    config = PitmanYorConfig(
        contexts=RestaurantParams(0.5, 1.0), root=RestaurantParams(0.25, 2.0)
    )
    docs = documents(spark, [(1, "a b"), (2, "b new")])
    scores = dict(
        score_documents(docs, col("doc_id") == 2, config)
        .select("doc_id", "score")
        .collect()
    )
    # The root has three token types with one table each, and a uniform base over four. Each context is observed once.
    unknown_prob = (2 + 0.25 * 3) / 4 / (2 + 3)
    known_prob = unknown_prob + (1 - 0.25) / (2 + 3)
    backoff_weight = (1 + 0.5) / (1 + 1)
    assert 3 * known_prob + unknown_prob == pytest.approx(1)
    assert scores[1] == pytest.approx(
        3 * math.log10(0.5 / 2 + backoff_weight * known_prob)
    )
    assert scores[2] == pytest.approx(
        math.log10(
            backoff_weight * known_prob * backoff_weight * unknown_prob * known_prob
        )
    )


def test_held_out_likelihood_beats_unigram_baseline(spark, medium_dir):
    totals = (
        document_perplexity(spark, medium_dir)
        .where("held_out")
        .groupBy()
        .sum("score", "base_score")
        .first()
    )
    assert totals[0] > 0.97 * totals[1]


def test_empty_training_set_and_empty_input(spark):
    [row] = score_documents(
        documents(spark, [(1, "a b")]), held_out=lit(True)
    ).collect()
    assert row == (1, True, 3, 0, 0, 0.0, 0.0, 1.0)
    assert score_documents(documents(spark, [])).collect() == []


@pytest.mark.parametrize("discount", [0.1, 0.7, 0.85, 0.95])
@pytest.mark.parametrize(
    "given",
    [
        (0, 1e-7, 1e-9),
        (900, 0.02, 1e-5),
        (1e4, 1e-4, 1e-4),
        (0, 0.99, 0),
        (1e9, 0.05, 0),
    ],
)
def test_integral_approximation_matches_exact_recurrence(monkeypatch, discount, given):
    restaurant = RestaurantParams(discount, 20.0)
    captured = []
    original_fn = seating._odds_of_many
    monkeypatch.setattr(
        seating,
        "_odds_of_many",
        lambda *args: captured.append(original_fn(*args)) or captured[-1],
    )
    restaurant.reseat(np.array([2_048, 2_049]), *given, mix64(np.arange(2)))
    [(min_tables, log_weights)] = captured
    errors = exact_table_count_distribution(restaurant, 2_049, *given)
    errors[min_tables - 1 :][: len(log_weights)] -= np.exp(
        log_weights - np.logaddexp.reduce(log_weights)
    )
    assert np.abs(errors).sum() < 1e-6


def test_table_count_scales_linearly_for_very_large_counts():
    customers = np.array([10**9, 10**12])
    small_count, large_count = RestaurantParams(0.85, 20.0).reseat(
        customers, customers / 100, 0.02, 0.0, mix64(np.arange(2))
    )
    assert large_count == pytest.approx(1_000 * small_count, rel=0.01)


def reference_gibbs_scores(training_texts, texts, config, sweeps):
    """Score texts with a textbook Gibbs sampler that tracks table sizes per context and word. Context None is the root."""
    rng = random.Random(0)
    tables = defaultdict(lambda: defaultdict(list))
    base_prob = 1 / (
        len({token for text in training_texts for token in tokens(text)}) + 1
    )

    def get_table_weights(context, word):
        """Return the weights of the word's existing tables and of a new table, plus the normalizer over all words."""
        params = config.contexts if context else config.root
        sizes = sum(tables[context].values(), [])
        new_table_weight = (params.strength + params.discount * len(sizes)) * (
            predict_prob(None, word) if context else base_prob
        )
        return [size - params.discount for size in tables[context][word]] + [
            new_table_weight
        ], params.strength + sum(sizes)

    def predict_prob(context, word):
        table_weights, total = get_table_weights(context, word)
        return sum(table_weights) / total

    def update_seating(context, word, delta):
        sizes = tables[context][word]
        weights = get_table_weights(context, word)[0] if delta > 0 else sizes
        [table], prev_table_count = rng.choices(range(len(weights)), weights), len(
            sizes
        )
        sizes[table : table + 1] = filter(None, [sum(sizes[table : table + 1]) + delta])
        if context and len(sizes) != prev_table_count:
            update_seating(None, word, delta)

    def get_bigrams(text):
        return list(pairwise(["end", *tokens(text)]))

    training_bigrams = [
        bigram for text in training_texts for bigram in get_bigrams(text)
    ]
    mean_probs = Counter()
    for sweep in range(-20, sweeps):
        for bigram in training_bigrams:
            for delta in (1,) if sweep == -20 else (-1, 1):
                update_seating(*bigram, delta)
        mean_probs.update(
            {
                bigram: (sweep >= 0) * predict_prob(*bigram) / sweeps
                for text in texts
                for bigram in get_bigrams(text)
            }
        )
    return [
        sum(math.log10(mean_probs[bigram]) for bigram in get_bigrams(text))
        for text in texts
    ]


def test_sampled_scores_match_reference_gibbs_sampler(spark):
    rng = random.Random(1)
    config = PitmanYorConfig(
        RestaurantParams(0.6, 2.0), RestaurantParams(0.5, 1.0), burn_in=2, samples=6
    )
    phrases = ["a b", "a b", "a b c", "c d e", "d e", "b f g", "h", "i j", "e a"]
    texts = [" ".join(rng.choices(phrases, k=8)) for _ in range(30)] + [
        "j i h g f e d c b a",
        "a new b word",
    ]
    actual = sorted(
        score_documents(
            documents(spark, enumerate(texts)), col("doc_id") >= 26, config
        ).collect()
    )
    expected = reference_gibbs_scores(texts[:26], texts, config, sweeps=200)
    assert [row.score for row in actual] == pytest.approx(expected, rel=0.025)


@pytest.mark.parametrize("max_fan_out", [3, 512])
def test_router_delivers_all_entries_in_order_for_any_hop_count(
    monkeypatch, max_fan_out
):
    monkeypatch.setattr(routing, "MAX_FAN_OUT", max_fan_out)
    rng, router = np.random.default_rng(0), Router(40)
    values = [0, 7, 2**40, HASH_RANGE - 1, HASH_RANGE, 2**63 - 1]
    sent = {
        n
        * 1_003: (
            rng.integers(50, size=200),
            rng.choice(values, 200),
            np.arange(200) // 90,
        )
        for n in range(45)
    }

    def group_by_destination(messages):
        grouped = defaultdict(list)
        for destination, payload in messages:
            grouped[destination].append(pa.scalar(payload))
        return grouped

    inboxes = group_by_destination(
        message
        for sender, columns in sent.items()
        for message in router.send(sender, *columns)
    )
    for hop in range(2, router.hops + 1):
        inboxes = group_by_destination(
            message
            for payloads in inboxes.values()
            for message in router.relay(payloads[::-1], hop)
        )
    actual = [
        (recipient, *entry)
        for recipient in sorted(inboxes)
        for entry in zip(*router.receive(inboxes[recipient]))
    ]
    entries = [
        (recipient, sender, *rest)
        for sender, columns in sent.items()
        for recipient, *rest in zip(*columns)
    ]
    assert actual == sorted(entries, key=lambda entry: entry[:2])


def test_shuffle_bytes_per_chunk_stay_bounded_as_shard_count_grows(spark, data_root):
    docs = spark.read.parquet(str(data_root / "sf0.1/documents.parquet"))
    layout = plan_shard_layout(docs, 10**6)
    texts = docs.limit(3_000).toArrow()["text"].combine_chunks()

    def get_payload_sizes(num_shards):
        bigrams, _ = replace(layout, shards=num_shards).deal(
            texts, np.ones(len(texts), bool)
        )
        return [len(payload) for _, payload in Router(num_shards).send(0, *bigrams)]

    assert (
        sum(get_payload_sizes(100_000)) < 1.4 * sum(get_payload_sizes(64))
        and len(get_payload_sizes(100_000)) <= 317
    )
