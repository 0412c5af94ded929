"""Test the log-bilinear model and document scoring on a synthetic language with a simple grammar."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from shelfdrift.llm import lm_scoring
from shelfdrift.llm.lm_scoring import (
    END_TOKEN,
    LanguageModel,
    fit_language_model,
    score_documents,
)
from shelfdrift.llm.log_bilinear import (
    NOISE_SAMPLES,
    TOKENS_PER_NOISE_DRAW,
    LogBilinear,
    Normalisers,
)
from tests.llm.corpus import documents, edge_case_rows, split_words


def random_sentence(rng: random.Random) -> str:
    """Generate a sentence from a Markov chain in which each word has two possible successors."""
    word_ids = [rng.randrange(30)]
    for _ in range(200):
        word_ids.append((7 * word_ids[-1] + rng.randrange(2)) % 30)
    return " ".join(f"W{word_id}" for word_id in word_ids)


def random_network() -> LogBilinear:
    size = len(LogBilinear.initial(np.full(6, 1 / 6), 2, 3, seed=0).parameters)
    return LogBilinear(np.random.default_rng(0).normal(size=size), 6, 2, 3)


@pytest.fixture(scope="module")
def training() -> list[tuple]:
    rng = random.Random(0)
    return (
        [(n, random_sentence(rng)) for n in range(600)]
        + edge_case_rows(rng)
        + [(0, "x" * 500)]
    )


@pytest.fixture(scope="module")
def model(spark, training):
    return fit_language_model(
        documents(spark, training), classes=128, broadcast_tokens=100
    )


def test_probabilities_sum_to_one_per_context():
    contexts = np.repeat([[0, 0], [5, 1], [1, 5]], 6, axis=0)
    log_probs = random_network().log_probabilities(contexts, np.tile(np.arange(6), 3))
    assert np.exp(log_probs).reshape(3, 6).sum(axis=1) == pytest.approx(1)


@pytest.mark.parametrize("slots", [1, 7, 36])
def test_cached_normalisers_are_correct_despite_slot_collisions(slots):
    network = random_network()
    rng = np.random.default_rng(slots)
    cache = Normalisers(network, slots)
    for size in (20, 0, 200, 200):
        contexts = rng.integers(6, size=(size, 2))
        assert cache.of(contexts) == pytest.approx(network.log_totals(contexts))


def test_gradient_matches_finite_differences_of_noise_contrastive_loss():
    network = random_network()
    rng = np.random.default_rng(1)
    contexts = rng.integers(6, size=(20, 2))
    targets = rng.integers(6, size=20)
    noise = rng.integers(6, size=(2, NOISE_SAMPLES))
    log_expected = rng.normal(size=6)

    def compute_loss(parameters: np.ndarray) -> float:
        model = LogBilinear(parameters, *network.shape)
        predicted = model.inputs[contexts].reshape(20, -1) @ model.mixing
        logits = predicted @ model.outputs.T + model.bias - log_expected
        noise_logits = np.take_along_axis(
            logits, noise[np.arange(20) // TOKENS_PER_NOISE_DRAW], 1
        )
        return (
            np.logaddexp(0, -logits[np.arange(20), targets]).sum()
            + np.logaddexp(0, noise_logits).sum()
        )

    steps = 1e-6 * np.eye(len(network.parameters))
    numerical_gradient = [
        (compute_loss(network.parameters + h) - compute_loss(network.parameters - h))
        / 2e-6
        for h in steps
    ]
    gradient = network.gradient(contexts, targets, noise, log_expected)
    assert gradient == pytest.approx(numerical_gradient, abs=1e-4)


def test_counts_and_base_scores_match_brute_force(spark, training, model):
    counts = Counter(
        token for _, text in training for token in [*split_words(text), None]
    )
    total = counts.total() + 0.1 * (len(counts) + 1)
    rows = [*training[590:], (1, "w1 never-seen w7 never-seen")]
    expected = []
    for doc_id, text in rows:
        token_counts = [counts[token] for token in [*split_words(text), None]]
        base_score = sum(math.log10((count + 0.1) / total) for count in token_counts)
        expected.append(
            (doc_id or 0, len(token_counts), sum(map(bool, token_counts)), base_score)
        )
    scored = score_documents(documents(spark, rows), model).fillna(0).collect()
    assert model.class_tokens.sum() == counts.total()
    assert np.array(sorted(row[:4] for row in scored)) == pytest.approx(
        np.array(sorted(expected))
    )
    assert all(-math.inf < row.score < 0 for row in scored)


def test_score_is_log_product_of_class_and_token_probabilities(spark, training, model):
    counts = Counter(
        token for _, text in training for token in [*split_words(text), END_TOKEN]
    )
    tokens = ["w1", "w7", "never-seen", "x" * 500, END_TOKEN]
    network = model.network
    context, expected = [0, 0], 0
    for token, class_id in zip(tokens, model.lexicon.look_up(pa.array(tokens))[1]):
        exp_logits = np.exp(
            network.outputs @ (network.inputs[context].ravel() @ network.mixing)
        )
        exp_logits *= np.exp(network.bias)
        class_total = model.class_tokens[class_id] + 0.1 * (
            model.class_types[class_id] + 1
        )
        expected += math.log10(
            exp_logits[class_id]
            / exp_logits.sum()
            * (counts[token] + 0.1)
            / class_total
        )
        context = [class_id, context[0]]
    actual = score_documents(documents(spark, [(1, " ".join(tokens))]), model).first()
    assert actual.score == pytest.approx(expected, rel=1e-5)


def test_held_out_text_scores_above_unigram_baseline_and_shuffled_text(spark, model):
    rng = random.Random(1)
    text = random_sentence(rng)
    rows = [(1, text), (2, " ".join(rng.sample(text.split(), 201)))]
    ordered, shuffled = sorted(score_documents(documents(spark, rows), model).collect())
    assert ordered.base_score == pytest.approx(shuffled.base_score)
    assert shuffled.score < ordered.base_score < 2 * ordered.score


def test_save_and_load_preserve_scores(spark, training, model, tmp_path):
    docs_df = documents(spark, training[595:610])
    for name, fitted in ("full", model), (
        "blank",
        fit_language_model(docs_df.limit(0)),
    ):
        fitted.save(f"{tmp_path}/{name}")
        loaded = LanguageModel.load(spark, f"{tmp_path}/{name}")
        before, after = (
            score_documents(docs_df, lm).collect() for lm in (fitted, loaded)
        )
        assert Counter(before) == Counter(after)


def test_handles_empty_inputs(spark):
    empty_df = documents(spark, [])
    model = fit_language_model(empty_df)
    assert score_documents(empty_df, model).isEmpty()
    (row,) = score_documents(documents(spark, [(1, "two words")]), model).collect()
    assert row[:3] == (1, 3, 0) and row.base_score == pytest.approx(0) and row.score < 0


def test_model_quality_is_stable_across_partition_counts(spark, training):
    held_out_df = documents(spark, [(1, random_sentence(random.Random(2)))])
    gains = []
    for n_partitions in (1, 48):
        training_df = documents(spark, training[:600]).repartition(n_partitions)
        row = score_documents(
            held_out_df, fit_language_model(training_df, classes=128)
        ).first()
        gains.append(row.score - row.base_score)
    assert gains[1] == pytest.approx(gains[0], rel=0.1) and gains[0] > 0


def test_frequent_long_token_is_counted_without_join_key_skew(spark):
    long_token = "=" * 200
    docs_df = documents(spark, [(n, f"{long_token} w{n}") for n in range(50)])
    model = fit_language_model(docs_df, classes=8)
    total = 150 + 0.1 * 53
    base_score = 2 * math.log10(50.1 / total) + math.log10(1.1 / total)
    scored = score_documents(docs_df, model).collect()
    assert [(row.n_known, row.base_score) for row in scored] == [
        (3, pytest.approx(base_score))
    ] * 50

    occurrences_df = spark.range(50).selectExpr("id AS row", f"'{long_token}' AS token")
    resolved_rows = lm_scoring._resolve_hot_keys(occurrences_df, model).collect()
    assert len({row.token for row in resolved_rows}) == 50
