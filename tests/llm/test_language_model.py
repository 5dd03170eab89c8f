"""Tests for the recurrent language model: gradients, exact token counts, and held-out likelihood."""

import math
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from tests.llm.corpora import documents, edge_case_documents, generate_text
from tests.support import assert_same_rows, sort_rows, collect_sorted_rows
from visitloom.llm import gru, queries
from visitloom.llm.gru import Network, Trainer
from visitloom.llm.language_model import TrainingConfig, train_language_model

SMALL_CONFIG = TrainingConfig(
    vocabulary=20, common_tokens=50, hidden=8, rounds=((1, 0.02),)
)


@pytest.fixture
def network() -> Network:
    network = Network(words=9, hidden=4)
    network.weights.flat[:] = np.random.default_rng(0).normal(
        0, 0.5, len(network.weights.flat)
    )
    return network


def tokens(text: str | None) -> list[bytes]:
    return [*(text or "").encode().lower().split(), b""]


def test_gradient_matches_finite_differences(network):
    rng = np.random.default_rng(1)
    window = (
        rng.integers(0, 11, (6, 3)),
        rng.integers(0, 10, (6, 3)),
        rng.normal(0, 0.3, (4, 3)).astype(np.float32),
    )
    weights = network.weights.flat
    gradient = network.gradient(*window)[1].flat
    for i, original in enumerate(weights.copy()):
        losses = []
        for weights[i] in (original + 0.01, original - 0.01, original):
            losses.append(network.gradient(*window)[0])
        assert gradient[i] == pytest.approx((losses[0] - losses[1]) / 0.02, abs=2e-3)


def test_hidden_state_persists_across_windows_and_resets_per_document(
    network, monkeypatch
):
    monkeypatch.setattr(gru, "_TOKENS_PER_WINDOW", 5)
    token_ids = np.random.default_rng(2).integers(0, 10, 90)
    bounds = np.array([0, 1, 50, 70, 90])
    single_window_scores = [
        -network.gradient(
            np.r_[network.start, doc[:-1]][:, None],
            doc[:, None],
            np.zeros((4, 1), np.float32),
        )[0]
        for doc in np.split(token_ids, bounds[1:-1])
    ]
    assert network.log_likelihoods(token_ids, bounds) == pytest.approx(
        single_window_scores, rel=1e-5
    )


def test_network_learns_long_range_dependencies():
    cues = np.random.default_rng(3).integers(0, 2, 20_000)
    token_ids = np.stack([cues, *[np.full_like(cues, 2)] * 3, cues], 1).ravel()
    bounds = np.arange(20_001) * 5
    network = Network(words=3, hidden=8)
    network.initialise(np.bincount(token_ids), 0.5, seed=0)
    Trainer(network, window=16, learning_rate=0.1).learn(token_ids, bounds)
    assert network.log_likelihoods(token_ids, bounds).mean() > 1.25 * math.log(0.5)


def test_counts_and_base_scores_are_exact_regardless_of_broadcast_size(spark):
    rows = [
        *edge_case_documents(3000),
        *((doc_id, generate_text(doc_id, 40).title()) for doc_id in range(30)),
    ]
    counts = Counter(token for _, text in rows[:-5] for token in tokens(text))
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)

    def build_expected_row(doc_id: int | None, text: str | None) -> tuple:
        frequencies = [counts[token] for token in tokens(text)]
        return (
            doc_id,
            len(frequencies),
            np.count_nonzero(frequencies),
            sum(math.log10((count + 0.5) / smoothed_total) for count in frequencies),
        )

    results = []
    for config in (SMALL_CONFIG, replace(SMALL_CONFIG, common_tokens=10**6)):
        model = train_language_model(documents(spark, rows[:-5]), config)
        results.append(collect_sorted_rows(model.score(documents(spark, rows))))
        assert model.train_tokens == counts.total()
        assert_same_rows(
            [row[:4] for row in results[-1]],
            sort_rows(build_expected_row(*row) for row in rows),
            1e-9,
        )
    assert_same_rows(*results, tolerance=1e-6)


def test_first_token_probabilities_sum_to_one(spark):
    model = train_language_model(
        documents(spark, [(1, generate_text(1, 200))]),
        replace(SMALL_CONFIG, rounds=((1, 0.0),)),
    )
    words = [*set(generate_text(1, 200).split()), "unseen"]
    eos_score, *word_scores = (
        score
        for *_, score in collect_sorted_rows(
            model.score(documents(spark, enumerate(["", *words])))
        )
    )
    assert 10**eos_score + sum(
        10 ** (score - eos_score) for score in word_scores
    ) == pytest.approx(1, abs=1e-5)


def test_model_outperforms_unigram_baseline_on_held_out_text(spark, small_data):
    held_out = (
        queries.language_model_scores(spark, small_data).filter("held_out").collect()
    )
    assert sum(row.score - row.base_score for row in held_out) > 0.05 * sum(
        row.n_tokens for row in held_out
    )
    assert np.mean([row.score > row.base_score for row in held_out]) > 0.8


def test_handles_empty_training_set(spark):
    model = train_language_model(documents(spark, []), SMALL_CONFIG)
    assert collect_sorted_rows(model.score(documents(spark, [(1, "a b")]))) == [
        (1, 3, 0, pytest.approx(0), pytest.approx(0))
    ]
    assert model.score(documents(spark, [])).collect() == []
