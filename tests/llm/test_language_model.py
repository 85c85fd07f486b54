"""Tests for the Pitman-Yor language model against a reference sampler and closed-form scores."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from itertools import pairwise, product

import numpy as np
import pytest

from cairnway.llm import pitman_yor
from cairnway.llm.perplexity import score_documents
from cairnway.llm.pitman_yor import fit_pitman_yor
from cairnway.llm.restaurants import Prior
from cairnway.llm.seating import sample_table_counts, log_stirling_numbers
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    WORDS,
    documents,
    with_conflicting_columns,
    create_text_df,
)

END = b""


def _generate_markov_text(seed: int, n_words: int = 40) -> str:
    """Generate synthetic text from a Markov chain with three likely successors per word."""
    rng, word_ids = random.Random(seed), [0]
    for _ in range(n_words):
        likely_next = (word_ids[-1] * 7 + rng.randrange(3)) % 60
        word_ids.append(likely_next if rng.random() < 0.85 else rng.randrange(300))
    return " ".join(WORDS[110 + word_id] for word_id in word_ids)


TRAINING_TEXTS = [
    *map(_generate_markov_text, range(80)),
    *EDGE_CASE_TEXTS,
    _generate_markov_text(0),
]
HELD_OUT_TEXTS = [_generate_markov_text(seed) for seed in range(100, 120)]


def _tokens(text: str | None) -> list[bytes]:
    return [*(text or "").encode().lower().split(), END]


class _ReferenceRestaurantSampler:
    """Chinese restaurant process sampler with explicit tables, updated one customer at a time."""

    def __init__(
        self,
        prior: Prior,
        parent: _ReferenceRestaurantSampler | None,
        rng: random.Random,
        base=0.0,
    ):
        self.prior = prior
        self.parent = parent
        self.dice = rng
        self.base = base
        self.tables = defaultdict(list)
        self.n_customers = 0
        self.n_tables = 0

    def weights(self, dish):
        parent_prob = self.parent.probability(dish) if self.parent else self.base
        new_table_weight = (
            self.prior.concentration + self.prior.discount * self.n_tables
        ) * parent_prob
        return [
            *(size - self.prior.discount for size in self.tables[dish]),
            new_table_weight,
        ]

    def probability(self, dish):
        return sum(self.weights(dish)) / (self.prior.concentration + self.n_customers)

    def change(self, dish, delta):
        """Add one customer if ``delta`` is 1, or remove one if it is -1."""
        sizes = self.tables[dish]
        weights = self.weights(dish) if delta > 0 else sizes
        [table] = self.dice.choices(range(len(weights)), weights)
        updated_sizes = [
            size + delta * (i == table) for i, size in enumerate([*sizes, 0])
        ]
        self.tables[dish] = [size for size in updated_sizes if size]
        self.n_customers += delta
        if len(self.tables[dish]) != len(sizes):
            self.n_tables += delta
            if self.parent:
                self.parent.change(dish, delta)


def _compute_reference_scores(model, texts) -> list[float]:
    rng = random.Random(0)
    train_bigrams = [
        bigram for text in TRAINING_TEXTS for bigram in pairwise([END, *_tokens(text)])
    ]
    base = 1 / (len({word for _, word in train_bigrams}) + 1)
    parent = _ReferenceRestaurantSampler(model.franchise.parent_prior, None, rng, base)
    contexts = defaultdict(
        lambda: _ReferenceRestaurantSampler(model.franchise.context_prior, parent, rng)
    )
    eval_bigrams = [list(pairwise([END, *_tokens(text)])) for text in texts]
    mean_probs = dict.fromkeys(
        (bigram for bigrams in eval_bigrams for bigram in bigrams), 0.0
    )
    for sweep in range(30):
        for context, word in train_bigrams:
            if sweep:
                contexts[context].change(word, -1)
            contexts[context].change(word, 1)
        for context, word in mean_probs if sweep >= 15 else ():
            mean_probs[context, word] += contexts[context].probability(word) / 15
    return [
        sum(math.log10(mean_probs[bigram]) for bigram in bigrams)
        for bigrams in eval_bigrams
    ]


@pytest.fixture(scope="module")
def model(spark):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(pitman_yor, "TEXT_PER_PAIR_SHARD", 9_000)
        return fit_pitman_yor(
            with_conflicting_columns(documents(spark, TRAINING_TEXTS), "shard state")
        )


def _collect_scores(spark, model, texts, n_passes=1):
    return sorted(score_documents(documents(spark, texts), model, n_passes).collect())


def test_counts_and_base_scores_are_exact(spark, model):
    counts = Counter(token for text in TRAINING_TEXTS for token in _tokens(text))
    texts = [
        *EDGE_CASE_TEXTS,
        *HELD_OUT_TEXTS,
        "never seen",
        _generate_markov_text(1, 100_000),
    ]
    total = counts.total()
    assert model.n_tokens == total and model.franchise.n_word_shards > 1
    for row, tokens in zip(
        _collect_scores(spark, model, texts, 2), map(_tokens, texts), strict=True
    ):
        probs = [
            (counts[token] + 0.1) / (total + 0.1 * (len(counts) + 1))
            for token in tokens
        ]
        assert (row.n_tokens, row.n_known) == (
            len(tokens),
            sum(t in counts for t in tokens),
        )
        assert row.base_score == pytest.approx(sum(map(math.log10, probs)))
        assert row.perplexity == pytest.approx(10 ** (-row.score / row.n_tokens))


def test_scores_match_reference_sampler_and_beat_unigram_baseline(spark, model):
    rows = _collect_scores(spark, model, HELD_OUT_TEXTS)
    expected = _compute_reference_scores(model, HELD_OUT_TEXTS)
    assert [row.score for row in rows] == pytest.approx(expected, rel=0.01)
    assert sum(row.score for row in rows) > 0.85 * sum(row.base_score for row in rows)


def test_text_probabilities_sum_to_one(spark):
    # Training on many empty texts leaves negligible probability for texts over seven words.
    training = ["", "a", "b"] * 400 + ["a b"] * 5 + ["b b a a"]
    model = fit_pitman_yor(documents(spark, training), burn_in=1, n_samples=2)
    texts = [
        " ".join(words)
        for length in range(8)
        for words in product("ab?", repeat=length)
    ]
    total = sum(10**row.score for row in _collect_scores(spark, model, texts))
    assert 1 - 1e-4 < total < 1 + 1e-6


def test_handles_empty_model_and_null_or_duplicate_ids(spark):
    empty_model = fit_pitman_yor(documents(spark, []), burn_in=0, n_samples=1)
    docs = with_conflicting_columns(
        create_text_df(spark, [(None, "a b"), (1, None), (1, None)]), "score n_tokens"
    )
    actual = (
        score_documents(docs, empty_model)
        .select("doc_id", "n_tokens", "n_known", "score")
        .collect()
    )
    assert Counter(map(tuple, actual)) == {(None, 3, 0, 0.0): 1, (1, 1, 0, 0.0): 2}
    assert score_documents(documents(spark, []), empty_model).isEmpty()


def _drawn(n_samples, customers, rate, discount):
    dish_params = np.full(n_samples, customers), np.full(n_samples, rate)
    return sample_table_counts(*dish_params, discount, np.random.default_rng(0))


def test_table_counts_for_three_customers_match_exact_distribution():
    rate, discount = 0.7, 0.4
    weights = np.array(
        [(1 - discount) * (2 - discount), 3 * (1 - discount) * rate, rate**2]
    )
    samples = _drawn(200_000, 3, rate, discount)
    assert np.bincount(samples)[1:] / len(samples) == pytest.approx(
        weights / weights.sum(), abs=0.005
    )


@pytest.mark.parametrize("customers", [1, 40, 1_024, 1_500])
@pytest.mark.parametrize("rate", [0.01, 3.0, 200.0, 20_000.0])
def test_table_counts_match_theoretical_mean_and_std(customers, rate):
    table_counts = np.arange(1, customers + 1)
    log_weights = log_stirling_numbers(0.8, 1_500)[
        table_counts, customers
    ] + table_counts * math.log(rate)
    pmf = np.exp(log_weights - np.logaddexp.reduce(log_weights))
    mean = pmf @ table_counts
    std = math.sqrt(pmf @ (table_counts - mean) ** 2)
    samples = _drawn(4_000, customers, rate, 0.8)
    assert samples.mean() == pytest.approx(mean, abs=0.1 * std + 1e-9)
    assert samples.std() == pytest.approx(std, rel=0.1, abs=0.02)
