"""Tests for the quality classifier, evaluated on held-out texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from cairnway.llm import quality
from cairnway.llm.quality import (
    FourierFeatures,
    fit_quality_model,
    fit_isotonic_curve,
    keep_good_documents,
    score_quality,
)
from cairnway.llm.text_statistics import STATISTICS, compute_text_statistics
from cairnway.session import create_local_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
    create_text_df,
)
from tests.support import physical_plan


def _text(doc_id: int) -> str:
    """Generate synthetic prose, corrupting every fourth document in one of three ways."""
    text = prose(doc_id, 40 + doc_id * 7 % 300)
    words = text.split()
    corrupted = [
        " | ".join(words),
        "!! ".join(words).upper(),
        " ".join(sorted(words[:9] * 20)),
    ]
    return text if doc_id % 4 else corrupted[doc_id % 3]


TEXTS = [_text(doc_id) for doc_id in range(400)]
LABELS = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(400)]


def _create_labels_df(spark, rows):
    return create_local_df(spark, rows, "doc_id long, quality int")


@pytest.fixture(scope="module")
def model(spark):
    return fit_quality_model(
        documents(spark, TEXTS), _create_labels_df(spark, LABELS[:250])
    )


def test_filter_keeps_only_high_quality_held_out_documents(spark, model):
    docs = with_conflicting_columns(
        documents(spark, [*TEXTS, prose(1, 60_000)]), "score statistics"
    )
    filtered = keep_good_documents(docs.filter("doc_id >= 250"), model)
    assert filtered.columns == docs.columns
    assert {row.doc_id for row in filtered.collect()} == {
        n for n, label in LABELS[250:] if label
    } | {400}
    assert "Exchange" not in physical_plan(filtered)


def test_score_depends_only_on_text(spark, model):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *((None, text) for text in reversed(EDGE_CASE_TEXTS)),
    ]
    scored = score_quality(
        with_conflicting_columns(create_text_df(spark, rows), "score"), model
    ).collect()
    expected = {
        t or "": model.probabilities(compute_text_statistics(pa.array([t or ""])))[0]
        for t in EDGE_CASE_TEXTS
    }
    assert [row.score for row in scored] == pytest.approx(
        [expected[row.text or ""] for row in scored]
    )
    assert len(scored) == len(rows) and all(0 <= row.score <= 1 for row in scored)


def test_distributed_fit_matches_ridge_solution_on_valid_labels(spark, monkeypatch):
    monkeypatch.setattr(quality, "EXAMPLES_PER_TASK", 60)
    ignored_labels = [(None, 1), (300, None), (301, 7), (9_999, 0), *LABELS[:20]]
    docs = with_conflicting_columns(documents(spark, TEXTS), "label quality fold")
    model = fit_quality_model(
        docs, _create_labels_df(spark, LABELS[:200] + ignored_labels), ridge=0.5
    )

    features = model.features(compute_text_statistics(pa.array(TEXTS[:200])))
    targets = np.array(LABELS[:200])[:, 1] - 0.75
    expected = np.linalg.solve(
        features.T @ features + 0.5 * np.eye(features.shape[1]), features.T @ targets
    )
    assert model.weights == pytest.approx(expected, abs=1e-9)


def test_scores_are_calibrated_to_noisy_labels(spark):
    noisy_labels = [(doc_id, label * (doc_id % 5 > 0)) for doc_id, label in LABELS]
    model = fit_quality_model(
        documents(spark, TEXTS), _create_labels_df(spark, noisy_labels)
    )
    held_out = pa.array([prose(seed, 150) for seed in range(1_000, 1_200)])
    assert model.probabilities(
        compute_text_statistics(held_out)
    ).mean() == pytest.approx(0.8, abs=0.05)


@pytest.mark.parametrize(
    "texts, labels, score", [([], [], 0.5), ([None, "a"], [(0, 0)], 0.0)]
)
def test_scores_are_constant_for_empty_or_single_class_labels(
    spark, texts, labels, score
):
    model = fit_quality_model(documents(spark, texts), _create_labels_df(spark, labels))
    assert set(model.probabilities(compute_text_statistics(pa.array(TEXTS[:8])))) == {
        score
    }
    assert score_quality(documents(spark, texts), model).count() == len(texts)


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(0).normal(size=(20, 5))
    features = FourierFeatures.draw(np.zeros(5), np.full(5, 2.0), 20_000, seed=1)(
        points
    )
    kernel = np.exp(-np.square(points[:, None] - points).sum(axis=2) / 8)
    assert features @ features.T == pytest.approx(kernel, abs=0.03)


def test_isotonic_calibration_pools_adjacent_violators():
    scores, probs = fit_isotonic_curve(
        np.arange(5.0), np.array([0, 3, 1, 0, 2]), np.r_[2, 4, 2, 2, 2]
    )
    assert (scores.tolist(), probs.tolist()) == ([0, 1.75, 4], [0, 0.5, 1])


def test_statistics_for_empty_and_short_texts():
    empty_stats, values = compute_text_statistics(pa.array(["", "Ab ab c!\nAb ab c!"]))
    stats = dict(zip(STATISTICS, values))
    assert not empty_stats.any()
    assert stats["symbols"] ** 2 == stats["upper_case"] ** 2 == pytest.approx(2 / 17)
    assert (
        stats["distinct_words"] == stats["repeated_word_pairs"] == pytest.approx(2 / 6)
    )
    assert stats["doubled_words"] ** 2 == pytest.approx(2 / 6)
    assert stats["repeated_lines"] == pytest.approx(8 / 17)
