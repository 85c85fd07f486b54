"""Tests for nearest neighbour search over one-bit codes against brute-force inner products."""

from __future__ import annotations

from math import inf, nan

import numpy as np
import pytest

from cairnway.llm import neighbours
from cairnway.llm.bit_codes import BitCodes, random_rotation
from cairnway.llm.neighbours import (
    build_bit_code_index,
    nearest_neighbours,
    neighbour_recall,
)
from cairnway.llm.vectors import normalize_rows
from cairnway.session import create_local_df
from tests.llm.support import with_conflicting_columns
from tests.support import to_sorted_rows


def _create_embeddings_df(spark, rows):
    return create_local_df(spark, rows, "vec_id long, embedding array<double>")


def _generate_embeddings(n_vectors: int, n_dimensions: int) -> np.ndarray:
    """Generate vectors with varying norms and a non-zero mean."""
    rng = np.random.default_rng(5)
    return rng.normal(0.3, 1, (n_vectors, n_dimensions)) * rng.uniform(
        1, 2, (n_vectors, 1)
    )


@pytest.mark.parametrize("n_dimensions", [3, 48, 300])
def test_estimates_are_unbiased_and_within_error_bounds(n_dimensions):
    vectors = _generate_embeddings(1_000, n_dimensions)
    rotation = random_rotation(n_dimensions, 256, 0)
    queries = normalize_rows(np.random.default_rng(6).normal(size=(100, n_dimensions)))
    estimate, deviation = BitCodes.encode(vectors, rotation).estimate(queries, rotation)
    errors = (estimate - queries @ vectors.T) / deviation
    assert rotation @ rotation.T == pytest.approx(np.eye(n_dimensions))
    assert abs(errors.mean()) < 0.05 and 0.5 < errors.std() < 1.05
    assert (np.abs(errors) > 3).mean() < 0.005


def test_recall_increases_with_confidence_across_shards_and_blocks(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "VECTORS_PER_SHARD", 1_500)
    monkeypatch.setattr(neighbours, "QUERIES_PER_BLOCK", 70)
    vectors = _generate_embeddings(4_000, 96)
    df = _create_embeddings_df(spark, enumerate(vectors.tolist()))
    index = build_bit_code_index(df, least_bits=64)
    exact_scores = vectors[:200] @ vectors.T
    np.fill_diagonal(exact_scores, -inf)
    expected = {
        (query, vec_id)
        for query in range(200)
        for vec_id in np.argsort(-exact_scores[query])[:10]
    }

    def compute_recall(confidence):
        rows = nearest_neighbours(
            index, df.filter("vec_id < 200"), 10, confidence
        ).collect()
        assert all(
            row.score == pytest.approx(exact_scores[row.query_id, row.vec_id])
            for row in rows
        )
        assert sorted(rows) == sorted(rows, key=lambda row: (row.query_id, -row.score))
        return len(expected & {(row.query_id, row.vec_id) for row in rows}) / len(
            expected
        )

    assert neighbour_recall(
        index, df.filter("vec_id < 200"), 0.0, k=10
    ) == compute_recall(0.0)
    assert compute_recall(0.0) < 0.995 < compute_recall(3.0)


def test_handles_invalid_rows_ties_and_fewer_than_k_candidates(spark):
    invalid = enumerate(
        [None, [], [0.0, -0.0], [nan, 1.0], [-inf, 1.0], [None, 1.0]], start=10
    )
    valid = [
        (1, [1.0, 0.0]),
        (3, [2.0, 5.0]),
        (2, [2.0, 5.0]),
        (2, [2.0, 5.0]),
        (4, [-1.0, 9.0]),
    ]
    df = _create_embeddings_df(
        spark, [*valid, *invalid, (None, [9.0, 9.0]), (5, [1.0, 1.0, 1.0])]
    )
    df = with_conflicting_columns(df, "id vector length shard score rank")
    queries = df.filter("vec_id = 1 OR vec_id >= 5")
    index = build_bit_code_index(df)
    expected = [(1, 1, 2, 2.0), (1, 2, 3, 2.0), (1, 3, 4, -1.0)]
    assert to_sorted_rows(nearest_neighbours(index, queries)) == expected
    with_self_matches = nearest_neighbours(index, queries, k=1, exclude_own_id=False)
    assert to_sorted_rows(with_self_matches) == [(1, 1, 2, 2.0), (5, 1, 5, 3.0)]


def test_ties_between_duplicate_vectors_are_broken_by_smallest_id(spark):
    df = _create_embeddings_df(
        spark, [(vec_id, [0.1, 0.7, 0.3]) for vec_id in range(3_000)]
    )
    actual = nearest_neighbours(build_bit_code_index(df), df.filter("vec_id = 1"), k=3)
    assert to_sorted_rows(actual.select("rank", "vec_id")) == [(1, 0), (2, 2), (3, 3)]


def test_handles_empty_input(spark):
    empty_df = _create_embeddings_df(spark, [])
    assert nearest_neighbours(
        build_bit_code_index(empty_df), _create_embeddings_df(spark, [(1, [1.0])])
    ).isEmpty()
    assert nearest_neighbours(build_bit_code_index(empty_df), empty_df).isEmpty()
