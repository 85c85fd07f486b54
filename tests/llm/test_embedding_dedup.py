"""Tests for embedding deduplication against brute-force pairwise cosine similarity."""

from __future__ import annotations

from math import inf, nan

import numpy as np
import pytest

from cairnway.llm.embedding_dedup import embedding_components
from cairnway.llm.graph_search import AuditedSearch, GraphSettings
from cairnway.llm.hnsw import HnswGraph
from cairnway.llm.vectors import normalize_rows
from cairnway.session import create_local_df
from tests.llm.support import reference_connected_components, with_conflicting_columns
from tests.support import assert_same_rows


def _create_embeddings_df(spark, rows):
    return create_local_df(
        spark, rows, "vec_id long, embedding array<double>, label int"
    )


def _generate_dedup_embeddings() -> np.ndarray:
    """Generate singletons, pairs around the threshold, a dense cluster, duplicates and a chain."""
    rng = np.random.default_rng(7)
    singletons = normalize_rows(rng.normal(size=(900, 32)))
    perturbed = singletons[:150] + rng.normal(0, 0.07, (150, 32))
    cluster = singletons[200] + rng.normal(0, 0.04, (300, 32))
    angles = np.arange(18)[:, None] * 0.3
    chain = np.cos(angles) * np.eye(32)[0] + np.sin(angles) * np.eye(32)[1]
    return np.vstack(
        [singletons, perturbed, cluster, np.repeat(cluster[:2], 20, axis=0), 5 * chain]
    )


@pytest.mark.parametrize("shard_size, label_column", [(8192, "label"), (400, None)])
def test_edge_counts_and_components_match_brute_force(spark, shard_size, label_column):
    vectors = _generate_dedup_embeddings()
    labels = np.minimum(np.arange(len(vectors)) % 7, 1)
    adjacency = normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.93
    adjacency &= (labels[:, None] == labels) | (label_column is None)
    groups = reference_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    expected = [
        (n, int(adjacency[n].sum()) - 1, group, n == group)
        for n, group in groups.items()
    ]

    df = _create_embeddings_df(
        spark, zip(range(len(vectors)), vectors.tolist(), labels.tolist())
    )
    actual = embedding_components(
        df, 0.93, label_column, GraphSettings(shard_size=shard_size)
    )
    assert_same_rows(actual, expected)


def test_invalid_and_incomparable_rows_are_singletons(spark):
    invalid_vectors = [None, [], [0.0, 0.0], [nan, 1.0], [inf, 1.0], [None, 1.0]] * 2
    rows = [
        (vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors, start=10)
    ]
    rows += [
        (5, [1.0, 0.0], None),
        (6, [1.0, 0.0], None),
        (7, [1.0], 1),
        (None, [1.0, 0.0], 1),
    ]
    duplicates = [(2, [1e200, 0.0], 1), (2, [1e200, 0.0], 1), (3, [1e-200, 1e-201], 1)]
    df = with_conflicting_columns(
        _create_embeddings_df(spark, rows + duplicates),
        "key node vector n_links family kept",
    )
    expected = [(2, 2, 2, True), (2, 2, 2, True), (3, 2, 2, False)]
    expected += [(vec_id, 0, vec_id, True) for vec_id, _, _ in rows]
    assert_same_rows(embedding_components(df), expected)


def test_rows_with_duplicate_ids_are_clustered_independently(spark):
    rows = [
        (1, [1.0, 0.0], 1),
        (5, [1.0, 0.1], 1),
        (5, [0.0, 1.0], 1),
        (8, [0.1, 1.0], 1),
    ]
    expected = [(1, 1, 1, True), (5, 1, 1, False), (5, 1, 5, True), (8, 1, 5, False)]
    assert_same_rows(embedding_components(_create_embeddings_df(spark, rows)), expected)


def test_handles_empty_input(spark):
    assert embedding_components(_create_embeddings_df(spark, [])).isEmpty()


def test_hnsw_layers_shrink_and_search_prunes_most_comparisons():
    unit_vectors = normalize_rows(_generate_dedup_embeddings())
    graph = HnswGraph.build(unit_vectors, degree=8, beam=32, guest_cosine=0.93, seed=0)
    layer_sizes = (graph.edges >= 0).any(axis=2).sum(axis=1)
    assert (
        layer_sizes[0] == len(set(graph.hosts))
        and layer_sizes[0] > 4 * layer_sizes[1] > 0
    )
    candidates = graph.candidates(
        unit_vectors[300:500], graph.least_cosines(0.93), beam=32
    )
    assert candidates[:, 300:500].diagonal().mean() > 0.98 and candidates.mean() < 0.01


def test_audit_increases_beam_width_when_recall_is_low():
    vectors = normalize_rows(np.random.default_rng(8).normal(size=(2_500, 48)))
    graph = HnswGraph.build(vectors, degree=5, beam=16, guest_cosine=0.93, seed=0)

    def evaluate_search(min_recall):
        search = AuditedSearch(
            graph, vectors, 0.93, GraphSettings(beam=1, least_recall=min_recall)
        )
        n_matches = sum(verified.sum() for _, _, verified in search.links(vectors))
        return search.audited_beam(vectors), n_matches / len(vectors)

    (base_beam, base_recall), (tuned_beam, tuned_recall) = evaluate_search(
        0.0
    ), evaluate_search(0.98)
    assert base_beam == 1 and base_recall < 0.6
    assert 1 < tuned_beam < len(vectors) and tuned_recall > 0.97
