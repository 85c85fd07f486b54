"""Tests for connected components, single-linkage clustering and density clustering (DBSCAN)."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from cairnway.functions.coordinates import LAT_LON
from cairnway.operators.clusters import density_clusters, linked_groups
from cairnway.operators.components import connected_components
from cairnway.session import create_local_df
from tests.support import (
    METRES_PER_DEGREE,
    pairwise_distances,
    assert_same_rows,
    create_positions_df,
    generate_positions,
)


def _reference_connected_components(adjacency: np.ndarray) -> np.ndarray:
    labels = np.arange(len(adjacency))
    while True:
        new_labels = np.minimum(
            labels, np.where(adjacency, labels, len(adjacency)).min(axis=1)
        )
        if (new_labels == labels).all():
            return labels
        labels = new_labels


def _assert_clusters_match_brute_force(spark, positions, radius_m):
    labels = _reference_connected_components(
        pairwise_distances(positions, positions) <= radius_m
    ).tolist()
    sizes = Counter(labels)
    expected = [
        (point_id, label, sizes[label]) for point_id, label in enumerate(labels)
    ]
    assert_same_rows(
        linked_groups(create_positions_df(spark, positions), "id", LAT_LON, radius_m),
        expected,
    )
    return sizes


@pytest.mark.usefixtures("either_size")
def test_each_long_chain_forms_one_component(spark):
    nodes = np.random.default_rng(0).permutation(5_000).tolist()
    edges = [
        (a, b, x - 2_500, 0, 0)
        for x, (a, b) in enumerate(zip(nodes, nodes[1:]))
        if x != 99
    ]
    result_df = connected_components(
        create_local_df(
            spark, edges, "node bigint, other bigint, x bigint, y bigint, z bigint"
        )
    )
    expected_labels = [min(nodes[:100])] * 100 + [min(nodes[100:])] * 4_900
    assert_same_rows(result_df, zip(nodes, expected_labels))


def test_clusters_span_pole_and_antimeridian(spark):
    equator_positions = [
        (0.0, (179.9 + step * 0.0008 + 180) % 360 - 180) for step in range(400)
    ]
    sizes = _assert_clusters_match_brute_force(
        spark, generate_positions(1, 400, 300) + equator_positions, 100
    )
    assert sizes[400] == 400


@pytest.mark.usefixtures("either_size")
def test_dense_clusters_merge_only_within_radius(spark):
    """Check pairs of 4 m radius rings separated by gaps just under or just over 100 m."""
    angles = np.linspace(0, 2 * np.pi, 48, endpoint=False)
    positions = []
    for pair_index, bearing in enumerate(angles[:24]):
        centre_distance_m = 107.995 if pair_index % 2 else 108.005
        for centre in (
            1_000 * pair_index,
            1_000 * pair_index + centre_distance_m * np.exp(1j * bearing),
        ):
            ring = (centre + 4 * np.exp(1j * angles)) / METRES_PER_DEGREE
            positions += zip(ring.imag.tolist(), (ring.real + 30).tolist())
    sizes = _assert_clusters_match_brute_force(spark, positions, 100)
    assert Counter(sizes.values()) == {96: 12, 48: 24}


@pytest.mark.usefixtures("either_size")
def test_density_clusters_match_brute_force_dbscan(spark):
    positions = (
        generate_positions(2, 900, 110)
        + generate_positions(3, 3, 400) * 5
        + generate_positions(4, 2, 900) * 6
    )
    adjacency = pairwise_distances(positions, positions) <= 40
    is_core = adjacency.sum(axis=1) >= 6
    labels = _reference_connected_components(adjacency & is_core & is_core[:, None])
    expected = [
        (
            (
                point_id,
                "core" if is_core[point_id] else "border",
                int(labels[is_neighbour & is_core].min()),
            )
            if (is_neighbour & is_core).any()
            else (point_id, "noise", None)
        )
        for point_id, is_neighbour in enumerate(adjacency)
    ]
    assert {role for _, role, _ in expected} == {"core", "border", "noise"}
    assert_same_rows(
        density_clusters(create_positions_df(spark, positions), "id", LAT_LON, 40, 6),
        expected,
    )
