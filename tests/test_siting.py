"""Test centroids, relocation, geometric medians and greedy cover against NumPy references."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cairnway.functions.coordinates import LAT_LON
from cairnway.operators import median
from cairnway.operators.centres import spherical_centres
from cairnway.plans import siting
from cairnway.plans.tables_sql import ADDRESSES, ASSIGNED, INCIDENTS, STATIONS
from cairnway.session import create_local_df
from tests.support import (
    CLUSTER_CENTRES,
    pairwise_distances,
    assert_same_rows,
    create_positions_df,
    vector_to_lat_lon,
    to_sorted_rows,
    run_sql,
    generate_positions,
    vectors,
)


def _read_column_with_positions(data_dir, column, table):
    """Return a column's sorted values and their corresponding (lat, lon) positions."""
    values, *coordinates = run_sql(
        data_dir, f"SELECT {column}, lat, lon FROM {table} ORDER BY 1"
    )
    return values.to_pylist(), np.column_stack(coordinates)


def _reference_min_total_distance(positions) -> float:
    """Return the minimum total distance from any input point or a 300-step Weiszfeld estimate."""
    points = vectors(positions)
    estimate = points.mean(axis=0)
    for _ in range(300):
        estimate = points.T @ (
            1 / np.maximum(np.linalg.norm(points - estimate, axis=1), 1e-15)
        )
        estimate /= np.linalg.norm(estimate)
    return (
        pairwise_distances([vector_to_lat_lon(estimate), *positions], positions)
        .sum(axis=1)
        .min()
    )


def test_spherical_centres_handle_antimeridian_pole_and_antipodes(spark):
    positions = [
        (0, 179),
        (0, -179),
        (80, 0),
        (80, 180),
        (10, 20),
        (-10, -160),
        (5, -180),
        (5, -180),
    ]
    points = create_positions_df(spark, positions).withColumn(
        "pair", F.expr("id div 2")
    )
    antimeridian, pole, antipodal, coincident = sorted(
        spherical_centres(points, "pair", LAT_LON).collect()
    )
    assert antimeridian[2:] == pytest.approx((0, 180))
    assert pole.centre_lat == pytest.approx(90)
    assert antipodal[1:] == (2, None, None)
    assert coincident[2:] == (5, 180)


def test_station_relocation(spark, any_dir):
    _, incidents = _read_column_with_positions(any_dir, "incident_id", INCIDENTS)
    ids, stations = _read_column_with_positions(any_dir, "station_id", STATIONS)
    for _ in range(5 if ids else 0):
        distances = pairwise_distances(incidents, stations).round(6)
        nearest = np.where(
            distances.min(axis=1) <= 50_000, distances.argmin(axis=1), -1
        )
        for station_idx in set(nearest) - {-1}:
            stations[station_idx] = vector_to_lat_lon(
                vectors(incidents[nearest == station_idx]).sum(axis=0)
            )

    actual = sorted(siting.station_relocation(spark, any_dir).collect())
    assert [row.station_id for row in actual] == ids
    for station_idx, row in enumerate(actual):
        assert row.n_incidents == (nearest == station_idx).sum()
        assert pairwise_distances(row[1:3], stations[station_idx]).item() < 1e-5
        assert -180 < row.lon <= 180


def test_station_cover_greedy(spark, any_dir):
    residents, addresses = _read_column_with_positions(
        any_dir, "greatest(residents, 0)", ADDRESSES
    )
    ids, stations = _read_column_with_positions(any_dir, "station_id", STATIONS)
    coverage = pairwise_distances(stations, addresses) <= 5_000
    uncovered = residents
    expected = []
    while len(expected) < 10 and (gains := coverage @ uncovered).any():
        uncovered = uncovered * ~coverage[gains.argmax()]
        n_covered = int(sum(residents) - uncovered.sum())
        expected.append(
            (len(expected) + 1, ids[gains.argmax()], int(gains.max()), n_covered)
        )
    assert_same_rows(siting.station_cover_greedy(spark, any_dir), expected)


def test_station_median_point(spark, any_dir):
    sql = f"""
        SELECT station_id, sum(distance_m), list([lat, lon]) FROM {ASSIGNED}
        WHERE distance_m <= 50000 GROUP BY 1"""
    actual = sorted(siting.station_median_point(spark, any_dir).collect())
    expected = sorted(to_sorted_rows(run_sql(any_dir, sql)))
    for row, (station_id, current_m, positions) in zip(actual, expected, strict=True):
        total_m = pairwise_distances([row.lat, row.lon], positions).sum()
        assert row[:3] == (
            station_id,
            len(positions),
            pytest.approx(current_m, abs=1e-4),
        )
        assert row.best_total_m == pytest.approx(total_m, abs=1e-4)
        assert total_m <= 1.001 * _reference_min_total_distance(positions) + 1


@pytest.mark.parametrize("cells_per_radius", [median.CELLS_PER_RADIUS, (1, 64)])
def test_geometric_medians_handle_slowly_converging_groups(
    spark, monkeypatch, cells_per_radius
):
    monkeypatch.setattr(median, "CELLS_PER_RADIUS", cells_per_radius)
    groups = {
        "alone": [(1.0, 1.0)],
        "two nearly equal stacks": [(10.0, 10.0)] * 501 + [(10.8, 10.0)] * 499,
        "a stack that just wins": [CLUSTER_CENTRES[0]] * 101
        + generate_positions(1, 100, 300, [(38.2, 23.7)]),
        "in a line": [(0.0, 50 + step**3 / 2e6) for step in range(100)],
        "around the pole": generate_positions(2, 300, 15_000, [(90, 0)]),
        "over the seam, with a stray": generate_positions(3, 300, 5, [(0, 180)])
        + [(0.4, 180.0)],
    }
    rows = [
        (name, *position)
        for name, positions in groups.items()
        for position in positions
    ]
    points = create_local_df(spark, rows, "name string, lat double, lon double")
    totals = dict(
        median.geometric_medians(points, "name", LAT_LON)[["name", "total_m"]].collect()
    )
    for name, positions in groups.items():
        assert (
            totals[name] <= 1.001 * _reference_min_total_distance(positions) + 1
        ), name
