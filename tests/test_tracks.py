"""Test stay detection, route corridors and one-to-one matching against plain Python references."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import numpy as np
import pytest

from cairnway.functions.coordinates import LAT_LON
from cairnway.operators import matching
from cairnway.operators.corridor import corridor_join
from cairnway.operators.matching import greedy_matches
from cairnway.operators.stays import stays
from cairnway.session import create_local_df
from tests.support import (
    METRES_PER_DEGREE,
    pairwise_distances,
    assert_same_rows,
    create_positions_df,
    generate_positions,
)


@pytest.mark.parametrize("steps_m", [[0, 7, 31], [0, 7, -31, 90, 250]])
def test_stays_on_range_partitioned_track_match_sequential_scan(spark, steps_m):
    rng = random.Random(1)
    north_m = 0
    event_time = datetime(2023, 3, 12)
    fixes = []
    runs = []
    for fix_id in range(900):
        gap_s = rng.choices([0, 20, 1_800, 1_801], [50, 400, 3, 1])[0]
        north_m = north_m + rng.choice(steps_m)
        event_time = event_time + timedelta(seconds=gap_s)
        fixes.append((7, event_time, fix_id, north_m / METRES_PER_DEGREE, 10.0))
        if (
            not runs
            or gap_s > 1_800
            or abs(north_m - runs[-1][0][3] * METRES_PER_DEGREE) > 100.5
        ):
            runs.append([])
        runs[-1].append(fixes[-1])
    fixes_df = create_local_df(
        spark, fixes, "car int, at timestamp_ntz, id long, lat double, lon double"
    )
    expected = [(7, *run[0][2:], run[0][1], run[-1][1], len(run)) for run in runs]
    assert_same_rows(
        stays(fixes_df, "car", "at", "id", LAT_LON, 100.5, 1_800), expected
    )


def test_corridor_join_handles_pole_antimeridian_and_sites_beyond_endpoints(spark):
    routes = [
        (0, 80, 0, 80, 180),
        (1, 0, 170, 0, -170),
        (2, 5, 5, 5, 5),
        (3, 0, 180, 0, 0),
    ]
    sites = create_positions_df(
        spark, [(89.99, 90), (0.02, -180), (0, -169.97), (5.01, 5), (0.05, 175)]
    )
    routes_df = create_local_df(
        spark, routes, "route int, a double, b double, c double, d double"
    )
    actual = corridor_join(routes_df, sites, ("a", "b"), ("c", "d"), LAT_LON, 5_000)
    expected_degrees = [
        (0, 0, 0.01, 10),
        (1, 1, 0.02, 10),
        (1, 2, 0.03, 20),
        (2, 3, 0.01, 0),
    ]
    expected = [
        (*row[:2], *(x * METRES_PER_DEGREE for x in row[2:]))
        for row in expected_degrees
    ]
    assert_same_rows(
        actual.select("route", "id", "offset_m", "along_m"), expected, 1e-5
    )


@pytest.mark.parametrize("block_in_radii", [300, 8])
def test_greedy_matches_equal_sequential_reference(spark, monkeypatch, block_in_radii):
    monkeypatch.setattr(matching, "BLOCK_IN_RADII", block_in_radii)
    repeated_positions = [(0.0, 71.5), (1e-4, 71.5), (-1e-4, 71.5)]
    left = generate_positions(1, 300, 60) + repeated_positions[:1] * 40 + [(None, 1.0)]
    right = generate_positions(2, 260, 60) + repeated_positions * 15
    distances = pairwise_distances(left[:-1], right)
    expected = []
    matched = set()
    pairs = np.argwhere(distances <= 30).tolist()
    for left_id, right_id in sorted(
        pairs, key=lambda pair: round(distances[*pair] * 1000)
    ):
        if matched.isdisjoint(endpoints := {(0, left_id), (1, right_id)}):
            matched |= endpoints
            expected.append((left_id, right_id, float(distances[left_id, right_id])))
    actual = greedy_matches(
        create_positions_df(spark, left),
        create_positions_df(spark, right, "site"),
        "id",
        "site",
        30,
    )
    assert_same_rows(actual, expected)
