"""Tests for coordinate validation and for great-circle and geodesic distances."""

from __future__ import annotations

from math import inf, nan

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cairnway.functions.coordinates import LAT_LON, in_bounding_box, verdict
from cairnway.functions.ellipsoid import geodesic_lengths_m
from cairnway.functions.metrics import get_metric
from cairnway.operators.distance import (
    distance_join,
    distance_summary,
    geodesic_distance,
    great_circle_distance,
    valid_coordinates,
)
from cairnway.plans import journeys
from cairnway.plans.tables_sql import usable, valid
from cairnway.session import create_local_df
from tests.geodesics import geodesic_distance_by_integration
from tests.support import (
    pairwise_distances,
    assert_same_rows,
    create_positions_df,
    to_sorted_rows,
    run_sql,
)

A, B = ("lat1", "lon1"), ("lat2", "lon2")
ENDPOINTS_SCHEMA = "lat1 double, lon1 double, lat2 double, lon2 double"

# Rows are (lat1, lon1, lat2, lon2, great-circle m, geodesic m). The last is Karney's example.
KNOWN_DISTANCES = [
    (10, 20, 10, 20, 0.0, 0.0),
    (0, 0, 0, 1, 111195.080, 111319.491),
    (0, 0, 1, 0, 111195.080, 110574.389),
    (0, 179.5, 0, -179.5, 111195.080, 111319.491),
    (0, 0, 90, 0, 10007557.221, 10001965.729),
    (89.9, 0, 89.9, 180, 22239.016, 22338.796),
    (0, 0, 0, 180, 20015114.442, 20003931.459),
    (-30, 0, 29.9, 179.8, 19992867.035, 19989832.828),
]


def _compute_distances(spark, endpoints):
    pairs_df = great_circle_distance(
        create_local_df(spark, endpoints, ENDPOINTS_SCHEMA), A, B, "sphere"
    )
    return (
        geodesic_distance(pairs_df, A, B, "ellipsoid")
        .select("sphere", "ellipsoid")
        .collect()
    )


def test_known_distances_in_both_directions(spark):
    endpoints = [row[:4] for row in KNOWN_DISTANCES] + [
        row[2:4] + row[:2] for row in KNOWN_DISTANCES
    ]
    np.testing.assert_allclose(
        _compute_distances(spark, endpoints),
        [row[4:] for row in KNOWN_DISTANCES] * 2,
        0,
        1e-3,
    )


def test_coincident_points_have_exactly_zero_distance(spark):
    assert (
        _compute_distances(spark, [(12.3, 45.6, 12.3, 45.6), (90, 10, 90, -70)])
        == [(0, 0)] * 2
    )


def test_invalid_endpoint_returns_null(spark):
    endpoints = [
        (None, 0, 1, 1),
        (1, 1, 0, None),
        (nan, 0, 1, 1),
        (1, inf, 1, 1),
        (0, 0, 90.1, 0),
    ]
    assert _compute_distances(spark, endpoints) == [(None, None)] * len(endpoints)


@pytest.mark.parametrize("off_antipode", [60, 1, 0.1, 1e-4])
@pytest.mark.parametrize("greatest_lat", [89, 0.5])
def test_geodesics_match_numerical_integration(off_antipode, greatest_lat):
    rng = np.random.default_rng(1)
    lat = rng.uniform(-greatest_lat, greatest_lat, 150)
    north_offset, west_offset = rng.uniform(0, off_antipode, (2, 150))
    endpoints = (
        lat,
        np.zeros(150),
        np.minimum(north_offset - lat, 90),
        180 - west_offset,
    )
    np.testing.assert_allclose(
        geodesic_lengths_m(*endpoints),
        geodesic_distance_by_integration(*endpoints),
        0,
        1e-3,
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.floats(-90, 90), st.floats(-180, 180), st.floats(-90, 90), st.floats(-180, 180)
)
def test_geodesic_to_great_circle_ratio_is_within_search_bounds(lat1, lon1, lat2, lon2):
    metric = get_metric("geodesic")
    sphere_m = pairwise_distances([lat1, lon1], [lat2, lon2]).item()
    geodesic_m = metric.arrays(*np.array([[lat1], [lon1], [lat2], [lon2]])).item()
    assert (
        metric.least_ratio * sphere_m - 1e-6
        <= geodesic_m
        <= metric.greatest_ratio * sphere_m + 1e-6
    )


def test_geodesic_lengths_on_sample_journeys(spark, sample_dir):
    is_valid = f"{valid('from_lat', 'from_lon')} AND {valid('to_lat', 'to_lon')}"
    columns = "journey_id, from_lat, from_lon, to_lat, to_lon"
    ids, *endpoints = run_sql(
        sample_dir, f"SELECT {columns} FROM journeys WHERE {is_valid}"
    )
    invalid_journeys = run_sql(
        sample_dir, f"SELECT journey_id, NULL FROM journeys WHERE NOT ({is_valid})"
    )
    lengths = geodesic_distance_by_integration(*map(np.asarray, endpoints)).tolist()
    expected = [*zip(ids.to_pylist(), lengths), *to_sorted_rows(invalid_journeys)]
    assert_same_rows(
        journeys.geodesic_lengths(spark, sample_dir), expected, tolerance=1e-3
    )


def test_metric_gap_on_sample_journeys(spark, sample_dir):
    is_usable = f"{usable('from_lat', 'from_lon')} AND {usable('to_lat', 'to_lon')}"
    sql = f"SELECT from_lat, from_lon, to_lat, to_lon FROM journeys WHERE {is_usable}"
    endpoints = np.array(to_sorted_rows(run_sql(sample_dir, sql)))
    sphere_m = np.array(
        [pairwise_distances(row[:2], row[2:]).item() for row in endpoints]
    )
    endpoints, sphere_m = endpoints[sphere_m >= 1000], sphere_m[sphere_m >= 1000]
    ratios = geodesic_distance_by_integration(*endpoints.T) / sphere_m
    lat_bands = np.minimum(endpoints[:, 0] // 10, 8)
    expected = [
        (
            int(band) * 10,
            len(band_ratios),
            float(band_ratios.min()),
            float(band_ratios.mean()),
            float(band_ratios.max()),
        )
        for band in set(lat_bands)
        for band_ratios in [ratios[lat_bands == band]]
    ]
    assert_same_rows(journeys.metric_gap(spark, sample_dir), expected, tolerance=1e-8)


def test_coordinate_validation_status_matches_filters(spark):
    cases = {
        "missing": [(None, nan), (1, None)],
        "not_a_number": [(nan, 999)],
        "out_of_range": [(90.01, 0), (0, -inf)],
        "placeholder": [(0, 0), (-0.0, 0)],
        "usable": [(90, -180), (-90, 180), (0, 1)],
    }
    rows = [
        (status, *position)
        for status, positions in cases.items()
        for position in positions
    ]
    df = create_local_df(spark, rows, "expected string, lat double, lon double")
    assert df.filter(verdict(LAT_LON) != df.expected).isEmpty()
    assert valid_coordinates(df).count() == 5
    assert valid_coordinates(df, drop_origin=True).count() == 3


def test_bounding_box_with_and_without_antimeridian_crossing(spark):
    points_df = create_positions_df(
        spark, [(1, 179), (1, -179), (1, 0), (1, 181), (3, 179), (1, nan)]
    )
    for west, east, expected in [(179, -179, [(0,), (1,)]), (-1, 179, [(0,), (2,)])]:
        filtered_df = points_df.filter(in_bounding_box(LAT_LON, (0, west), (2, east)))
        assert to_sorted_rows(filtered_df.select("id")) == expected


@pytest.mark.usefixtures("either_size")
def test_distance_join_keeps_both_sides_and_summarises(spark):
    schema = "site int, lat double, lon double"
    points_df = create_local_df(
        spark, [(1, 0, 1), (1, 0, 0), (1, nan, 0), (2, 0, 0), (None, 0, 0)], schema
    )
    sites_df = create_local_df(spark, [(1, 0, 0)], schema)
    joined_df = distance_join(
        points_df, sites_df, "site", LAT_LON, LAT_LON, "left", "geodesic"
    )
    assert joined_df.columns == [
        "site",
        "lat",
        "lon",
        "lat_right",
        "lon_right",
        "distance_m",
    ]
    unmatched_rows = [(site, 0, None, None, None) for site in (2, None)]
    expected = [(1, 2, 0.0, 55659.745, 111319.491), *unmatched_rows]
    assert_same_rows(distance_summary(joined_df, "site"), expected, tolerance=1e-3)
    assert distance_join(points_df, sites_df, "site", LAT_LON, LAT_LON).count() == 3
