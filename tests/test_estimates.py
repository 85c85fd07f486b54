"""Test that approximations meet their error bounds and counts that skip the pair join are exact."""

from __future__ import annotations

import numpy as np
import pytest

from cairnway.functions.coordinates import LAT_LON
from cairnway.operators import density
from cairnway.plans import assignments, hotspots, positions, vehicles
from cairnway.plans.tables_sql import (
    ADDRESSES,
    ASSIGNED,
    FIXES,
    INCIDENTS,
    great_circle_m,
    usable,
)
from tests.support import (
    pairwise_distances,
    assert_same_rows,
    create_positions_df,
    to_sorted_rows,
    run_sql,
    generate_positions,
)


def _index_by_key(table):
    rows = to_sorted_rows(table)
    by_key = {key: values for key, *values in rows}
    assert len(by_key) == len(rows)
    return by_key


def _pair_with_sql_rows(result_df, data_dir, sql):
    """Pair each row of ``result_df`` with its ``sql`` result row, keyed on the first column."""
    actual = _index_by_key(result_df)
    expected = _index_by_key(run_sql(data_dir, sql))
    assert actual.keys() == expected.keys()
    return [(actual[key], expected[key]) for key in actual]


def test_approx_nearby_counts_within_error_bounds(spark, any_dir):
    sql = f"""
        SELECT address_id, count(*) FILTER ({great_circle_m("a.", "i.")} <= 900),
            count(*) FILTER ({great_circle_m("a.", "i.")} <= 1100)
        FROM {ADDRESSES} a LEFT JOIN {INCIDENTS} i ON i.lat BETWEEN a.lat - 0.01 AND a.lat + 0.01
        GROUP BY 1"""
    counts_df = hotspots.nearby_counts_approx(spark, any_dir)
    for [n_nearby], [lower_bound, upper_bound] in _pair_with_sql_rows(
        counts_df, any_dir, sql
    ):
        assert lower_bound <= n_nearby <= upper_bound


def test_approx_nearest_address_within_error_bounds(spark, any_dir):
    sql = f"""
        SELECT fix_id, [f.lat, f.lon], min({great_circle_m("f.", "a.")})
        FROM {FIXES} f, {ADDRESSES} a GROUP BY 1, 2"""
    address_positions = _index_by_key(
        run_sql(any_dir, f"SELECT address_id, lat, lon FROM {ADDRESSES}")
    )
    nearest_df = vehicles.nearest_address_approx(spark, any_dir)
    for [address_id, distance_m], [position, min_distance_m] in _pair_with_sql_rows(
        nearest_df, any_dir, sql
    ):
        expected_m = pairwise_distances(position, address_positions[address_id]).item()
        assert distance_m == pytest.approx(expected_m, abs=1e-6)
        assert distance_m <= min_distance_m + 10


def test_approx_distance_quantiles_within_error_bounds(spark, any_dir):
    sql = f"SELECT station_id, list(distance_m ORDER BY distance_m) FROM {ASSIGNED} GROUP BY 1"
    quantiles_df = assignments.distance_quantiles_approx(spark, any_dir)
    for [n, *estimates], [distances] in _pair_with_sql_rows(quantiles_df, any_dir, sql):
        assert n == len(distances)
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            ranks = (
                np.flatnonzero(np.isclose(distances, estimate, rtol=0, atol=1e-6)) + 1
            )
            assert abs(ranks - quantile * n).min() <= 0.005 * n + 1


def test_approx_distinct_positions_within_error_bounds(spark, any_dir):
    sql = f"""
        SELECT station_id, count(*), count(DISTINCT (lat + 0, lon + 0))
        FROM incidents WHERE {usable()} GROUP BY 1"""
    estimates_df = positions.distinct_positions_approx(spark, any_dir)
    for [n_rows, estimate], [expected_n_rows, exact] in _pair_with_sql_rows(
        estimates_df, any_dir, sql
    ):
        assert 1 <= estimate <= n_rows == expected_n_rows
        assert abs(estimate - exact) <= 0.05 * exact


@pytest.mark.parametrize("n", [25, 10_000])
def test_busiest_places_matches_brute_force(spark, n):
    places = (
        generate_positions(1, 400, 200)
        + generate_positions(2, 1, 10) * 40
        + generate_positions(3, 20, 50_000)
    )
    events = generate_positions(4, 1_500, 150) + generate_positions(5, 2, 50) * 30
    distances = np.ma.masked_greater(pairwise_distances(places, events), 100)
    counts = distances.count(axis=1)
    expected = [
        (rank, int(place_id), int(counts[place_id]), float(distances[place_id].mean()))
        for rank, place_id in enumerate(np.argsort(-counts, kind="stable")[:n], start=1)
        if counts[place_id]
    ]
    input_dfs = create_positions_df(spark, places), create_positions_df(spark, events)
    assert_same_rows(
        density.busiest_places(*input_dfs, "id", LAT_LON, LAT_LON, 100, n), expected
    )
