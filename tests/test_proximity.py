"""Tests for nearest-neighbour and radius joins, checked against a brute-force distance matrix."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from math import nan

import numpy as np
import pytest
from pyspark.sql import functions as F

from cairnway.functions.coordinates import LAT_LON
from cairnway.functions.ellipsoid import geodesic_lengths_m
from cairnway.functions.metrics import get_metric
from cairnway.operators import kdtree, tiles
from cairnway.operators.distance import geodesic_distance, weighted_positions
from cairnway.operators.nearest import (
    find_isolated_points,
    nearest_join,
    downsample_sites,
)
from cairnway.operators.radius import TimeWindow, radius_join
from cairnway.operators.range_sum import sum_weights_within_radius
from cairnway.operators.site_index import SearchParams, ValidAt
from cairnway.session import create_local_df
from tests.support import (
    METRES_PER_DEGREE,
    pairwise_distances,
    assert_same_rows,
    create_positions_df,
    physical_plan,
    to_sorted_rows,
    generate_positions,
    vectors,
)

POINTS = (
    generate_positions(1, 150, 400)
    + generate_positions(2, 30, 5e6)
    + [(90.0, 12.0), (-21.0, -180.0)]
)
SITES = (
    generate_positions(3, 120, 400)
    + generate_positions(4, 20, 5e6)
    + generate_positions(5, 1, 400) * 60
    + POINTS[:3]
)


def _compute_distance_matrix(metric):
    if metric == "great_circle":
        return pairwise_distances(POINTS, SITES)
    endpoints = np.array([(*point, *site) for point in POINTS for site in SITES]).T
    return geodesic_lengths_m(*endpoints).reshape(len(POINTS), -1)


def _nearest(spark, points=POINTS, sites=SITES, **options):
    input_dfs = create_positions_df(spark, points), create_positions_df(
        spark, sites, "site"
    )
    joined_df = nearest_join(*input_dfs, "site", **options)
    return joined_df.select("id", "nearest_rank", "site", "distance_m")


def _first(distances, k):
    return [
        (point, rank, int(site), float(row[site]))
        for point, row in enumerate(distances)
        for rank, site in enumerate(np.argsort(row, kind="stable")[:k], start=1)
        if row[site] < np.inf
    ]


@pytest.mark.usefixtures("either_size")
class TestNearest:
    @pytest.mark.parametrize(
        "k, metric", [(1, "geodesic"), (3, "great_circle"), (40, "geodesic")]
    )
    def test_matches_brute_force_neighbours(self, spark, k, metric):
        assert_same_rows(
            _nearest(spark, k=k, metric=metric),
            _first(_compute_distance_matrix(metric), k),
        )

    def test_returns_all_sites_when_fewer_than_k(self, spark):
        expected = _first(pairwise_distances(POINTS, SITES[:30]), 50)
        assert_same_rows(_nearest(spark, sites=SITES[:30], k=50), expected)

    def test_left_join_keeps_invalid_and_unmatched_rows(self, spark):
        distances = pairwise_distances(POINTS, SITES)
        points = [*POINTS, (nan, 1), (None, None), (91, 0)]
        matched_rows = _first(np.where(distances <= 150, distances, np.inf), 2)
        unmatched_ids = set(range(len(points))) - {row[0] for row in matched_rows}
        actual_df = _nearest(spark, points, k=2, how="left", max_distance_m=150)
        assert_same_rows(
            actual_df,
            matched_rows + [(point, None, None, None) for point in unmatched_ids],
        )

    def test_no_matches_without_valid_sites(self, spark):
        actual_df = _nearest(spark, [(1, 1)], [(nan, 1)], how="left")
        assert to_sorted_rows(actual_df) == [(0, None, None, None)]

    def test_breaks_ties_by_smallest_id(self, spark):
        sites = [(0, 1), (0, -1), (90, 50), (90, -20), (-40, -180), (-40, 180)]
        actual_df = _nearest(spark, [(0, 0), (89, -20), (-40, 179)], sites).select(
            "id", "site"
        )
        assert to_sorted_rows(actual_df) == [(0, 0), (1, 2), (2, 4)]

    def test_distances_can_be_rounded_before_ranking(self, spark):
        sites = [(0, 1e-4 + 1e-10), (0, -1e-4)]
        assert _nearest(spark, [(0, 0)], sites).first().site == 1
        assert _nearest(spark, [(0, 0)], sites, resolution_m=0.001).first().site == 0

    def test_duplicate_rows_are_each_matched(self, spark):
        points_df = create_positions_df(spark, POINTS[:1] * 300).drop("id")
        assert (
            nearest_join(
                points_df, create_positions_df(spark, SITES), "id", k=2
            ).count()
            == 600
        )

    def test_matches_sites_only_within_validity_interval(self, spark):
        start_date = F.lit(date(2024, 1, 1))
        points_df = create_positions_df(spark, POINTS).withColumn(
            "day", start_date + F.expr("int(id % 40)")
        )
        sites_df = create_positions_df(spark, SITES, "site").withColumns(
            {
                "start": start_date + F.expr("nullif(int(site % 30), 0)"),
                "end": start_date + F.expr("int(site % 30) + 2"),
            }
        )
        age_days = np.subtract.outer(
            np.arange(len(POINTS)) % 40, np.arange(len(SITES)) % 30
        )
        distances = np.where(
            (age_days == 0) | (age_days == 1), pairwise_distances(POINTS, SITES), np.inf
        )
        actual_df = nearest_join(
            points_df, sites_df, "site", k=2, valid_at=ValidAt("day", "start", "end")
        )
        assert_same_rows(
            actual_df[["id", "nearest_rank", "site", "distance_m"]],
            _first(distances, 2),
        )

    def test_finds_isolated_points(self, spark):
        distances = pairwise_distances(SITES, SITES) + np.diag([np.inf] * len(SITES))
        expected = [
            (point, site, distance_m)
            for point, _, site, distance_m in _first(distances, 1)
            if distance_m > 200
        ]
        assert_same_rows(
            find_isolated_points(create_positions_df(spark, SITES), "id", LAT_LON, 200),
            expected,
        )
        isolated_df = find_isolated_points(
            create_positions_df(spark, [(1, 1)]), "id", LAT_LON, 200
        )
        assert to_sorted_rows(isolated_df) == [(0, None, None)]


def test_small_site_table_uses_single_udf_call_and_no_shuffle(spark):
    plan = physical_plan(_nearest(spark, k=3))
    assert "Exchange" not in plan
    assert plan.count(") ArrowEvalPython") == 1


@pytest.mark.usefixtures("as_if_large")
def test_broadcast_strategy_rejects_oversized_site_table(spark):
    with pytest.raises(ValueError, match="too large"):
        _nearest(spark, strategy="broadcast")


@pytest.mark.usefixtures("as_if_large")
def test_tile_size_stays_bounded_when_area_limit_is_reached(spark, monkeypatch):
    monkeypatch.setattr(tiles, "MAX_AREAS", 2)
    params = SearchParams(
        "id", LAT_LON, 1, get_metric("great_circle"), np.inf, 0.0, None
    )
    tiled_df, _ = tiles.partition_into_tiles(
        create_positions_df(spark, generate_positions(6, 2_000, 400)), params, LAT_LON
    )
    tile_sizes = [
        row["count"] for row in tiled_df.groupBy(tiles.TILE).count().collect()
    ]
    assert sum(tile_sizes) == 2_000 and max(tile_sizes) <= 2 * tiles.SITES_PER_TILE
    assert_same_rows(
        _nearest(spark, k=3), _first(_compute_distance_matrix("great_circle"), 3)
    )


def test_grid_strategy_matches_broadcast_without_sending_payload_to_python(spark):
    # Arrow cannot serialise this type to Python, so the join fails if it sends the payload column.
    points_df = create_positions_df(spark, POINTS).withColumn(
        "payload", F.expr("make_ym_interval(1, int(id))")
    )
    grid_df, broadcast_df = (
        nearest_join(
            points_df,
            create_positions_df(spark, SITES, "site"),
            "site",
            k=2,
            strategy=strategy,
        ).withColumn("payload", F.col("payload").cast("string"))
        for strategy in ("grid", "broadcast")
    )
    assert_same_rows(grid_df, broadcast_df)


def test_coincident_points_just_outside_radius_are_not_compared_pairwise(spark):
    def create_points_df(north_m, n_rows=1_000_000):
        position = {"lat": F.lit(north_m / METRES_PER_DEGREE), "lon": F.lit(10.0)}
        return spark.range(n_rows).withColumns(position)

    pairs_df = radius_join(
        create_points_df(0),
        create_points_df(51).union(create_points_df(49, 2)),
        LAT_LON,
        LAT_LON,
        50,
    )
    assert pairs_df.count() == 2_000_000


@pytest.mark.parametrize(
    "options", [{"k": 0}, {"how": "outer"}, {"metric": "road"}, {"max_distance_m": nan}]
)
def test_rejects_invalid_options(spark, options):
    with pytest.raises(ValueError):
        _nearest(spark, **options)


def test_rejects_input_with_existing_distance_column(spark):
    with_distance_df = create_positions_df(spark, POINTS).withColumn(
        "distance_m", F.lit(1.0)
    )
    with pytest.raises(ValueError, match="rename"):
        nearest_join(with_distance_df, create_positions_df(spark, SITES), "id")
    with pytest.raises(ValueError, match="rename"):
        radius_join(
            create_positions_df(spark, SITES), with_distance_df, LAT_LON, LAT_LON, 1
        )


def test_batched_kdtree_search_includes_nearest_neighbours(monkeypatch):
    monkeypatch.setattr(kdtree, "MAX_OPEN_NODES", 10)
    batches = list(
        kdtree.KdTree(vectors(SITES)).candidates(vectors(POINTS), 1, 2.0, abs)
    )
    candidate_pairs = {pair for points, sites in batches for pair in zip(points, sites)}
    assert len(batches) > 1
    assert candidate_pairs >= set(
        enumerate(pairwise_distances(POINTS, SITES).argmin(axis=1))
    )


def test_downsampling_retains_a_site_near_every_dropped_site(spark):
    retained_sites = to_sorted_rows(
        downsample_sites(create_positions_df(spark, SITES), "id", LAT_LON, 300).select(
            *LAT_LON
        )
    )
    assert len(retained_sites) < len(set(SITES))
    assert pairwise_distances(SITES, retained_sites).min(axis=1).max() <= 300


@pytest.mark.usefixtures("either_size")
def test_known_totals_for_synthetic_global_positions(spark, sample_dir):
    def derive_positions(table, key_col, lat_hash, lon_hash):
        ids_df = spark.read.parquet(f"{sample_dir}/{table}.parquet").select(
            F.col(key_col).alias("id")
        )
        lat = f"(({lat_hash}) % 1200001 - 600000) / 1e4"
        lon = f"(({lon_hash}) % 3600000 - 1800000) / 1e4"
        return ids_df.selectExpr("id", f"{lat} as lat", f"{lon} as lon")

    def compute_totals(pairs_df):
        return pairs_df.selectExpr("count(*)", "sum(bigint(round(distance_m)))").first()

    points_df = derive_positions(
        "customer", "c_custkey", "id*id*31 + id*7919 + 13", "id*id*17 + id*104729 + 7"
    )
    lat_hash = "id*id*53 + id*611953 + 101"
    lon_hash = "id*id*29 + id*1299709 + 211"
    sites_df = derive_positions("supplier", "s_suppkey", lat_hash, lon_hash)
    assert compute_totals(nearest_join(points_df, sites_df, "id", k=3)) == (
        4500,
        6384023399,
    )
    great_circle_df = radius_join(points_df, sites_df, LAT_LON, LAT_LON, 5e5)
    assert compute_totals(great_circle_df) == (289, 98105793)
    geodesic_df = geodesic_distance(
        great_circle_df, LAT_LON, ("lat_right", "lon_right")
    )
    assert compute_totals(geodesic_df) == (289, 98104031)
    # The geodesic metric excludes one pair near the radius boundary and includes another.
    assert compute_totals(
        radius_join(points_df, sites_df, LAT_LON, LAT_LON, 5e5, "geodesic")
    ) == (289, 98101090)


@pytest.mark.usefixtures("either_size")
class TestRadius:
    @pytest.mark.parametrize(
        "radius_m, metric",
        [
            (0, "great_circle"),
            (300, "great_circle"),
            (500, "geodesic"),
            (3e7, "great_circle"),
        ],
    )
    def test_returns_each_pair_once_using_equi_join(self, spark, radius_m, metric):
        distances = _compute_distance_matrix(metric)
        points_df = create_positions_df(spark, [*POINTS, (nan, 0)])
        sites_df = create_positions_df(spark, [*SITES, (0, None)])
        pairs_df = radius_join(points_df, sites_df, LAT_LON, LAT_LON, radius_m, metric)
        expected = [
            (point, site, float(distances[point, site]))
            for point, site in np.argwhere(distances <= radius_m).tolist()
        ]
        assert_same_rows(pairs_df.select("id", "id_right", "distance_m"), expected)
        assert not any(
            join_type in physical_plan(pairs_df)
            for join_type in ("NestedLoop", "Cartesian")
        )

    @pytest.mark.parametrize("radius_m", [0, 600, 8e6])
    def test_sums_weights_within_radius_of_each_point(self, spark, radius_m):
        counts = (pairwise_distances(POINTS, SITES) <= radius_m).sum(axis=1).tolist()
        weighted_df = weighted_positions(create_positions_df(spark, SITES), LAT_LON)
        actual_df = sum_weights_within_radius(
            create_positions_df(spark, POINTS), weighted_df, radius_m
        )
        assert_same_rows(
            actual_df, [(*point, n) for point, n in zip(POINTS, counts) if n]
        )

    @pytest.mark.usefixtures("other_time_zone")
    @pytest.mark.parametrize(
        "start", [datetime(2023, 3, 12, 1, 5), datetime(1969, 12, 31, 23, 5)]
    )
    def test_time_window_bounds_are_inclusive(self, spark, start):
        microsecond = timedelta(microseconds=1)
        hour = timedelta(hours=1)
        times = [
            start - microsecond,
            start,
            start + hour,
            start + hour + microsecond,
            None,
        ]
        schema = "id int, at timestamp_ntz, lat double, lon double"
        df = create_local_df(
            spark, [(i, time, 1, 1) for i, time in enumerate(times)], schema
        )
        window = TimeWindow("at", "at", timedelta(0), hour)
        pairs_df = radius_join(
            df.filter("id = 1"), df, LAT_LON, LAT_LON, 10, during=window
        )
        assert to_sorted_rows(pairs_df.select("id_right")) == [(1,), (2,)]
