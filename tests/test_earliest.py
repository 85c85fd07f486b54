"""Tests for the earliest-match join, checked against brute-force distances and time deltas."""

from __future__ import annotations

from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from cairnway import TimeWindow, earliest_join
from cairnway.functions.clock import timestamp_ntz_literal
from cairnway.functions.coordinates import LAT_LON
from cairnway.session import create_local_df
from tests.support import (
    METRES_PER_DEGREE,
    pairwise_distances,
    assert_same_rows,
    get_plan_metric,
    generate_positions,
)

START_TIME = datetime(2023, 3, 12, 1, 30)
ONE_HOUR_WINDOW = TimeWindow("time", "time", timedelta(0), timedelta(hours=1))


def _table(spark, rows):
    return create_local_df(
        spark, rows, "id long, time timestamp_ntz, lat double, lon double"
    )


def _joined(left_df, right_df, window=ONE_HOUR_WINDOW):
    return earliest_join(left_df, right_df, "id", "id", LAT_LON, LAT_LON, 150, window)


@pytest.mark.usefixtures("either_size", "other_time_zone")
def test_returns_earliest_match_per_row(spark):
    positions = generate_positions(1, 800, 250), generate_positions(2, 2_500, 250) * 2
    minutes = [
        np.random.default_rng(len(side)).integers(600, size=len(side))
        for side in positions
    ]
    distances, time_deltas = (
        pairwise_distances(*positions),
        minutes[1] - minutes[0][:, None],
    )
    time_deltas = np.where(
        (distances <= 150) & (time_deltas >= -5) & (time_deltas <= 40),
        time_deltas,
        np.inf,
    )
    earliest_pairs = enumerate(time_deltas.argmin(axis=1).tolist())
    expected = [
        (*pair, float(distances[pair]))
        for pair in earliest_pairs
        if time_deltas[pair] < np.inf
    ]
    assert 400 < len(expected) < 800

    left_df, right_df = (
        _table(
            spark,
            [
                (i, START_TIME + timedelta(minutes=int(offsets[i])), *point)
                for i, point in enumerate(side)
            ],
        )
        for side, offsets in zip(positions, minutes)
    )
    window = TimeWindow("time", "time", timedelta(minutes=-5), timedelta(minutes=40))
    assert_same_rows(
        _joined(left_df, right_df, window).select("id", "id_right", "distance_m"),
        expected,
    )


def test_handles_invalid_rows_duplicates_and_empty_inputs(spark):
    invalid_rows = [
        (1, None, 5.0, 5.0),
        (2, START_TIME, None, 5.0),
        (3, START_TIME, float("nan"), 5.0),
    ]
    df = _table(
        spark,
        [
            *invalid_rows,
            (4, START_TIME, 5.0, 5.0),
            (4, START_TIME, 5.0, 5.0),
            (5, START_TIME, 5.0, 5.0),
        ],
    )
    assert_same_rows(_joined(df, df).select("id", "id_right"), [(4, 4), (5, 4)])
    assert (
        _joined(df, _table(spark, [])).isEmpty()
        and _joined(_table(spark, []), df).isEmpty()
    )


def test_dense_clusters_do_not_cause_join_explosion(spark):
    def create_cluster_df(north_m, minute):
        time = F.timestamp_add(
            "MILLISECOND",
            F.col("id"),
            timestamp_ntz_literal(f"2023-01-01 12:{minute}:00"),
        )
        lat = (north_m + F.col("id") % 1_000 / 100) / METRES_PER_DEGREE
        return spark.range(200_000).withColumns(
            {"time": time, "lat": lat, "lon": F.lit(10.0)}
        )

    # The right side starts 30 minutes later: a cluster just outside the radius, then one inside it.
    right_df = create_cluster_df(
        F.when(F.col("id") < 100_000, 161).otherwise(100), minute=40
    )
    match_counts_df = (
        _joined(create_cluster_df(0, minute=10), right_df).groupBy("id_right").count()
    )
    assert match_counts_df.collect() == [(100_000, 200_000)]
    assert get_plan_metric(match_counts_df, "InArrow", "pythonNumRowsReceived") == [
        200_000
    ]
