"""Tests for the response time model, evaluated on held-out incidents."""

from __future__ import annotations

import numpy as np
import pyarrow.parquet as pq
import pytest

from cairnway.operators.regression import TravelTimeModel
from cairnway.plans.response import response_time_model
from cairnway.plans.tables_sql import ASSIGNED
from cairnway.session import create_local_df
from tests.support import assert_matches_sql, assert_same_rows, to_sorted_rows, run_sql

BEFORE_CUTOFF_SQL = (
    f"{ASSIGNED} WHERE distance_m <= 100000 AND occurred_at < '2024-01-01'"
)
FROM_CUTOFF_SQL = (
    f"{ASSIGNED} WHERE distance_m <= 100000 AND occurred_at >= '2024-01-01'"
)


def test_every_holdout_incident_has_prediction_in_range(spark, any_dir):
    predictions = response_time_model(spark, any_dir)
    sql = f"SELECT incident_id, distance_m FROM {FROM_CUTOFF_SQL}"
    assert_matches_sql(predictions.drop("predicted_s"), any_dir, sql)
    assert all(0 <= row.predicted_s < 1e5 for row in predictions.collect())


def test_model_beats_median_baseline_and_reports_mae(spark, sample_dir, tmp_path):
    label_filter = "AND response_s >= 0"
    predictions = response_time_model(spark, sample_dir, str(tmp_path)).drop(
        "distance_m"
    )
    labels = run_sql(
        sample_dir,
        f"SELECT incident_id, response_s FROM {FROM_CUTOFF_SQL} {label_filter}",
    )
    predictions, labels = dict(to_sorted_rows(predictions)), dict(
        to_sorted_rows(labels)
    )
    [[median]] = to_sorted_rows(
        run_sql(
            sample_dir,
            f"SELECT median(response_s) FROM {BEFORE_CUTOFF_SQL} {label_filter}",
        )
    )

    mae = np.mean(
        [abs(predictions[incident_id] - label) for incident_id, label in labels.items()]
    )
    assert mae < 0.25 * np.mean([abs(median - label) for label in labels.values()])
    assert to_sorted_rows(pq.read_table(tmp_path / "error")) == [
        (len(labels), pytest.approx(mae))
    ]


def test_holdout_labels_do_not_leak_into_predictions(spark, awkward_dir, tmp_path):
    label_override = "if(occurred_at >= '2024-01-01', 99999, response_s) AS response_s"
    for name, columns in {
        "incidents": f"* REPLACE ({label_override})",
        "stations": "*",
    }.items():
        table = run_sql(awkward_dir, f"SELECT {columns} FROM {name}")
        pq.write_table(table, tmp_path / f"{name}.parquet")
    predictions = response_time_model(spark, str(tmp_path))
    assert_same_rows(predictions, response_time_model(spark, awkward_dir))


def test_predictions_are_null_without_training_data(spark, awkward_dir):
    predictions = response_time_model(spark, awkward_dir, train_before="2000-01-01")
    assert {row.predicted_s for row in predictions.collect()} == {None}


@pytest.mark.parametrize("seconds", [[300], [0, 0], [100, 200]])
def test_model_handles_unseen_categories_with_small_training_set(spark, seconds):
    schema = "kind string, station int, distance_m double, seconds int"
    trips = create_local_df(spark, [(None, 1, 0.0, value) for value in seconds], schema)
    model = TravelTimeModel.fit(trips, "seconds", ["kind"], ["station"])
    predictions = model.predict(create_local_df(spark, [("new", 2, 0.0, None)], schema))
    assert min(seconds) - 1 <= predictions.first().predicted_s <= max(seconds) + 1


def test_model_learns_per_station_pace(spark):
    paces = {1666: 0.05, 3380: 0.15, None: 0.1}
    rows = [
        ("a", s, 100.0 * n, pace * 100 * n)
        for s, pace in paces.items()
        for n in range(1, 200)
    ]
    trips = create_local_df(
        spark, rows, "kind string, station int, distance_m double, seconds double"
    )
    model = TravelTimeModel.fit(trips, "seconds", ["kind"], ["station"])
    predictions = model.predict(trips.filter("distance_m = 10000")).collect()
    assert {row.station: row.predicted_s / 1e4 for row in predictions} == pytest.approx(
        paces, 0.05
    )
