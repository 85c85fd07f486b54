"""Regression models for incident response time."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cairnway.functions.clock import timestamp_ntz_literal
from cairnway.functions.values import tidy_label
from cairnway.operators.regression import TravelTimeModel, linear_fit_aggregates
from cairnway.plans.tables import MAX_PLAUSIBLE_DISTANCE_M, load_assigned_incidents
from cairnway.session import checkpoint, new_scratch_path
from cairnway.sources.parquet import write_atomically

MIN_EXAMPLES = 10
MIN_SPREAD_M = 100
TRAIN_BEFORE = "2024-01-01"

_LOG = logging.getLogger(__name__)


def response_time_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of response time on distance for each station.

    A meaningful fit needs at least ten labelled examples with distances spanning more than 100 m,
    so other stations are excluded.
    """
    return (
        _load_plausible_trips(spark, data_dir)
        .filter(_is_labelled())
        .groupBy("station_id")
        .agg(
            F.count("*").alias("n_incidents"),
            (F.max("distance_m") - F.min("distance_m")).alias("spread_m"),
            *linear_fit_aggregates(F.col("response_s"), F.col("distance_m") / 1000),
        )
        .filter(
            (F.col("n_incidents") >= MIN_EXAMPLES) & (F.col("spread_m") > MIN_SPREAD_M)
        )
        .drop("spread_m")
        .toDF("station_id", "n_incidents", "intercept_s", "seconds_per_km", "rmse_s")
    )


def response_time_model(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    train_before: str = TRAIN_BEFORE,
) -> DataFrame:
    """Train a response time model on incidents before ``train_before`` and score the later ones.

    Dispatch delay depends on category; travel pace depends on station and hour. Writes the
    ``predictions`` and ``error`` (mean absolute error on labelled rows) tables under ``target``.
    """
    target = target or new_scratch_path(spark, "response")
    trips = _load_plausible_trips(
        spark,
        data_dir,
        tidy_label(F.col("category")).alias("category"),
        F.hour("occurred_at").alias("hour"),
        (F.col("occurred_at") < timestamp_ntz_literal(train_before)).alias("is_past"),
    )
    trips = checkpoint(trips.drop("lat", "lon"))
    model = TravelTimeModel.fit(
        trips.filter(F.col("is_past") & _is_labelled()),
        "response_s",
        delay_by=["category"],
        pace_by=["station_id", "hour"],
    )
    predictions = model.predict(trips.filter("not is_past"))
    predictions = write_atomically(
        predictions.select("incident_id", "distance_m", "predicted_s", "response_s"),
        f"{target}/predictions",
    )
    metrics = predictions.filter(_is_labelled()).agg(
        F.count("*").alias("n_labelled"),
        F.avg(F.abs(F.col("predicted_s") - F.col("response_s"))).alias(
            "mean_absolute_error_s"
        ),
    )
    _LOG.info(
        "from %s on: %s",
        train_before,
        write_atomically(metrics, f"{target}/error").first(),
    )
    return predictions.drop("response_s")


def _load_plausible_trips(
    spark: SparkSession, data_dir: str, *columns: Column
) -> DataFrame:
    trips = load_assigned_incidents(spark, data_dir, "response_s", *columns)
    return trips.filter(F.col("distance_m") <= MAX_PLAUSIBLE_DISTANCE_M)


def _is_labelled() -> Column:
    return F.col("response_s") >= 0
