"""Facility location analyses: optimise station positions and select stations by coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairnway.functions.coordinates import LAT_LON
from cairnway.functions.values import non_negative_count
from cairnway.operators.centres import relocate_sites
from cairnway.operators.cover import greedy_cover
from cairnway.operators.median import geometric_medians
from cairnway.plans.coverage import COVER_RADIUS_M
from cairnway.plans.tables import (
    load_assigned_incidents,
    load_usable_addresses,
    load_usable_incidents,
    load_usable_stations,
)

SERVICE_AREA_M = 50_000
N_RELOCATION_ITERATIONS = 5
N_STATIONS_TO_SELECT = 10


def station_relocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relocate stations to incident cluster centroids using five k-means iterations.

    Each incident is assigned to its nearest station, or ignored if there is none within 50 km.
    """
    incidents = load_usable_incidents(spark, data_dir)
    stations = load_usable_stations(spark, data_dir)
    return relocate_sites(
        incidents,
        stations,
        "station_id",
        LAT_LON,
        LAT_LON,
        N_RELOCATION_ITERATIONS,
        SERVICE_AREA_M,
    ).withColumnRenamed("n_points", "n_incidents")


def station_median_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the geometric median of each station's assigned incidents within 50 km.

    ``best_total_m`` is within 0.1% plus one metre of the minimum total distance.
    """
    incidents = load_assigned_incidents(spark, data_dir).filter(
        F.col("distance_m") <= SERVICE_AREA_M
    )
    medians = geometric_medians(incidents, "station_id", LAT_LON)
    return (
        incidents.groupBy("station_id")
        .agg(
            F.count("*").alias("n_incidents"),
            F.sum("distance_m").alias("current_total_m"),
        )
        .join(medians.withColumnRenamed("total_m", "best_total_m"), "station_id")
    )


def station_cover_greedy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily select ten stations, each covering the most additional residents within 5 km."""
    addresses = load_usable_addresses(
        spark, data_dir, non_negative_count(F.col("residents")).alias("residents")
    )
    stations = load_usable_stations(spark, data_dir)
    return greedy_cover(
        addresses,
        stations,
        "residents",
        "station_id",
        LAT_LON,
        LAT_LON,
        COVER_RADIUS_M,
        N_STATIONS_TO_SELECT,
    ).withColumnsRenamed({"added": "new_residents", "covered": "covered_residents"})
