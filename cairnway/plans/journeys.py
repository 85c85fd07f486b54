"""Distances, nearby stations and station-to-station flows for supply journeys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairnway.functions.coordinates import LAT_LON, Position, is_usable
from cairnway.operators.corridor import corridor_join
from cairnway.operators.distance import geodesic_distance, great_circle_distance
from cairnway.operators.nearest import nearest_join
from cairnway.operators.radius import radius_join
from cairnway.plans.tables import load, load_usable_stations
from cairnway.session import repartition_if_small

START: Position = ("from_lat", "from_lon")
DESTINATION: Position = ("to_lat", "to_lon")

SUPPLY_RANGE_M = 500_000
STATION_RADIUS_M = 50_000
ROUTE_BUFFER_M = 5_000
MIN_COMPARISON_LENGTH_M = 1_000


def great_circle_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each journey's great-circle distance, or null if either endpoint is invalid."""
    journeys = great_circle_distance(
        load(spark, data_dir, "journeys"), START, DESTINATION
    )
    return journeys.select("journey_id", "distance_m")


def geodesic_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each journey's WGS-84 geodesic distance, or null if either endpoint is invalid."""
    journeys = geodesic_distance(load(spark, data_dir, "journeys"), START, DESTINATION)
    return journeys.select("journey_id", "distance_m")


def metric_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the ratio of geodesic to great-circle distance by 10-degree latitude band.

    Shows where the spherical approximation is accurate enough.
    """
    journeys = _load_usable_journeys(spark, data_dir).filter(
        F.col("length_m") >= MIN_COMPARISON_LENGTH_M
    )
    lat_band = F.least(F.floor(F.floor("from_lat") / 10) * 10, F.lit(80)).cast("int")
    ratio = F.col("geodesic_m") / F.col("length_m")
    return (
        geodesic_distance(journeys, START, DESTINATION, "geodesic_m")
        .groupBy(lat_band.alias("lat_band"))
        .agg(
            F.count("*").alias("n_journeys"),
            F.min(ratio).alias("min_ratio"),
            F.avg(ratio).alias("mean_ratio"),
            F.max(ratio).alias("max_ratio"),
        )
    )


def nearest_station_to_destination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nearest station to each usable destination, by geodesic distance."""
    destinations = _load_usable_destinations(spark, data_dir)
    stations = load_usable_stations(spark, data_dir)
    nearest = nearest_join(
        destinations, stations, "station_id", DESTINATION, metric="geodesic"
    )
    return nearest.select("journey_id", "station_id", "distance_m")


def stations_around_destination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all stations within 500 km of each usable destination, by geodesic distance."""
    destinations = repartition_if_small(_load_usable_destinations(spark, data_dir))
    stations = load_usable_stations(spark, data_dir)
    pairs = radius_join(
        destinations, stations, DESTINATION, LAT_LON, SUPPLY_RANGE_M, "geodesic"
    )
    return pairs.select("journey_id", "station_id", "distance_m")


def stations_along_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stations within 5 km of each route, with offset and along-track distance in metres."""
    journeys = _load_usable_journeys(spark, data_dir)
    stations = load_usable_stations(spark, data_dir)
    pairs = corridor_join(
        journeys, stations, START, DESTINATION, LAT_LON, ROUTE_BUFFER_M
    )
    rounded_distances = (
        F.floor(F.col(name) + 0.5).alias(name) for name in ("offset_m", "along_m")
    )
    return pairs.select("journey_id", "station_id", *rounded_distances)


def journey_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate journey count and total distance by origin and destination station.

    Each endpoint is assigned its nearest station, or null if there is none within 50 km.
    """
    stations = load_usable_stations(spark, data_dir)

    def add_nearest_station(
        journeys: DataFrame, endpoint: Position, output_col: str
    ) -> DataFrame:
        return nearest_join(
            journeys,
            stations,
            "station_id",
            endpoint,
            how="left",
            max_distance_m=STATION_RADIUS_M,
        ).select(*journeys.columns, F.col("station_id").alias(output_col))

    return (
        _load_usable_journeys(spark, data_dir)
        .transform(add_nearest_station, START, "from_station_id")
        .transform(add_nearest_station, DESTINATION, "to_station_id")
        .groupBy("from_station_id", "to_station_id")
        .agg(F.count("*").alias("n_journeys"), F.sum("length_m").alias("total_m"))
    )


def _load_usable_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    journeys = load(spark, data_dir, "journeys")
    return journeys.filter(is_usable(DESTINATION)).select("journey_id", *DESTINATION)


def _load_usable_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    journeys = load(spark, data_dir, "journeys").filter(
        is_usable(START) & is_usable(DESTINATION)
    )
    endpoints = journeys.select("journey_id", *START, *DESTINATION)
    return great_circle_distance(endpoints, START, DESTINATION, "length_m")
