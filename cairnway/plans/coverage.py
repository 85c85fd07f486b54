"""Station coverage of incidents and addresses, based on proximity rather than assignment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cairnway.functions.coordinates import LAT_LON
from cairnway.functions.values import non_negative_count
from cairnway.operators.distance import distance_summary, valid_coordinates
from cairnway.operators.nearest import nearest_join, with_nearest
from cairnway.operators.radius import radius_join
from cairnway.operators.site_index import ValidAt
from cairnway.plans.tables import (
    load,
    load_usable_addresses,
    load_usable_incidents,
    load_usable_stations,
)
from cairnway.session import new_scratch_path
from cairnway.sources.parquet import write_atomically

N_NEAREST = 3
CALL_OUT_RADIUS_M = 3_000
COVER_RADIUS_M = 5_000
BAND_LOWER_BOUNDS_M = (0, 1_000, 2_000, 5_000, 10_000, 50_000)


def nearest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three nearest stations for each incident."""
    incidents = load_usable_incidents(spark, data_dir)
    stations = load_usable_stations(spark, data_dir)
    nearest = nearest_join(incidents, stations, "station_id", k=N_NEAREST)
    return nearest.select("incident_id", "nearest_rank", "station_id", "distance_m")


def nearest_open_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nearest station open on the day of each dated incident, or null if none was."""
    incidents = load_usable_incidents(
        spark, data_dir, F.col("occurred_at").cast("date").alias("day")
    )
    return nearest_join(
        incidents.filter(F.col("day").isNotNull()),
        load_usable_stations(spark, data_dir, "opened_on", "closed_on"),
        "station_id",
        how="left",
        valid_at=ValidAt("day", "opened_on", "closed_on"),
    ).select("incident_id", "station_id", "distance_m")


def stations_around_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each incident row to every station within 3 km, identified by ``station_id_right``."""
    incidents = valid_coordinates(load(spark, data_dir, "incidents"), drop_origin=True)
    return radius_join(
        incidents.select("incident_id", "station_id", *LAT_LON),
        load_usable_stations(spark, data_dir, "station_name"),
        LAT_LON,
        LAT_LON,
        CALL_OUT_RADIUS_M,
    ).select(
        "incident_id", "station_id", "station_id_right", "station_name", "distance_m"
    )


def nearest_station_report(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Summarise incidents by nearest station and write the report to ``target``."""
    stations = load_usable_stations(spark, data_dir, "station_name")
    incidents = load_usable_incidents(spark, data_dir)
    nearest = nearest_join(incidents, stations.drop("station_name"), "station_id")
    report = (
        stations.select("station_id", "station_name")
        .join(distance_summary(nearest, "station_id"), "station_id")
        .withColumnRenamed("n_distances", "n_incidents")
    )
    return write_atomically(report, target or new_scratch_path(spark, "report"))


def distance_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket each year's incidents by distance to the nearest station, with cumulative shares."""
    incidents = load_usable_incidents(
        spark, data_dir, F.year("occurred_at").alias("occurred_year")
    )
    band = F.greatest(
        *(
            F.when(F.col("distance_m") >= lower_bound, lower_bound)
            for lower_bound in BAND_LOWER_BOUNDS_M
        )
    )
    year_window = Window.partitionBy("occurred_year")
    running_total = F.sum("n_incidents").over(year_window.orderBy("band_from_m"))
    return (
        nearest_join(incidents, load_usable_stations(spark, data_dir), "station_id")
        .groupBy("occurred_year", band.alias("band_from_m"))
        .agg(F.count("*").alias("n_incidents"))
        .withColumn(
            "running_share", running_total / F.sum("n_incidents").over(year_window)
        )
    )


def catchment_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute incidents per 1,000 residents in each nearest-station catchment area."""
    stations = load_usable_stations(spark, data_dir)
    locations = load_usable_incidents(spark, data_dir).unionByName(
        load_usable_addresses(
            spark, data_dir, non_negative_count(F.col("residents")).alias("residents")
        ),
        allowMissingColumns=True,
    )
    totals = (
        nearest_join(locations, stations, "station_id")
        .groupBy("station_id")
        .agg(
            F.count("incident_id").alias("n_incidents"),
            F.count("address_id").alias("n_addresses"),
            F.sum("residents").alias("n_residents"),
        )
    )
    return (
        stations.select("station_id")
        .join(totals, "station_id", "left")
        .fillna(0)
        .withColumn(
            "per_thousand", F.try_divide(1000 * F.col("n_incidents"), "n_residents")
        )
    )


def coverage_by_postal_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count addresses per postal code with no station, or only one, within 5 km."""
    addresses = load_usable_addresses(spark, data_dir, "postal_code", "residents")
    stations = load_usable_stations(spark, data_dir)
    n_stations = F.size("nearest")
    uncovered_residents = F.when(
        n_stations == 0, non_negative_count(F.col("residents"))
    ).otherwise(0)
    return (
        with_nearest(
            addresses, stations, "station_id", k=2, max_distance_m=COVER_RADIUS_M
        )
        .groupBy("postal_code")
        .agg(
            F.count("*").alias("n_addresses"),
            F.count_if(n_stations == 0).alias("n_uncovered"),
            F.count_if(n_stations == 1).alias("n_single"),
            F.sum(uncovered_residents).alias("residents_uncovered"),
        )
    )


def station_closure_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare address-to-station distances before and after closing each station individually.

    ``fallback_station_id`` is the station that would take over the most affected addresses by count.
    """
    addresses = load_usable_addresses(spark, data_dir)
    stations = load_usable_stations(spark, data_dir)
    primary = F.get("nearest", 0)
    fallback = F.get("nearest", 1)
    fallback_sort_key = F.struct(-F.col("n"), "fallback_id")
    return (
        with_nearest(addresses, stations, "station_id", k=2)
        .groupBy(
            primary.station_id.alias("station_id"),
            fallback.station_id.alias("fallback_id"),
        )
        .agg(
            F.count(primary.station_id).alias("n"),
            F.sum(primary.distance_m).alias("now_m"),
            F.sum(fallback.distance_m).alias("after_m"),
            F.max(fallback.distance_m).alias("max_after_m"),
        )
        .filter("n > 0")
        .groupBy("station_id")
        .agg(
            F.sum("n").alias("n_addresses"),
            (F.sum("now_m") / F.sum("n")).alias("mean_now_m"),
            (F.sum("after_m") / F.sum("n")).alias("mean_after_m"),
            F.max("max_after_m").alias("max_after_m"),
            F.min_by("fallback_id", fallback_sort_key).alias("fallback_station_id"),
        )
    )
