"""Analyses of the distance between incidents and their assigned stations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairnway.functions.coordinates import LAT_LON, is_usable
from cairnway.functions.values import tidy_label
from cairnway.operators.distance import distance_join, distance_statistics
from cairnway.operators.nearest import nearest_join
from cairnway.operators.ranking import mode_per_group, top_n_per_group
from cairnway.plans.tables import (
    load_assigned_incidents,
    load,
    load_usable_incidents,
    load_usable_stations,
)
from cairnway.session import checkpoint

N_FARTHEST = 5
K_NEIGHBOURS = 5
MIN_IMPROVEMENT_M = 1.0

# For a station with n distances, a quantile's rank error is at most n / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 1_000
_QUANTILES = {"p50_m": 0.5, "p90_m": 0.9, "p99_m": 0.99}


def distance_to_assigned_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every incident row with its assigned station's name and distance, null if unknown."""
    incidents = load(spark, data_dir, "incidents").select(
        "incident_id", "station_id", *LAT_LON
    )
    stations = load(spark, data_dir, "stations").select(
        "station_id", "station_name", *LAT_LON
    )
    joined = distance_join(
        incidents, stations, "station_id", LAT_LON, LAT_LON, how="left"
    )
    return joined.select("incident_id", "station_id", "station_name", "distance_m")


def assigned_distance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise incidents and distances per assigned ``station_id``, including unmatched IDs."""
    position = (F.when(is_usable(LAT_LON), F.col(name)).alias(name) for name in LAT_LON)
    incidents = load(spark, data_dir, "incidents").select(
        "incident_id", "station_id", *position
    )
    stations = load_usable_stations(spark, data_dir)
    return (
        distance_join(
            incidents.distinct(), stations, "station_id", LAT_LON, LAT_LON, how="left"
        )
        .groupBy("station_id")
        .agg(F.count("*").alias("n_incidents"), *distance_statistics())
    )


def distance_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each station's p50, p90 and p99 distances using mergeable quantile sketches."""
    quantiles = F.percentile_approx(
        "distance_m", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        load_assigned_incidents(spark, data_dir)
        .groupBy("station_id")
        .agg(
            F.count("*").alias("n_incidents"),
            *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
        )
    )


def distance_by_year_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up incident counts and mean geodesic distance by year and category."""
    year = F.year("occurred_at").alias("occurred_year")
    category = tidy_label(F.col("category")).alias("category")
    rollup_level = F.lit(["category", "year", "all"])[F.bit_count(F.grouping_id())]
    return (
        load_assigned_incidents(spark, data_dir, year, category, metric="geodesic")
        .filter(F.col("occurred_year").isNotNull())
        .rollup("occurred_year", "category")
        .agg(
            rollup_level.alias("total_level"),
            F.count("*").alias("n_incidents"),
            F.avg("distance_m").alias("mean_m"),
        )
        .select("total_level", "occurred_year", "category", "n_incidents", "mean_m")
    )


def farthest_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's five farthest incidents: likely wrong coordinates or assignments."""
    order_by = [F.desc("distance_m"), F.asc("incident_id")]
    incidents = load_assigned_incidents(spark, data_dir)
    farthest = top_n_per_group(
        incidents, ["station_id"], order_by, N_FARTHEST, "farthest_rank"
    )
    return farthest.select("station_id", "farthest_rank", "incident_id", "distance_m")


def assigned_vs_nearest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per station how often another one was nearer to its incidents, and by how much."""
    incidents = load_assigned_incidents(spark, data_dir).withColumnRenamed(
        "distance_m", "assigned_m"
    )
    stations = load_usable_stations(spark, data_dir)
    # The two distances are computed differently and may differ by floating-point error.
    assigned_m = F.col("assigned_m")
    nearest_m = F.least("distance_m", "assigned_m")
    return (
        nearest_join(incidents, stations, "station_id")
        .groupBy("station_id")
        .agg(
            F.count("*").alias("n_incidents"),
            F.count_if(assigned_m - nearest_m > MIN_IMPROVEMENT_M).alias("n_nearer"),
            F.avg(assigned_m).alias("mean_assigned_m"),
            F.avg(nearest_m).alias("mean_nearest_m"),
        )
    )


def station_by_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a station for each unassigned incident by k-NN vote (k=5) over assigned incidents.

    Distances are rounded to the millimetre so that equidistant incidents tie and are ordered by ID.
    """
    incidents = checkpoint(load_usable_incidents(spark, data_dir, "station_id"))
    unassigned = incidents.filter("station_id is null").drop("station_id")
    assigned = incidents.filter("station_id is not null")
    neighbours = nearest_join(
        unassigned, assigned, "incident_id", k=K_NEIGHBOURS, resolution_m=0.001
    )
    return mode_per_group(neighbours, "incident_id", "station_id", "n_votes").select(
        "incident_id",
        F.col("station_id").alias("suggested_station_id"),
        F.col("n_votes").cast("int"),
    )
