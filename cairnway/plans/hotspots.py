"""Incident density analysis and hotspot detection."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairnway.functions.clock import seconds_between
from cairnway.functions.coordinates import LAT_LON
from cairnway.operators.clusters import density_clusters
from cairnway.operators.density import approximate_counts, busiest_places
from cairnway.operators.map_tiles import tile_counts
from cairnway.operators.radius import TimeWindow, radius_join
from cairnway.plans.tables import load_usable_addresses, load_usable_incidents
from cairnway.session import checkpoint, new_scratch_path
from cairnway.sources.parquet import write_atomically

PROXIMITY_RADIUS_M = 100
DUPLICATE_TIME_WINDOW = timedelta(minutes=30)
N_BUSIEST = 100
NEIGHBOURHOOD_M = 1_000
NEIGHBOURHOOD_TOLERANCE_M = 100
HOTSPOT_RADIUS_M = 40
HOTSPOT_MIN_INCIDENTS = 10
MAX_ZOOM = 16


def near_duplicate_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicates: pairs of incidents within 100 m and 30 minutes of each other."""
    incidents = checkpoint(load_usable_incidents(spark, data_dir, "occurred_at"))
    time_window = TimeWindow(
        "occurred_at", "occurred_at", timedelta(0), DUPLICATE_TIME_WINDOW
    )
    id_cols = ("incident_id", "incident_id_right")
    return (
        radius_join(
            incidents,
            incidents,
            LAT_LON,
            LAT_LON,
            PROXIMITY_RADIUS_M,
            during=time_window,
        )
        .filter("occurred_at < occurred_at_right or incident_id < incident_id_right")
        .select(
            F.least(*id_cols).alias("incident_id"),
            F.greatest(*id_cols).alias("incident_id_right"),
            "distance_m",
            seconds_between(F.col("occurred_at"), F.col("occurred_at_right")).alias(
                "gap_s"
            ),
        )
    )


def busiest_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 addresses by number of incidents within 100 m."""
    addresses = load_usable_addresses(spark, data_dir)
    incidents = load_usable_incidents(spark, data_dir)
    return busiest_places(
        addresses,
        incidents,
        "address_id",
        LAT_LON,
        LAT_LON,
        PROXIMITY_RADIUS_M,
        N_BUSIEST,
    ).withColumnRenamed("n_events", "n_incidents")


def nearby_counts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of incidents within 1 km of each address.

    The count includes all incidents within 900 m and none beyond 1,100 m.
    """
    addresses = load_usable_addresses(spark, data_dir)
    incidents = load_usable_incidents(spark, data_dir)
    return approximate_counts(
        addresses,
        incidents,
        LAT_LON,
        LAT_LON,
        NEIGHBOURHOOD_M,
        NEIGHBOURHOOD_TOLERANCE_M,
    ).select("address_id", "n_nearby")


def incident_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster incidents into hotspots with DBSCAN; a core point needs ten incidents within 40 m."""
    incidents = checkpoint(load_usable_incidents(spark, data_dir))
    return density_clusters(
        incidents, "incident_id", LAT_LON, HOTSPOT_RADIUS_M, HOTSPOT_MIN_INCIDENTS
    ).withColumnRenamed("cluster_id", "hotspot_id")


def incident_map_tiles(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write incident counts per map tile for zoom levels 0 to 16, partitioned by zoom."""
    counts = tile_counts(load_usable_incidents(spark, data_dir), LAT_LON, MAX_ZOOM)
    counts = counts.withColumnRenamed("n_points", "n_incidents")
    return write_atomically(
        counts, target or new_scratch_path(spark, "tiles"), ["zoom"]
    )
