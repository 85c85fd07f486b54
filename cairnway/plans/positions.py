"""Data quality checks for incident coordinates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cairnway.functions.coordinates import LAT_LON, is_origin, is_unusable, verdict
from cairnway.functions.sphere import great_circle_m
from cairnway.operators.distance import distance_join, valid_coordinates
from cairnway.plans.tables import MAX_PLAUSIBLE_DISTANCE_M, load, load_usable_stations
from cairnway.session import new_scratch_path
from cairnway.sources.parquet import write_atomically

# An HLL sketch with 2**14 registers has a standard error of 0.8% and is exact for small groups.
_SKETCH_BITS = 14


def incidents_with_valid_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incident rows with in-range coordinates; ``at_origin`` flags (0, 0) placeholders."""
    valid_df = valid_coordinates(load(spark, data_dir, "incidents"))
    return valid_df.select(
        "incident_id", *LAT_LON, is_origin(LAT_LON).alias("at_origin")
    )


def coordinate_quality(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Count incident rows by assigned station and coordinate validation result.

    Also splits the rows into ``usable`` and ``quarantine`` tables under ``target``.
    """
    target = target or new_scratch_path(spark, "coordinates")
    incidents = load(spark, data_dir, "incidents")
    usable_df = write_atomically(
        valid_coordinates(incidents, drop_origin=True), f"{target}/usable"
    )
    quarantine_df = incidents.filter(is_unusable(LAT_LON)).withColumn(
        "verdict", verdict(LAT_LON)
    )
    station_row_count = F.sum("n_rows").over(Window.partitionBy("station_id"))
    return (
        write_atomically(quarantine_df, f"{target}/quarantine")
        .select("station_id", "verdict")
        .union(usable_df.select("station_id", F.lit("usable")))
        .groupBy("station_id", "verdict")
        .agg(F.count("*").alias("n_rows"))
        .withColumn("row_share", F.col("n_rows") / station_row_count)
    )


def swapped_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect incidents with swapped latitude and longitude and return the corrected coordinates.

    Coordinates count as swapped if they are invalid or more than 100 km from the assigned station,
    but within that distance when reversed. A range check alone misses swaps that stay in range.
    """
    incidents = load(spark, data_dir, "incidents").select(
        "incident_id", "station_id", *LAT_LON
    )
    stations = load_usable_stations(spark, data_dir)
    swapped_position = ("lon", "lat")
    original_distance_m = great_circle_m(LAT_LON, ("lat_right", "lon_right"))
    return (
        distance_join(incidents, stations, "station_id", swapped_position, LAT_LON)
        .filter(F.col("distance_m") <= MAX_PLAUSIBLE_DISTANCE_M)
        .filter(
            original_distance_m.isNull()
            | (original_distance_m > MAX_PLAUSIBLE_DISTANCE_M)
        )
        .selectExpr(
            "incident_id", "station_id", "lon as lat", "lat as lon", "distance_m"
        )
        .distinct()
    )


def distinct_positions_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct incident positions per station; a low count suggests a default value."""
    sketch = F.hll_sketch_agg(F.xxhash64(*LAT_LON), _SKETCH_BITS)
    return (
        valid_coordinates(load(spark, data_dir, "incidents"), drop_origin=True)
        .groupBy("station_id")
        .agg(
            F.count("*").alias("n_rows"),
            F.least(F.hll_sketch_estimate(sketch), F.count("*")).alias("n_positions"),
        )
    )
