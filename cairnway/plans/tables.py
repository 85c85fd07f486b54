"""Table schemas and loaders for a service that dispatches vehicles from stations to incidents.

Each table is a Parquet file or directory at ``<data_dir>/<name>.parquet``. Timestamps are UTC.
``incidents`` and ``vehicle_fixes`` are feeds that may contain exact duplicate rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from cairnway.functions.coordinates import LAT_LON
from cairnway.operators.distance import distance_join, valid_coordinates
from cairnway.sources.parquet import parquet_scan

SCHEMAS = {
    "incidents": """
        incident_id bigint, occurred_at timestamp_ntz, received_at timestamp_ntz,
        station_id bigint, category string, street_address string, postal_code string,
        lat double, lon double, response_s int, note string""",
    "stations": """
        station_id bigint, station_name string, lat double, lon double,
        opened_on date, closed_on date""",
    "addresses": """
        address_id bigint, street_address string, postal_code string, lat double, lon double,
        residents int""",
    "journeys": """
        journey_id bigint, carrier string, started_at timestamp_ntz,
        from_lat double, from_lon double, to_lat double, to_lon double""",
    "vehicle_fixes": """
        fix_id bigint, vehicle_id bigint, station_id bigint, fixed_at timestamp_ntz,
        received_at timestamp_ntz, lat double, lon double""",
}

# No station responds beyond this range, so a greater distance indicates a data quality issue.
MAX_PLAUSIBLE_DISTANCE_M = 100_000


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a raw table. The schema is inferred from the files if it is not in ``SCHEMAS``."""
    return parquet_scan(spark, f"{data_dir}/{name}.parquet", schema=SCHEMAS.get(name))


def load_usable_incidents(
    spark: SparkSession, data_dir: str, *columns: Column | str
) -> DataFrame:
    """Load the ID, position and ``columns`` of deduplicated incidents with valid coordinates."""
    return _load_usable_rows(
        spark, data_dir, "incidents", "incident_id", *columns
    ).distinct()


def load_usable_fixes(
    spark: SparkSession, data_dir: str, *columns: Column | str
) -> DataFrame:
    """Load the ID, position and ``columns`` of deduplicated fixes with valid coordinates."""
    return _load_usable_rows(
        spark, data_dir, "vehicle_fixes", "fix_id", *columns
    ).distinct()


def load_usable_stations(
    spark: SparkSession, data_dir: str, *columns: Column | str
) -> DataFrame:
    """Load the ID, position and ``columns`` of stations with valid coordinates, open or closed."""
    return _load_usable_rows(spark, data_dir, "stations", "station_id", *columns)


def load_usable_addresses(
    spark: SparkSession, data_dir: str, *columns: Column | str
) -> DataFrame:
    """Load the ID, position and ``columns`` of addresses with valid coordinates."""
    return _load_usable_rows(spark, data_dir, "addresses", "address_id", *columns)


def load_assigned_incidents(
    spark: SparkSession,
    data_dir: str,
    *columns: Column | str,
    metric: str = "great_circle",
) -> DataFrame:
    """Load incidents with ``distance_m`` to their assigned station; both need valid coordinates."""
    incidents = load_usable_incidents(spark, data_dir, "station_id", *columns)
    stations = load_usable_stations(spark, data_dir)
    assigned = distance_join(
        incidents, stations, "station_id", LAT_LON, LAT_LON, metric=metric
    )
    return assigned.drop("lat_right", "lon_right")


def _load_usable_rows(
    spark: SparkSession, data_dir: str, name: str, key: str, *columns: Column | str
) -> DataFrame:
    valid_df = valid_coordinates(load(spark, data_dir, name), drop_origin=True)
    return valid_df.select(key, *LAT_LON, *columns)
