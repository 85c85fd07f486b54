"""Match incidents to the address register by coordinates or by free-text address."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairnway.functions.coordinates import LAT_LON, is_unusable, is_usable
from cairnway.functions.values import null_if_empty, normalize_street_address
from cairnway.operators.joins import balanced_join
from cairnway.operators.nearest import nearest_join
from cairnway.operators.radius import radius_join
from cairnway.plans.tables import load, load_usable_addresses, load_usable_incidents
from cairnway.session import checkpoint

N_NEAREST = 3
NEARBY_RADIUS_M = 50
REVERSE_GEOCODE_RADIUS_M = 200


def nearest_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three nearest addresses to each incident, with no distance limit."""
    incidents = load_usable_incidents(spark, data_dir)
    addresses = load_usable_addresses(spark, data_dir)
    nearest = nearest_join(incidents, addresses, "address_id", k=N_NEAREST)
    return nearest.select("incident_id", "nearest_rank", "address_id", "distance_m")


def addresses_around_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all addresses within 50 m of each incident."""
    incidents = load_usable_incidents(spark, data_dir)
    addresses = load_usable_addresses(spark, data_dir)
    pairs = radius_join(incidents, addresses, LAT_LON, LAT_LON, NEARBY_RADIUS_M)
    return pairs.select("incident_id", "address_id", "distance_m")


def reverse_geocode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each incident's postal code, falling back to the nearest address within 200 m.

    ``code_source`` is ``given``, ``nearest`` or ``none``.
    """
    incidents = load(spark, data_dir, "incidents")
    has_postal_code = null_if_empty(F.col("postal_code")).isNotNull()
    existing_codes = (
        incidents.filter(has_postal_code)
        .select("incident_id", "postal_code")
        .distinct()
    )
    position_cols = (
        F.when(is_usable(LAT_LON), F.col(name)).alias(name) for name in LAT_LON
    )
    code_source = F.when(F.col("address_id").isNull(), "none").otherwise("nearest")
    geocoded = nearest_join(
        incidents.filter(~has_postal_code)
        .select("incident_id", *position_cols)
        .distinct(),
        load_usable_addresses(spark, data_dir, "postal_code").filter(has_postal_code),
        "address_id",
        how="left",
        max_distance_m=REVERSE_GEOCODE_RADIUS_M,
    ).select(
        "incident_id",
        "postal_code",
        code_source.alias("code_source"),
        "address_id",
        "distance_m",
    )
    return geocoded.unionByName(
        existing_codes.withColumn("code_source", F.lit("given")),
        allowMissingColumns=True,
    )


def geocode_by_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode incidents that have no usable coordinates by postal code and street address.

    If several addresses match, such as flats in one building, the smallest ``address_id`` is used.
    """
    join_keys = [
        null_if_empty(F.col("postal_code")).alias("code"),
        normalize_street_address(F.col("street_address")).alias("street"),
    ]
    address_lookup = checkpoint(
        load_usable_addresses(spark, data_dir, *join_keys)
        .groupBy("code", "street")
        .agg(
            F.count("*").alias("n_matches"),
            F.min("address_id").alias("address_id"),
            *(F.min_by(name, "address_id").alias(name) for name in LAT_LON),
        )
    )
    incidents_to_geocode = load(spark, data_dir, "incidents").filter(
        is_unusable(LAT_LON)
    )
    incidents_to_geocode = incidents_to_geocode.select(
        "incident_id", *join_keys
    ).distinct()
    return (
        balanced_join(incidents_to_geocode, address_lookup, ["code", "street"], "left")
        .fillna({"n_matches": 0})
        .select("incident_id", "n_matches", "address_id", *LAT_LON)
    )
