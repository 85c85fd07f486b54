"""Spatial analyses of the address register."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairnway.functions.coordinates import LAT_LON
from cairnway.operators.centres import CENTRE, spherical_centres
from cairnway.operators.clusters import linked_groups
from cairnway.operators.distance import distance_join
from cairnway.operators.nearest import find_isolated_points
from cairnway.plans.tables import load_usable_addresses
from cairnway.session import checkpoint

ISOLATION_RADIUS_M = 500
SETTLEMENT_LINK_M = 100


def isolated_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find remote or misplaced addresses: those more than 500 m from their nearest neighbour."""
    return find_isolated_points(
        load_usable_addresses(spark, data_dir),
        "address_id",
        LAT_LON,
        ISOLATION_RADIUS_M,
    )


def address_settlements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group addresses into settlements by single-linkage clustering with a 100 m threshold."""
    addresses = load_usable_addresses(spark, data_dir)
    settlements = linked_groups(addresses, "address_id", LAT_LON, SETTLEMENT_LINK_M)
    return settlements.toDF("address_id", "settlement_id", "n_addresses")


def postal_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each postal code's centroid and distance to its farthest address, in whole metres."""
    addresses = load_usable_addresses(spark, data_dir, "postal_code").filter(
        "postal_code is not null"
    )
    centres = spherical_centres(addresses, "postal_code", LAT_LON)
    centres = checkpoint(centres.withColumnRenamed("weight", "n_addresses"))
    return (
        distance_join(addresses, centres, "postal_code", LAT_LON, CENTRE)
        .groupBy(*centres.columns)
        .agg(F.round(F.max("distance_m")).cast("bigint").alias("radius_m"))
    )
