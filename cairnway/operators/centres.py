"""Compute spherical centroids and relocate sites to the centroids of their assigned points."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairnway.functions.coordinates import (
    LAT_LON,
    Position,
    lat_lon_columns,
    normalize_antimeridian,
    is_valid,
)
from cairnway.functions.sphere import (
    vector_to_lat_lon,
    pack,
    squared_length,
    unit_vector,
    unpack,
)
from cairnway.operators.distance import weighted_positions
from cairnway.operators.nearest import nearest_join
from cairnway.session import checkpoint

CENTRE: Position = ("centre_lat", "centre_lon")

_MIN_RESULTANT_LENGTH = 1e-9


def spherical_centres(
    df: DataFrame, group_col: str, position: Position, weight_col: str | None = None
) -> DataFrame:
    """Return each group's total ``weight`` and ``CENTRE``, the direction of its unit vector sum.

    Unlike averaging coordinates, this is correct at the poles and across the antimeridian. The
    centroid is null when the vectors cancel out. Invalid positions are excluded.
    """
    weight = F.col(weight_col) if weight_col else F.lit(1)
    lat, lon = lat_lon_columns(position)
    sums = (
        df.filter(is_valid(position))
        .groupBy(group_col)
        .agg(
            F.sum(weight).alias("weight"),
            pack([F.sum(weight * coord) for coord in unit_vector(position)]).alias(
                "_sum"
            ),
            ((F.min(lat) == F.max(lat)) & (F.min(lon) == F.max(lon))).alias(
                "_one_place"
            ),
            F.min(lat).alias("_lat"),
            normalize_antimeridian(F.min(lon)).alias("_lon"),
        )
    )
    resultant = unpack(F.col("_sum"))
    has_direction = squared_length(resultant) >= _MIN_RESULTANT_LENGTH**2
    # A single-position group keeps its exact coordinates, so rounding error cannot break a tie.
    centroid = (
        F.when(F.col("_one_place"), F.col(exact_col))
        .when(has_direction, mean)
        .alias(name)
        for name, exact_col, mean in zip(
            CENTRE, ("_lat", "_lon"), vector_to_lat_lon(resultant)
        )
    )
    return sums.select(group_col, "weight", *centroid)


def relocate_sites(
    points: DataFrame,
    sites: DataFrame,
    site_id: str,
    point_position: Position,
    site_position: Position,
    n_iterations: int,
    max_distance_m: float = math.inf,
) -> DataFrame:
    """Move each site to the centroid of the points nearest to it, ``n_iterations`` times.

    This is spherical k-means, initialized from ``site_position``. Points farther than
    ``max_distance_m`` from every site are skipped for that iteration, and a site with no points
    keeps its position. Returns ``site_id``, ``lat``, ``lon`` and ``n_points``, the number of points
    assigned in the last iteration.
    """
    demand = checkpoint(weighted_positions(points, point_position))
    lat, lon = lat_lon_columns(site_position)
    current_sites = sites.filter(is_valid(site_position)).select(
        site_id,
        lat.alias("lat"),
        normalize_antimeridian(lon).alias("lon"),
        F.lit(0).cast("bigint").alias("n_points"),
    )
    for _ in range(n_iterations):
        assignments = nearest_join(
            demand, current_sites, site_id, max_distance_m=max_distance_m
        )
        centroids = spherical_centres(assignments, site_id, LAT_LON, "weight")
        current_sites = checkpoint(
            current_sites.join(centroids, site_id, "left").select(
                site_id,
                *(F.coalesce(new, old).alias(old) for new, old in zip(CENTRE, LAT_LON)),
                F.coalesce("weight", F.lit(0)).alias("n_points"),
            )
        )
    return current_sites
