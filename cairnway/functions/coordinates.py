"""Coordinate validation and normalization.

A position is *valid* if its latitude is in [-90, 90] and its longitude in [-180, 180]. It is
*usable* if it is also not (0, 0), which many systems write as a placeholder for missing data.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

Position = tuple[str, str]
"""Names of the latitude and longitude columns, whose values are in WGS-84 degrees."""

LAT_LON: Position = ("lat", "lon")


def lat_lon_columns(position: Position) -> tuple[Column, Column]:
    """Return the latitude and longitude columns of ``position``, cast to double."""
    return F.col(position[0]).cast("double"), F.col(position[1]).cast("double")


def normalize_position(position: Position) -> tuple[Column, Column]:
    """Return canonical coordinates, with longitude 0 at the poles and 180 on the antimeridian."""
    lat, lon = lat_lon_columns(position)
    return lat, F.when(F.abs(lat) == 90.0, 0.0).otherwise(normalize_antimeridian(lon))


def normalize_antimeridian(lon: Column) -> Column:
    """Normalize longitude -180 to 180."""
    return F.when(lon <= -180.0, 180.0).otherwise(lon)


def is_valid(position: Position) -> Column:
    """Return true for in-range coordinates, false if out of range or NaN, and null for nulls."""
    return F.col(position[0]).between(-90.0, 90.0) & F.col(position[1]).between(
        -180.0, 180.0
    )


def is_origin(position: Position) -> Column:
    """Return whether ``position`` is the (0, 0) placeholder."""
    return (F.col(position[0]) == 0.0) & (F.col(position[1]) == 0.0)


def is_usable(position: Position) -> Column:
    """Return whether ``position`` is valid and not the (0, 0) placeholder."""
    return is_valid(position) & ~is_origin(position)


def is_unusable(position: Position) -> Column:
    """Return whether ``position`` is not usable, treating nulls as unusable."""
    return ~is_usable(position).eqNullSafe(True)


def in_bounding_box(
    position: Position, south_west: tuple[float, float], north_east: tuple[float, float]
) -> Column:
    """Return whether ``position`` is inside a bounding box, which may cross the antimeridian."""
    (south, west), (north, east) = south_west, north_east
    lat, lon = F.col(position[0]), F.col(position[1])
    if west <= east:
        return lat.between(south, north) & lon.between(west, east)
    return lat.between(south, north) & (
        lon.between(west, 180.0) | lon.between(-180.0, east)
    )


def verdict(position: Position) -> Column:
    """Return the validation status of ``position``: ``usable`` or the first failure reason."""
    lat, lon = lat_lon_columns(position)
    return (
        F.when(lat.isNull() | lon.isNull(), "missing")
        .when(F.isnan(lat) | F.isnan(lon), "not_a_number")
        .when(~is_valid(position), "out_of_range")
        .when(is_origin(position), "placeholder")
        .otherwise("usable")
    )
