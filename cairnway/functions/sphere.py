"""Spherical geometry using the mean Earth radius.

Searches and averages use Earth-centred unit vectors, so the poles and the antimeridian need no
special handling. Formulas shared by Spark expressions and executor-side Python code take an
``ops`` module: ``pyspark.sql.functions`` for columns, or ``numpy`` for arrays.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from types import ModuleType

from pyspark.sql import Column
from pyspark.sql import functions as F

from cairnway.functions.coordinates import (
    Position,
    lat_lon_columns,
    normalize_antimeridian,
    is_valid,
)

EARTH_RADIUS_M = 6_371_008.8
AXES = ("x", "y", "z")

_ROUNDING_MARGIN_M = 1e-6

Vector = Sequence[Column]


def haversine_m(ops: ModuleType, lat1, lon1, lat2, lon2):
    """Return the great-circle distance in metres between two valid positions.

    Combines the haversines to the second point and to its antipode, which preserves full
    precision for both nearby and nearly antipodal points.
    """
    cos_product = _cos_lat(ops, lat1) * _cos_lat(ops, lat2)
    half_dlon = ops.radians(lon2 - lon1) / 2
    hav = (
        ops.sin(ops.radians(lat2 - lat1) / 2) ** 2
        + cos_product * ops.sin(half_dlon) ** 2
    )
    hav_antipode = (
        ops.sin(ops.radians(lat2 + lat1) / 2) ** 2
        + cos_product * ops.cos(half_dlon) ** 2
    )
    return ops.atan2(ops.sqrt(hav), ops.sqrt(hav_antipode)) * (2 * EARTH_RADIUS_M)


def to_cartesian(ops: ModuleType, lat, lon):
    """Convert latitude and longitude to the x, y and z components of a unit vector."""
    cos_lat = _cos_lat(ops, lat)
    lon_rad = ops.radians(lon)
    return (
        cos_lat * ops.cos(lon_rad),
        cos_lat * ops.sin(lon_rad),
        ops.sin(ops.radians(lat)),
    )


def _cos_lat(ops: ModuleType, lat):
    # This form is exactly zero at the poles, so longitude has no effect there.
    return ops.sin(ops.radians(90.0 - ops.abs(lat)))


def great_circle_m(a: Position, b: Position) -> Column:
    """Return the great-circle distance in metres, or null unless both positions are valid."""
    return F.when(
        is_valid(a) & is_valid(b),
        haversine_m(F, *lat_lon_columns(a), *lat_lon_columns(b)),
    )


def unit_vector(position: Position) -> Vector:
    """Convert ``position`` to a Cartesian unit vector."""
    return to_cartesian(F, *lat_lon_columns(position))


def vector_columns(prefix: str, vector: Vector) -> dict[str, Column]:
    """Map the names ``<prefix>x``, ``<prefix>y`` and ``<prefix>z`` to a vector's components."""
    return {prefix + axis: component for axis, component in zip(AXES, vector)}


def vector_from_columns(prefix: str) -> Vector:
    """Return the vector stored by :func:`vector_columns` under ``prefix``."""
    return [F.col(prefix + axis) for axis in AXES]


def pack(vector: Vector) -> Column:
    """Pack a vector into a single struct column."""
    return F.struct(*(component.alias(axis) for axis, component in zip(AXES, vector)))


def unpack(struct: Column) -> Vector:
    """Extract the vector from a struct created by :func:`pack`."""
    return [struct[axis] for axis in AXES]


def squared_length(vector: Vector) -> Column:
    """Return the squared Euclidean norm of a vector."""
    x, y, z = vector
    return x * x + y * y + z * z


def squared_distance(a: Vector, b: Vector) -> Column:
    """Return the squared Euclidean distance between two vectors."""
    return squared_length([p - q for p, q in zip(a, b)])


def vector_to_lat_lon(vector: Vector) -> tuple[Column, Column]:
    """Convert a vector of any length to latitude and longitude, with longitude in (-180, 180]."""
    x, y, z = vector
    return F.degrees(F.atan2(z, F.hypot(x, y))), normalize_antimeridian(
        F.degrees(F.atan2(y, x))
    )


def chord_length(distance_m: float) -> float:
    """Convert a great-circle distance in metres to a chord length on the unit sphere."""
    return 2 * math.sin(min(distance_m / EARTH_RADIUS_M, math.pi) / 2)


def chord_lower_bound(distance_m: float) -> float:
    """Return a chord length below which positions are within ``distance_m`` despite rounding."""
    return max(chord_length(distance_m) - chord_length(_ROUNDING_MARGIN_M), 0.0)


def chord_upper_bound(distance_m: float) -> float:
    """Return a chord length above which positions are beyond ``distance_m`` despite rounding."""
    return chord_length(distance_m) + chord_length(_ROUNDING_MARGIN_M)
