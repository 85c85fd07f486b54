"""The two ways to measure distance, behind one interface for the joins."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from cairnway.functions import ellipsoid, sphere
from cairnway.functions.coordinates import Position, lat_lon_columns


@dataclass(frozen=True)
class Metric:
    """A distance in metres, for columns and for arrays.

    Candidates are always searched on the sphere. The metric lies between ``least_ratio`` and
    ``greatest_ratio`` times the great-circle distance, which tells how much wider to search.
    ``column_for_filter`` is for a join, which has valid positions and filters on the result.
    """

    column: Callable[[Position, Position], Column]
    column_for_filter: Callable[[Position, Position], Column]
    arrays: Callable[..., np.ndarray]
    least_ratio: float = 1.0
    greatest_ratio: float = 1.0


def _great_circle_unchecked_m(a: Position, b: Position) -> Column:
    # Checking the positions again would make a join's inner loop too large for the JVM to compile.
    return sphere.haversine_m(F, *lat_lon_columns(a), *lat_lon_columns(b))


def _great_circle_lengths_m(*ends: np.ndarray) -> np.ndarray:
    return sphere.haversine_m(np, *ends)


METRICS = {
    "great_circle": Metric(
        sphere.great_circle_m, _great_circle_unchecked_m, _great_circle_lengths_m
    ),
    "geodesic": Metric(
        ellipsoid.geodesic_m,
        partial(ellipsoid.geodesic_m, for_filter=True),
        ellipsoid.geodesic_lengths_m,
        least_ratio=ellipsoid.MIN_CURVATURE_RADIUS_M / sphere.EARTH_RADIUS_M,
        greatest_ratio=ellipsoid.MAX_CURVATURE_RADIUS_M / sphere.EARTH_RADIUS_M,
    ),
}


def get_metric(name: str) -> Metric:
    """Look up ``great_circle`` or ``geodesic``."""
    if name not in METRICS:
        raise ValueError(f"metric must be one of {sorted(METRICS)}, not {name!r}")
    return METRICS[name]
