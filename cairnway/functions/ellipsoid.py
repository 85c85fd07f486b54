"""Geodesic distances on the WGS-84 ellipsoid, computed over Arrow batches.

The series and the iteration are from T. Vincenty, "Direct and Inverse Solutions of Geodesics on
the Ellipsoid with Application of Nested Equations" (1975). That iteration does not converge for
nearly antipodal points, so those cases solve for the initial azimuth instead, as formulated in
C. F. F. Karney, "Algorithms for geodesics" (2013).
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from cairnway.functions.coordinates import Position, lat_lon_columns
from cairnway.session import ship_package

# The defining constants of WGS-84.
EQUATORIAL_RADIUS_M = 6_378_137.0
FLATTENING = 1 / 298.257223563

POLAR_RADIUS_M = EQUATORIAL_RADIUS_M * (1 - FLATTENING)
MIN_CURVATURE_RADIUS_M = POLAR_RADIUS_M**2 / EQUATORIAL_RADIUS_M
MAX_CURVATURE_RADIUS_M = EQUATORIAL_RADIUS_M**2 / POLAR_RADIUS_M

_LONGITUDE_ITERATIONS = 12
_LONGITUDE_TOLERANCE = 1e-13
_AZIMUTH_BISECTIONS = 100
_EQUATOR_TOLERANCE = 1e-15


class _Arc(NamedTuple):
    """A geodesic represented as an arc on the auxiliary sphere."""

    angle: np.ndarray
    sin_azimuth: np.ndarray
    """Sine of the azimuth at which the arc crosses the equator."""
    cos_middle: np.ndarray
    """Cosine of twice the angle from the equator crossing to the arc's midpoint."""

    def longitude_lag(self) -> np.ndarray:
        """Return the longitude difference on the auxiliary sphere minus that on the ellipsoid."""
        cos2_azimuth = 1 - self.sin_azimuth**2
        c = FLATTENING / 16 * cos2_azimuth * (4 + FLATTENING * (4 - 3 * cos2_azimuth))
        periodic_term = self.cos_middle + c * np.cos(self.angle) * (
            2 * self.cos_middle**2 - 1
        )
        corrected_angle = self.angle + c * np.sin(self.angle) * periodic_term
        return (1 - c) * FLATTENING * self.sin_azimuth * corrected_angle

    def length_m(self) -> np.ndarray:
        """Return the length of the geodesic on the ellipsoid, in metres."""
        u2 = (1 - self.sin_azimuth**2) * (
            (EQUATORIAL_RADIUS_M / POLAR_RADIUS_M) ** 2 - 1
        )
        a = 1 + u2 / 16384 * (4096 + u2 * (-768 + u2 * (320 - 175 * u2)))
        b = u2 / 1024 * (256 + u2 * (-128 + u2 * (74 - 47 * u2)))
        sin_arc = np.sin(self.angle)
        cos_mid = self.cos_middle
        term2 = np.cos(self.angle) * (2 * cos_mid**2 - 1)
        term3 = b / 6 * cos_mid * (4 * sin_arc**2 - 3) * (4 * cos_mid**2 - 3)
        return (
            POLAR_RADIUS_M
            * a
            * (self.angle - b * sin_arc * (cos_mid + b / 4 * (term2 - term3)))
        )


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return np.divide(
        numerator, denominator, out=np.zeros_like(numerator), where=denominator > 0
    )


def _arc_spanning(points: np.ndarray, sphere_dlon: np.ndarray) -> _Arc:
    """Return the auxiliary-sphere arc between two reduced latitudes ``sphere_dlon`` apart."""
    sin1, cos1, sin2, cos2 = points
    sin_lon = np.sin(sphere_dlon)
    cos_lon = np.cos(sphere_dlon)
    sin_arc = np.hypot(cos2 * sin_lon, cos1 * sin2 - sin1 * cos2 * cos_lon)
    cos_arc = sin1 * sin2 + cos1 * cos2 * cos_lon
    sin_azimuth = _safe_divide(cos1 * cos2 * sin_lon, sin_arc)
    cos_mid = np.clip(
        cos_arc - _safe_divide(2 * sin1 * sin2, 1 - sin_azimuth**2), -1, 1
    )
    return _Arc(np.arctan2(sin_arc, cos_arc), sin_azimuth, cos_mid)


def _nearly_antipodal_m(points: np.ndarray, dlon: np.ndarray) -> np.ndarray:
    """Compute distances by bisecting on the azimuth that gives longitude difference ``dlon``.

    The first point must be in the southern hemisphere and at least as far from the equator as
    the second. The longitude difference then increases monotonically as the azimuth turns from
    north to south.
    """
    sin1, cos1, sin2, cos2 = points
    sin1 = np.minimum(sin1, -_EQUATOR_TOLERANCE)
    sin_sq_diff = np.maximum((sin1 - sin2) * (sin1 + sin2), 0)
    azimuth_from_east = np.zeros_like(dlon)
    step = np.pi / 4
    for _ in range(_AZIMUTH_BISECTIONS):
        sin_azimuth = np.cos(azimuth_from_east) * cos1
        north1 = -np.sin(azimuth_from_east) * cos1
        north2 = np.sqrt(north1**2 + sin_sq_diff)
        start = np.arctan2(sin1, north1)
        end = np.arctan2(sin2, north2)
        arc = _Arc(end - start, sin_azimuth, np.cos(start + end))
        sphere_dlon = np.arctan2(sin_azimuth * sin2, north2) - np.arctan2(
            sin_azimuth * sin1, north1
        )
        azimuth_from_east += np.where(
            sphere_dlon - arc.longitude_lag() < dlon, step, -step
        )
        step /= 2
    return arc.length_m()


def _reduced_latitude(lat: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    sine = (1 - FLATTENING) * np.sin(np.radians(lat))
    cosine = np.sin(np.radians(90 - abs(lat)))
    norm = np.hypot(sine, cosine)
    return sine / norm, cosine / norm


def geodesic_lengths_m(
    lat1: np.ndarray, lon1: np.ndarray, lat2: np.ndarray, lon2: np.ndarray
) -> np.ndarray:
    """Return geodesic distances in metres between valid positions, to sub-millimetre accuracy."""
    # Reflect and swap the points into a canonical configuration, which preserves the distance.
    start_lat = -np.maximum(abs(lat1), abs(lat2))
    end_lat = -np.minimum(abs(lat1), abs(lat2)) * np.sign(lat1) * np.sign(lat2)
    points = np.array([*_reduced_latitude(start_lat), *_reduced_latitude(end_lat)])
    dlon = np.radians(np.minimum(abs(lon2 - lon1), 360 - abs(lon2 - lon1)))

    distances = np.empty_like(dlon)
    indices, sphere_dlon = np.arange(len(dlon)), dlon
    for _ in range(_LONGITUDE_ITERATIONS):
        arc = _arc_spanning(points, sphere_dlon)
        next_dlon = dlon + arc.longitude_lag()
        converged = abs(next_dlon - sphere_dlon) <= _LONGITUDE_TOLERANCE * dlon
        distances[indices[converged]] = _Arc(
            *(field[converged] for field in arc)
        ).length_m()
        indices = indices[~converged]
        points = points[:, ~converged]
        dlon = dlon[~converged]
        sphere_dlon = next_dlon[~converged]
        if not len(indices):
            return distances
    distances[indices] = _nearly_antipodal_m(points, dlon)
    return distances


def _geodesic_batch(
    lat1: pa.Array, lon1: pa.Array, lat2: pa.Array, lon2: pa.Array
) -> pa.Array:
    coords = np.array(
        [array.to_numpy(zero_copy_only=False) for array in (lat1, lon1, lat2, lon2)]
    )
    valid_mask = (abs(coords.T) <= [90, 180, 90, 180]).all(axis=1)
    distances = np.zeros(len(valid_mask))
    distances[valid_mask] = geodesic_lengths_m(*coords[:, valid_mask])
    return pa.array(distances, mask=~valid_mask)


def geodesic_m(a: Position, b: Position, *, for_filter: bool = False) -> Column:
    """Return the geodesic distance in metres, or null unless both positions are valid.

    Set ``for_filter`` when the column is both selected and filtered on. It marks the UDF as
    nondeterministic so Catalyst does not inline it into the filter and compute it twice per row.
    """
    ship_package(SparkSession.active())
    distance_udf = F.arrow_udf(_geodesic_batch, "double")
    if for_filter:
        distance_udf = distance_udf.asNondeterministic()
    return distance_udf(*lat_lon_columns(a), *lat_lon_columns(b))
