"""Reference WGS-84 geodesics from exact integrals, independent of the library's series expansions."""

from __future__ import annotations

import numpy as np

FLATTENING = 1 / 298.257223563
POLAR_RADIUS_M = 6_378_137 * (1 - FLATTENING)
NODES, WEIGHTS = np.polynomial.legendre.leggauss(24)


def geodesic_distance_by_integration(lat1, lon1, lat2, lon2) -> np.ndarray:
    """Compute geodesic distances in metres by bisection on the auxiliary sphere's longitude."""
    # Perturb opposite latitudes, since antipodal points do not define a unique great circle.
    beta1, beta2 = (
        np.arctan((1 - FLATTENING) * np.tan(np.radians(lat))) for lat in (lat1, lat2)
    )
    beta1 = beta1.astype(np.longdouble)
    beta2 = beta2.astype(np.longdouble)
    beta2 += np.where(abs(beta1 + beta2) < 1e-11, 2e-11, 0)
    target_dlon = np.radians(abs((lon2 - lon1 + 180) % 360 - 180))
    low = target_dlon.astype(np.longdouble)
    high = np.full_like(beta1, np.arccos(np.longdouble(-1)))
    for _ in range(64):
        mid = (low + high) / 2
        dlon, distance_m = _integrate_along_arc(beta1, beta2, mid)
        low, high = np.where(dlon < target_dlon, (mid, high), (low, mid))
    return distance_m.astype(float)


def _integrate_along_arc(beta1, beta2, longitude):
    """Map an auxiliary-sphere great-circle arc to its ellipsoidal longitude difference and length."""
    start = np.array([np.cos(beta1), 0 * beta1, np.sin(beta1)]).T
    end = np.array(
        [
            np.cos(beta2) * np.cos(longitude),
            np.cos(beta2) * np.sin(longitude),
            np.sin(beta2),
        ]
    ).T
    normal = np.cross(start, end)
    sin_angle = np.sqrt((normal**2).sum(axis=1))
    normal /= np.maximum(sin_angle, 1e-300)[:, None]
    angle = np.arctan2(sin_angle, (start * end).sum(axis=1)).astype(float)
    node_angles = angle[:, None] * (NODES + 1) / 2
    sin_beta = (
        start[:, 2:] * np.cos(node_angles)
        + np.cross(normal, start)[:, 2:] * np.sin(node_angles)
    ).astype(float)
    arc_scale = np.sqrt(1 + sin_beta**2 * (1 / (1 - FLATTENING) ** 2 - 1))
    lon_integral = (
        (2 - FLATTENING) / (1 + (1 - FLATTENING) * arc_scale) @ WEIGHTS * angle / 2
    )
    return (
        longitude - FLATTENING * normal[:, 2] * lon_integral,
        POLAR_RADIUS_M * arc_scale @ WEIGHTS * angle / 2,
    )
