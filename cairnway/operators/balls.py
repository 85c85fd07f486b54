"""Executor-side helpers for batched radius queries that recursively split a bounding box.

``centres`` and ``points`` are unit vectors, stored in arrays with one row per axis.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from cairnway.functions.coordinates import LAT_LON, Position
from cairnway.functions.sphere import to_cartesian

_BRUTE_FORCE_MAX_POINTS = 32
_BRUTE_FORCE_MAX_PAIRS = 20_000


def to_unit_vectors(table: pa.Table, position: Position = LAT_LON) -> np.ndarray:
    """Convert the table's positions, which must be valid, to unit vectors."""
    return np.array(
        to_cartesian(np, *(np.asarray(table[name], float) for name in position))
    )


def classify_box_overlap(
    centres: np.ndarray, radius: float, points: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of the balls that fully and partially cover the bounding box of ``points``."""
    below = points.min(axis=1, keepdims=True) - centres
    above = centres - points.max(axis=1, keepdims=True)
    contains = (np.minimum(below, above) ** 2).sum(axis=0) <= radius**2
    return contains, ~contains & (
        (np.maximum(below, above).clip(0) ** 2).sum(axis=0) <= radius**2
    )


def should_brute_force(centres: np.ndarray, points: np.ndarray) -> bool:
    """Return whether computing all pairwise distances is cheaper than splitting the box again."""
    return (
        points.shape[1] <= _BRUTE_FORCE_MAX_POINTS
        or points.shape[1] * centres.shape[1] <= _BRUTE_FORCE_MAX_PAIRS
    )


def in_balls(centres: np.ndarray, radius: float, points: np.ndarray) -> np.ndarray:
    """Return a boolean matrix of which points (rows) lie in which balls (columns)."""
    squared_distances = sum(
        np.subtract.outer(*coords) ** 2 for coords in zip(points, centres)
    )
    return squared_distances <= radius**2


def split_on_widest_axis(points: np.ndarray) -> list[np.ndarray]:
    """Split the points at the median of their widest axis and return the indexes of each half."""
    coords = points[np.ptp(points, axis=1).argmax()]
    return np.array_split(coords.argpartition(len(coords) // 2), 2)
