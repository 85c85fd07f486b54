"""A 3D cubic grid over the unit sphere, and bounding boxes for groups of positions.

Unlike latitude/longitude cells, cubes have a uniform size and no antimeridian discontinuity.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from cairnway.functions.sphere import (
    Vector,
    chord_length,
    vector_to_lat_lon,
    pack,
    squared_length,
    unpack,
)

Box = tuple[Vector, Vector]
"""The minimum and maximum corners of an axis-aligned bounding box."""


def to_grid_cube(vector: Vector, side_length: float | Column) -> Column:
    """Return the grid cube containing ``vector``, as a struct of three integer indices."""
    return pack([F.floor(component / side_length) for component in vector])


def cube_centre(cube: Column) -> tuple[Column, Column]:
    """Return the latitude and longitude of a cube's centre."""
    return vector_to_lat_lon([index + 0.5 for index in unpack(cube)])


def cube_side_for_distance(distance_m: float) -> float:
    """Return a side length such that positions in the same cube are at most ``distance_m`` apart.

    Every position is then within half that distance of its cube's centre.
    """
    return 0.999 * chord_length(distance_m) / math.sqrt(3)


def bounding_box(vector: Vector) -> tuple[Column, Column]:
    """Return aggregate expressions for a group's ``low`` and ``high`` bounding box corners."""
    return (
        pack([F.min(component) for component in vector]).alias("low"),
        pack([F.max(component) for component in vector]).alias("high"),
    )


def squared_box_distance(a: Box, b: Box) -> Column:
    """Return the minimum squared Euclidean distance between two bounding boxes."""
    return squared_length(
        [
            F.greatest(a_low - b_high, b_low - a_high, F.lit(0.0))
            for a_low, a_high, b_low, b_high in zip(*a, *b)
        ]
    )
