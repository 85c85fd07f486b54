"""The geometric median of each group of points, with a guaranteed error bound.

Spark aggregates each group's points into cells whose size grows with the distance from an initial
estimate, so the cell count is independent of the group size. One task then runs Weiszfeld's
algorithm on those cells. Replacing points with their cell's centroid can only reduce the total
distance, so the task also yields a lower bound on the optimal total. A second pass computes the
exact total, and the rare groups that are not within tolerance of their bound are retried with finer
cells.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cairnway.functions.coordinates import LAT_LON, Position
from cairnway.functions.grid import to_grid_cube
from cairnway.functions.sphere import (
    AXES,
    EARTH_RADIUS_M,
    vector_to_lat_lon,
    great_circle_m,
    vector_from_columns,
    squared_length,
    unit_vector,
    vector_columns,
)
from cairnway.functions.values import weighted_mean
from cairnway.operators.centres import CENTRE, spherical_centres
from cairnway.operators.distance import weighted_positions
from cairnway.operators.joins import balanced_join
from cairnway.session import checkpoint, ship_package

CELLS_PER_RADIUS = (32, 64, 128, 256)
_MAX_STEPS = 20_000
_MEDIAN_SCHEMA = "x double, y double, z double, least_m double"


def geometric_medians(
    df: DataFrame,
    group_col: str,
    position: Position,
    relative_error: float = 1e-3,
    absolute_error_m: float = 1.0,
) -> DataFrame:
    """Return each non-null group's median ``lat`` and ``lon``, and total distance ``total_m``.

    ``total_m`` is at most ``1 + relative_error`` times the optimal total, plus
    ``absolute_error_m``. The bound compares chord lengths with arc lengths, so at the default
    tolerance a group must lie within about 300 km. Raises ``ValueError`` if the bound is not met.
    """
    ship_package(df.sparkSession)
    points = checkpoint(
        weighted_positions(
            df.filter(F.col(group_col).isNotNull()), position, [group_col]
        )
    )
    estimates = checkpoint(
        spherical_centres(points, group_col, LAT_LON, "weight").drop("weight")
    )
    result_schema = StructType(
        [df.schema[group_col], *StructType.fromDDL(_MEDIAN_SCHEMA)]
    )
    within_tolerance = (
        F.col("total_m") <= F.col("least_m") * (1 + relative_error) + absolute_error_m
    )

    def compute_median(cells: pa.Table) -> pa.Table:
        return _median_of_cells(cells, relative_error / 4, absolute_error_m / 4)

    converged = []
    for cells_per_radius in CELLS_PER_RADIUS:
        cells = _aggregate_into_cells(
            balanced_join(points, estimates, group_col), group_col, cells_per_radius
        )
        medians = cells.groupBy(group_col).applyInArrow(compute_median, result_schema)
        centres = medians.withColumns(
            dict(zip(CENTRE, vector_to_lat_lon(vector_from_columns(""))))
        ).drop(*AXES)
        totals = checkpoint(
            balanced_join(points, checkpoint(centres), group_col)
            .groupBy(*centres.columns)
            .agg(
                F.sum(F.col("weight") * great_circle_m(LAT_LON, CENTRE)).alias(
                    "total_m"
                )
            )
        )
        converged.append(
            totals.filter(within_tolerance).select(group_col, *CENTRE, "total_m")
        )
        estimates = totals.filter(~within_tolerance).select(group_col, *CENTRE)
        if estimates.isEmpty():
            return reduce(DataFrame.union, converged).toDF(
                group_col, *LAT_LON, "total_m"
            )
    raise ValueError(
        f"group {estimates.first()[group_col]} is too widely spread for this accuracy"
    )


def _aggregate_into_cells(
    points: DataFrame, group_col: str, cells_per_radius: int
) -> DataFrame:
    """Return each cell's total ``weight`` and weighted mean ``x``, ``y`` and ``z`` in metres."""
    coords_m = [EARTH_RADIUS_M * coord for coord in unit_vector(LAT_LON)]
    offset_exprs = [
        p - EARTH_RADIUS_M * q
        for p, q in zip(vector_from_columns(""), unit_vector(CENTRE))
    ]
    offset = vector_from_columns("_offset")
    radius = 2.0 ** F.ceil(
        F.log2(F.greatest(F.sqrt(squared_length(offset)), F.lit(1e-3)))
    )
    means = (weighted_mean(axis, "weight").alias(axis) for axis in AXES)
    return (
        points.withColumns(vector_columns("", coords_m))
        .withColumns(vector_columns("_offset", offset_exprs))
        .withColumn("_side", radius / cells_per_radius)
        .groupBy(group_col, "_side", to_grid_cube(offset, F.col("_side")))
        .agg(F.sum("weight").alias("weight"), *means)
        .select(group_col, "weight", *AXES)
    )


def _median_of_cells(
    cells: pa.Table, relative_error: float, absolute_error_m: float
) -> pa.Table:
    """Return the geometric median of one group's cells and a lower bound on the total distance."""
    weights = cells["weight"].to_numpy().astype(float)
    centroids = np.column_stack([cells[axis].to_numpy() for axis in AXES])
    median = np.average(centroids, axis=0, weights=weights)
    # Smooth the distances so the iteration can converge when the median coincides with a point.
    tolerance_m = (
        relative_error * weights @ np.linalg.norm(centroids - median, axis=1)
        + absolute_error_m
    )
    smoothing = (tolerance_m / weights.sum() / 4) ** 2
    for _ in range(_MAX_STEPS):
        offsets = centroids - median
        sq_distances = (offsets**2).sum(axis=1)
        step_weights = weights / np.sqrt(sq_distances + smoothing)
        # Shifting the gradient terms to sum to zero gives a dual solution, and hence a lower bound.
        residual = step_weights @ offsets / weights.sum()
        lower_bound_m = (
            step_weights @ sq_distances - residual @ (weights @ offsets)
        ) / (1 + np.linalg.norm(residual))
        if (
            weights @ np.sqrt(sq_distances)
            <= lower_bound_m * (1 + relative_error) + absolute_error_m
        ):
            break
        median += step_weights @ offsets / step_weights.sum()
    columns = [cells.column(0)[:1], *([value] for value in (*median, lower_bound_m))]
    return pa.table(columns, [cells.column_names[0], *AXES, "least_m"])
