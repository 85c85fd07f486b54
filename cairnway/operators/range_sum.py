"""Exact weighted sums within a radius of each query point, without materialising the pairs.

Spark cogroups query points with the weighted points of their grid cell. Each task sums fully
contained bounding boxes in bulk and recurses only into those that cross the radius boundary, so a
query point with a million neighbours takes only thousands of operations.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairnway.functions.coordinates import LAT_LON
from cairnway.functions.sphere import chord_length, chord_upper_bound
from cairnway.operators.balls import (
    should_brute_force,
    split_on_widest_axis,
    classify_box_overlap,
    in_balls,
    to_unit_vectors,
)
from cairnway.operators.cells import CELL, with_grid_cell, explode_to_nearby_cells
from cairnway.operators.joins import SALT, salt_skewed_keys
from cairnway.session import choose_num_groups, ship_package

WEIGHTS_PER_GROUP = 20_000
PLACES_PER_LANE = 10_000
WEIGHTS_PER_LANE = 500_000

_CELL_SIDE_IN_RADII = 16


def sum_weights_within_radius(
    query_df: DataFrame, weighted_df: DataFrame, radius_m: float
) -> DataFrame:
    """Sum the ``weight`` of ``weighted_df`` within ``radius_m`` of each point in ``query_df``.

    Query points with no neighbours are omitted. Both inputs must be unique on ``lat`` and ``lon``,
    and both are scanned more than once.
    """
    spark = query_df.sparkSession
    max_chord = chord_upper_bound(radius_m)
    ship_package(spark)
    weighted_df = weighted_df.select(*LAT_LON, "weight")
    cell_size = _CELL_SIDE_IN_RADII * max_chord
    # Most cells have few rows, so group them to amortise the cost of each Python call.
    n_groups = choose_num_groups(spark, weighted_df.count(), WEIGHTS_PER_GROUP)
    group = F.pmod(CELL, F.lit(n_groups)).alias("_group")
    centres_df = with_grid_cell(query_df, LAT_LON, cell_size).select(group, *LAT_LON)
    candidates_df = explode_to_nearby_cells(
        weighted_df, LAT_LON, cell_size, max_chord
    ).select(group, *weighted_df.columns)
    centres_df, candidates_df = salt_skewed_keys(
        centres_df,
        candidates_df.distinct(),
        ["_group"],
        PLACES_PER_LANE,
        WEIGHTS_PER_LANE,
    )

    def sum_in_group(centres: pa.Table, points: pa.Table) -> pa.Table:
        if not (len(centres) and len(points)):
            return points.select([*LAT_LON, "weight"])[:0]
        weights = points["weight"].to_numpy()
        totals = _sum_neighbour_weights(
            to_unit_vectors(centres),
            chord_length(radius_m),
            to_unit_vectors(points),
            weights,
        )
        return (
            centres.select(LAT_LON)
            .append_column("weight", pa.array(totals))
            .filter(totals != 0)
        )

    return (
        centres_df.groupBy("_group", SALT)
        .cogroup(candidates_df.groupBy("_group", SALT))
        .applyInArrow(sum_in_group, weighted_df.schema.toNullable())
        .groupBy(*LAT_LON)
        .agg(F.sum("weight").alias("weight"))
    )


def _sum_neighbour_weights(
    centres: np.ndarray, radius: float, points: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Sum point weights within ``radius`` of each centre. Coordinates have one row per axis."""
    contains_box, partial_overlap = classify_box_overlap(centres, radius, points)
    totals = contains_box * weights.sum()
    centres = centres.compress(partial_overlap, axis=1)
    if should_brute_force(centres, points):
        totals[partial_overlap] = np.einsum(
            "p,pc->c", weights, in_balls(centres, radius, points)
        )
        return totals
    for indices in split_on_widest_axis(points):
        totals[partial_overlap] += _sum_neighbour_weights(
            centres, radius, points.take(indices, axis=1), weights[indices]
        )
    return totals
