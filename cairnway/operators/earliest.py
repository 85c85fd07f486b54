"""Spatial as-of join: the earliest row within a radius and time window, without enumerating pairs.

Spark cogroups rows by grid cell and time bucket. Each task then recursively splits the right rows
into bounding boxes. A box fully inside the radius is resolved with one binary search, and a box is
pruned if it is outside the radius or has nothing earlier than the current match. A row with a
million candidates therefore costs at most a few thousand steps, however they are distributed in
space and time.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cairnway.functions.coordinates import Position
from cairnway.functions.sphere import chord_length, great_circle_m, chord_upper_bound
from cairnway.functions.values import column_named
from cairnway.operators.balls import (
    should_brute_force,
    split_on_widest_axis,
    classify_box_overlap,
    in_balls,
    to_unit_vectors,
)
from cairnway.operators.cells import CELL, with_grid_cell, explode_to_nearby_cells
from cairnway.operators.joins import (
    SALT,
    fits_broadcast,
    require_unused_columns,
    resolve_right_names,
    salt_skewed_keys,
)
from cairnway.operators.radius import TimeWindow
from cairnway.operators.ranking import top_n_per_group
from cairnway.session import choose_num_groups, ship_package

ROWS_PER_GROUP = 20_000
LEFT_PER_LANE = 50_000
RIGHT_PER_LANE = 500_000

_CELL_SIDE_IN_RADII = 8
_GROUP = "_group"


def earliest_join(
    left: DataFrame,
    right: DataFrame,
    left_id: str,
    right_id: str,
    a: Position,
    b: Position,
    radius_m: float,
    during: TimeWindow,
) -> DataFrame:
    """Return the earliest great-circle ``radius_join`` match for each ``left_id``.

    Matches are ordered by right time, then by ``right_id``. Rows with an invalid position or a null
    time never match. The result has the columns of both sides plus ``distance_m``, and conflicting
    right column names get the suffix ``_right``. Both inputs are scanned several times, and all
    their columns pass through the search, so select only the columns you need.
    """
    if not radius_m >= 0:
        raise ValueError(f"radius_m must be zero or more, not {radius_m}")
    require_unused_columns(["distance_m"], left, right)
    ship_package(left.sparkSession)
    right_names = resolve_right_names(left, right)
    max_chord = chord_upper_bound(radius_m)
    b, sort_cols = (right_names[b[0]], right_names[b[1]]), [
        right_names[during.right_time],
        right_names[right_id],
    ]
    left = left.filter(F.isnotnull(during.left_time))
    right = right.toDF(*right_names.values()).filter(F.isnotnull(sort_cols[0]))
    schema = StructType([*left.schema, *right.schema]).toNullable()

    cell_size, (left_bucket, right_buckets, _) = (
        _CELL_SIDE_IN_RADII * max_chord,
        during.terms(right_names),
    )
    left_cells = with_grid_cell(left, a, cell_size, [left_bucket])
    right_cells = explode_to_nearby_cells(
        right, b, cell_size, max_chord, [right_buckets]
    )
    n_left, n_right = left.count(), right.count()
    # Most cells have few rows, so batch them into groups to reduce the number of Python calls.
    n_groups = choose_num_groups(left.sparkSession, n_left + n_right, ROWS_PER_GROUP)
    group = F.pmod(CELL, F.lit(n_groups)).alias(_GROUP)
    left_cells, right_cells = salt_skewed_keys(
        _prefilter_by_cell(left_cells, right_cells, 16 * n_right).select(
            group, *map(column_named, left.columns)
        ),
        _prefilter_by_cell(right_cells, left_cells, n_left).select(
            group, *map(column_named, right.columns)
        ),
        [_GROUP],
        LEFT_PER_LANE,
        RIGHT_PER_LANE,
    )

    def find_earliest_matches(left_table: pa.Table, right_table: pa.Table) -> pa.Table:
        right_table = right_table.sort_by([(name, "ascending") for name in sort_cols])
        right_times = np.asarray(right_table[sort_cols[0]])
        left_times = np.asarray(left_table[during.left_time])
        start = right_times.searchsorted(
            left_times + np.timedelta64(during.earliest), "left"
        )
        stop = right_times.searchsorted(
            left_times + np.timedelta64(during.latest), "right"
        )
        centres = to_unit_vectors(left_table, a)
        points = to_unit_vectors(right_table, b)
        indices = np.arange(len(right_table))
        match_idx = _min_index_in_balls(
            centres, chord_length(radius_m), start, stop, points, indices
        )
        matched_tables = left_table.filter(match_idx < stop), right_table.take(
            match_idx[match_idx < stop]
        )
        columns = [
            c
            for table in matched_tables
            for c in table.drop_columns([_GROUP, SALT]).columns
        ]
        return pa.table(columns, schema.names)

    cogrouped = left_cells.groupBy(_GROUP, SALT).cogroup(
        right_cells.groupBy(_GROUP, SALT)
    )
    earliest_matches = top_n_per_group(
        cogrouped.applyInArrow(find_earliest_matches, schema),
        [left_id],
        list(map(F.asc_nulls_last, sort_cols)),
    )
    return earliest_matches.withColumn("distance_m", great_circle_m(a, b))


def _prefilter_by_cell(
    df: DataFrame, other: DataFrame, max_other_rows: int
) -> DataFrame:
    """Filter ``df`` to the cells present in ``other``, if those are small enough to broadcast."""
    cells = other.select(CELL)
    if fits_broadcast(cells, at_most=max_other_rows):
        return df.join(F.broadcast(cells), CELL, "semi")
    return df


def _min_index_in_balls(
    centres: np.ndarray,
    radius: float,
    start: np.ndarray,
    stop: np.ndarray,
    points: np.ndarray,
    indices: np.ndarray,
) -> np.ndarray:
    """Return the smallest point index in ``[start, stop)`` within ``radius`` of each centre.

    Centres with no match get ``stop``. The points' ``indices`` must be in ascending order.
    """
    next_idx = np.append(indices, stop.max(initial=0))[indices.searchsorted(start)]
    if not (in_window := next_idx < stop).any():
        return stop
    contains_box, partial_overlap = (
        mask & in_window for mask in classify_box_overlap(centres, radius, points)
    )
    min_idx = np.where(contains_box, next_idx, stop)
    centres, start, stop = (
        centres.compress(partial_overlap, axis=1),
        start[partial_overlap],
        stop[partial_overlap],
    )
    if should_brute_force(centres, points):
        is_candidate = in_balls(centres, radius, points) & (indices[:, None] >= start)
        stop = np.minimum(
            np.where(is_candidate, indices[:, None], stop).min(axis=0), stop
        )
    else:
        for half in map(np.sort, split_on_widest_axis(points)):
            half_points = points.take(half, axis=1)
            stop = _min_index_in_balls(
                centres, radius, start, stop, half_points, indices[half]
            )
    min_idx[partial_overlap] = stop
    return min_idx
