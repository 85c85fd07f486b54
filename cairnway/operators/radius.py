"""Join rows within a given distance of each other, using an equi-join on grid cells."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairnway.functions.clock import time_bucket
from cairnway.functions.coordinates import Position, is_valid
from cairnway.functions.metrics import get_metric
from cairnway.functions.sphere import (
    chord_lower_bound,
    vector_from_columns,
    chord_upper_bound,
    squared_distance,
)
from cairnway.functions.values import column_named
from cairnway.operators.cells import (
    CELL,
    OWN,
    REACHING,
    with_grid_cell,
    explode_to_nearby_cells,
)
from cairnway.operators.joins import (
    balanced_join,
    require_unused_columns,
    resolve_right_names,
)
from cairnway.session import checkpoint

TALL_STACK = 500

_SAMPLES_PER_HOT_POSITION = 20
# Wider cells mean fewer copies of each right row (under three here), but more candidate pairs.
_CELL_SIDE_IN_RADII = 4
_TIME_BUCKET_IN_WINDOWS = 4


@dataclass(frozen=True)
class TimeWindow:
    """Requires ``right_time - left_time`` to be between ``earliest`` and ``latest``, inclusive."""

    left_time: str
    right_time: str
    earliest: timedelta
    latest: timedelta

    def __post_init__(self) -> None:
        if self.earliest > self.latest:
            raise ValueError("a time window cannot end before it starts")

    def slot(self, time: Column) -> Column:
        """Return the time bucket index of ``time``; each bucket spans several window lengths."""
        window_seconds = math.ceil((self.latest - self.earliest).total_seconds())
        return time_bucket(time, max(_TIME_BUCKET_IN_WINDOWS * window_seconds, 1))

    def terms(self, right_names: Mapping[str, str]) -> tuple[Column, Column, Column]:
        """Return the left time bucket, the buckets a right row can match, and the join predicate."""
        left_time = F.col(self.left_time)
        right_time = F.col(right_names[self.right_time])
        earliest = F.lit(self.earliest)
        latest = F.lit(self.latest)
        right_buckets = F.sequence(
            self.slot(right_time - latest), self.slot(right_time - earliest)
        )
        return (
            self.slot(left_time),
            right_buckets,
            (right_time - left_time).between(earliest, latest),
        )


def radius_join(
    left: DataFrame,
    right: DataFrame,
    a: Position,
    b: Position,
    radius_m: float,
    metric: str = "great_circle",
    during: TimeWindow | None = None,
) -> DataFrame:
    """Return all pairs of left and right rows at most ``radius_m`` apart, with ``distance_m``.

    Each right row is replicated to a few cells, so pass the smaller table as ``right``. Skewed
    cells are split across tasks. ``during`` adds a time bucket to the join key, so rows that are
    close in space but not in time are never compared. If many right rows share one position, the
    distinct positions are joined first, and only the matches are expanded back to their rows.

    Rows with invalid positions never match. The result has the columns of both sides, and
    conflicting right column names get the suffix ``_right``.
    """
    require_unused_columns(["distance_m"], left, right)
    if not _has_position_skew(right, b, during):
        return grid_join(left, right, a, b, radius_m, metric, during)

    right_names = resolve_right_names(left, right)
    right, b = right.toDF(*right_names.values()), (right_names[b[0]], right_names[b[1]])
    output_cols = [column_named(name) for name in left.columns + right.columns]
    distinct_positions = (
        df.select(*position).distinct() for df, position in ((left, a), (right, b))
    )
    matched_left = balanced_join(
        left, checkpoint(grid_join(*distinct_positions, a, b, radius_m, metric)), a
    )
    join_keys, in_window = list(b), F.lit(True)
    if during:
        left_bucket, right_buckets, in_window = during.terms(right_names)
        matched_left = matched_left.withColumn("_slot", left_bucket)
        right, join_keys = right.withColumn("_slot", F.explode(right_buckets)), [
            *b,
            "_slot",
        ]
    return (
        balanced_join(matched_left, right, join_keys)
        .filter(in_window)
        .select(*output_cols, "distance_m")
    )


def grid_join(
    left: DataFrame,
    right: DataFrame,
    a: Position,
    b: Position,
    radius_m: float,
    metric: str = "great_circle",
    during: TimeWindow | None = None,
    right_at_most: float = math.inf,
) -> DataFrame:
    """Join like :func:`radius_join`, but assume that ``right`` has no position skew."""
    if not radius_m >= 0:
        raise ValueError(f"radius_m must be zero or more, not {radius_m}")
    distance_metric = get_metric(metric)
    max_chord = chord_upper_bound(radius_m / distance_metric.least_ratio)
    right_names = resolve_right_names(left, right)
    right, b = right.toDF(*right_names.values()), (right_names[b[0]], right_names[b[1]])
    output_cols = [column_named(name) for name in left.columns + right.columns]
    squared_chord = squared_distance(
        vector_from_columns(OWN), vector_from_columns(REACHING)
    )
    is_candidate = squared_chord <= max_chord**2
    left_time_keys = []
    right_time_keys = []

    if during:
        left_bucket, right_buckets, in_window = during.terms(right_names)
        left = left.filter(F.isnotnull(during.left_time))
        is_candidate = is_candidate & in_window
        left_time_keys = [left_bucket]
        right_time_keys = [right_buckets]

    left = with_grid_cell(left, a, _CELL_SIDE_IN_RADII * max_chord, left_time_keys)
    right = explode_to_nearby_cells(
        right, b, _CELL_SIDE_IN_RADII * max_chord, max_chord, right_time_keys
    )
    # Only pairs near the radius boundary need the exact distance check, so counting pairs is cheap.
    within_inner_radius = (
        squared_chord
        < chord_lower_bound(radius_m / distance_metric.greatest_ratio) ** 2
    )
    return (
        balanced_join(
            left,
            right,
            CELL,
            right_at_most=right_at_most * 2 ** (3 + len(right_time_keys)),
        )
        .filter(is_candidate)
        .select(*output_cols, within_inner_radius.alias("_well_inside"))
        .withColumn("distance_m", distance_metric.column_for_filter(a, b))
        .filter(F.col("_well_inside") | (F.col("distance_m") <= radius_m))
        .drop("_well_inside")
    )


def _has_position_skew(
    df: DataFrame, position: Position, during: TimeWindow | None
) -> bool:
    """Estimate from a sample whether any position has over ``TALL_STACK`` rows in a time bucket."""
    group_keys = (
        [*position, during.slot(F.col(during.right_time))] if during else position
    )
    n_samples = min(_SAMPLES_PER_HOT_POSITION, TALL_STACK)
    sample = df.filter(is_valid(position)).sample(
        fraction=n_samples / TALL_STACK, seed=0
    )
    return (
        not sample.groupBy(*group_keys)
        .count()
        .filter(F.col("count") > n_samples)
        .isEmpty()
    )
