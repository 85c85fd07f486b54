"""Stay-point detection: segment tracks into runs of GPS fixes near an anchor (the first fix).

Each run boundary depends on the previous one, so a track must be scanned sequentially. However, a
long time gap or a step longer than twice the radius always starts a new run. The fixes are
range-partitioned, the partitions are aligned to those boundaries, and each partition is scanned
independently.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cairnway.functions.clock import seconds_between
from cairnway.functions.coordinates import LAT_LON, Position, is_valid
from cairnway.functions.sphere import (
    AXES,
    chord_length,
    squared_distance,
    unit_vector,
    vector_columns,
)
from cairnway.operators.sequence import RANGE_ID, partition_by_range, get_num_ranges
from cairnway.session import checkpoint, ship_package

_SORT_COLUMNS = ("track", "time", "fix")


def stays(
    fixes: DataFrame,
    track_col: str,
    time_col: str,
    fix_id_col: str,
    position: Position,
    radius_m: float,
    max_gap_s: float,
) -> DataFrame:
    """Return one row per run of valid fixes, scanning each track by time and then fix ID.

    A fix starts a new run if it is more than ``radius_m`` from the run's first fix, or more than
    ``max_gap_s`` after the previous fix. Each row has the first fix's track, ID and position, plus
    ``started_at``, ``ended_at`` and ``n_fixes``. Fixes with a null timestamp are dropped.
    """
    ship_package(fixes.sparkSession)
    valid_fixes = (
        fixes.filter(is_valid(position))
        .select(track_col, time_col, fix_id_col, *position)
        .toDF(*_SORT_COLUMNS, *LAT_LON)
    )
    ordered = _partition_at_run_boundaries(
        valid_fixes.dropna(subset="time"), radius_m, max_gap_s
    )
    schema = ordered.select(
        *_SORT_COLUMNS, *LAT_LON, F.col("fix").alias("first")
    ).schema
    is_anchor = F.col("fix") == F.col("first")
    return (
        ordered.mapInArrow(
            partial(_assign_run_anchors, chord_length(radius_m), max_gap_s), schema
        )
        .groupBy("track", "first")
        .agg(
            *(F.max(F.when(is_anchor, F.col(name))) for name in LAT_LON),
            *(agg_func("time") for agg_func in (F.min, F.max, F.count)),
        )
        .toDF(track_col, fix_id_col, *position, "started_at", "ended_at", "n_fixes")
    )


def _partition_at_run_boundaries(
    df: DataFrame, radius_m: float, max_gap_s: float
) -> DataFrame:
    """Add unit vectors, then repartition and sort so that each partition starts with a new run."""
    range_window = Window.partitionBy(RANGE_ID).orderBy(*_SORT_COLUMNS)

    def lag_in_range(name: str) -> Column:
        return F.lag(name).over(range_window)

    df = partition_by_range(df, *_SORT_COLUMNS).withColumns(
        vector_columns("", unit_vector(LAT_LON))
    )
    squared_step = squared_distance(
        list(map(F.col, AXES)), list(map(lag_in_range, AXES))
    )
    is_run_boundary = F.isnotnull(lag_in_range(RANGE_ID)) & (
        ~lag_in_range("track").eqNullSafe(F.col("track"))
        | (seconds_between(lag_in_range("time"), F.col("time")) > max_gap_s)
        | (squared_step > (2.001 * chord_length(radius_m)) ** 2)
    )
    df = df.withColumn("starts", is_run_boundary)
    df = checkpoint(df.withColumn("starts", F.bool_or("starts").over(range_window)))

    # Move fixes before a range's first known run boundary to the last preceding range with one.
    ranges_with_boundary = {
        row[RANGE_ID]
        for row in df.filter("starts").select(RANGE_ID).distinct().collect()
    }
    range_ids = range(get_num_ranges(df))
    fallback_range_ids = F.lit(
        list(
            accumulate(
                (n * (n in ranges_with_boundary) for n in range_ids), max, initial=0
            )
        )
    )
    partition_id = F.when(F.col("starts"), F.col(RANGE_ID)).otherwise(
        fallback_range_ids[F.col(RANGE_ID)]
    )
    ordered = df.repartitionById(len(range_ids), partition_id).sortWithinPartitions(
        *_SORT_COLUMNS
    )
    return ordered.drop(RANGE_ID, "starts")


def _assign_run_anchors(
    reach: float, max_gap_s: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Label sorted fixes with their run's anchor ID in a single pass with constant-size state."""
    current_track = None
    last_time = -math.inf
    anchor_id = None
    anchor_point = None
    for batch in batches:
        points = np.column_stack([batch[axis] for axis in AXES]).tolist()
        columns = batch["track"], batch["time"].cast(pa.int64()), batch["fix"]
        anchor_ids = []
        for point, track, time, fix_id in zip(
            points, *(column.to_pylist() for column in columns)
        ):
            is_run_boundary = (
                track != current_track or time - last_time > max_gap_s * 1e6
            )
            if is_run_boundary or math.dist(point, anchor_point) > reach:
                current_track = track
                anchor_id = fix_id
                anchor_point = point
            last_time = time
            anchor_ids.append(anchor_id)
        output_batch = batch.drop_columns(list(AXES))
        yield output_batch.append_column(
            "first", pa.array(anchor_ids, batch["fix"].type)
        )
