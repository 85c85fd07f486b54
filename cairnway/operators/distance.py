"""Validate coordinates, add distances to rows and summarise them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairnway.functions.coordinates import (
    Position,
    lat_lon_columns,
    is_usable,
    is_valid,
)
from cairnway.functions.ellipsoid import geodesic_m
from cairnway.functions.metrics import get_metric
from cairnway.functions.sphere import great_circle_m
from cairnway.operators.joins import (
    balanced_join,
    require_unused_columns,
    resolve_right_names,
)


def valid_coordinates(
    df: DataFrame, lat: str = "lat", lon: str = "lon", drop_origin: bool = False
) -> DataFrame:
    """Filter to rows with valid coordinates; ``drop_origin`` also drops the (0, 0) placeholder."""
    return df.filter(is_usable((lat, lon)) if drop_origin else is_valid((lat, lon)))


def weighted_positions(
    df: DataFrame, position: Position, by: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate valid ``lat``/``lon`` pairs per ``by`` group, with the row count as ``weight``.

    Default and shared coordinates repeat across many rows, so this lets downstream steps process
    each position only once.
    """
    lat, lon = lat_lon_columns(position)
    grouped = df.filter(is_valid(position)).groupBy(
        *by, lat.alias("lat"), lon.alias("lon")
    )
    return grouped.agg(F.count("*").alias("weight"))


def great_circle_distance(
    df: DataFrame, start: Position, end: Position, output_col: str = "distance_m"
) -> DataFrame:
    """Add the great-circle distance in metres; null if either position is invalid."""
    return df.withColumn(output_col, great_circle_m(start, end))


def geodesic_distance(
    df: DataFrame, start: Position, end: Position, output_col: str = "distance_m"
) -> DataFrame:
    """Add the WGS-84 geodesic distance in metres; null if either position is invalid."""
    return df.withColumn(output_col, geodesic_m(start, end))


def distance_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    left_position: Position,
    right_position: Position,
    how: str = "inner",
    metric: str = "great_circle",
) -> DataFrame:
    """Join each row to its assigned location by key and add ``distance_m`` between the two.

    The distance is measured from ``left_position`` to ``right_position``; ``how`` is ``inner`` or
    ``left``. Conflicting column names from the right side get the suffix ``_right``.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"how must be inner or left, not {how!r}")
    require_unused_columns(["distance_m"], left, right)
    distance_fn = get_metric(metric).column
    join_keys = [on] if isinstance(on, str) else list(on)
    right_cols = resolve_right_names(left, right, join_keys)
    joined = balanced_join(left, right.toDF(*right_cols.values()), join_keys, how)
    return joined.withColumn(
        "distance_m",
        distance_fn(
            left_position,
            (right_cols[right_position[0]], right_cols[right_position[1]]),
        ),
    )


def distance_statistics(distance_col: str = "distance_m") -> list[Column]:
    """Return the :func:`distance_summary` aggregates, to combine with others in one ``agg``."""
    return [
        F.count(distance_col).alias("n_distances"),
        F.min(distance_col).alias("min_m"),
        F.avg(distance_col).alias("mean_m"),
        F.max(distance_col).alias("max_m"),
    ]


def distance_summary(
    df: DataFrame, by: str | Sequence[str], distance_col: str = "distance_m"
) -> DataFrame:
    """Compute ``n_distances``, ``min_m``, ``mean_m`` and ``max_m`` per group, ignoring nulls."""
    return df.groupBy([by] if isinstance(by, str) else list(by)).agg(
        *distance_statistics(distance_col)
    )
