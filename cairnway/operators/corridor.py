"""Find the sites within a given distance of a route, using an equi-join on route segments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairnway.functions.coordinates import Position
from cairnway.functions.sphere import (
    EARTH_RADIUS_M,
    Vector,
    vector_to_lat_lon,
    great_circle_m,
    vector_from_columns,
    squared_distance,
    squared_length,
    unit_vector,
    vector_columns,
)
from cairnway.functions.values import column_named
from cairnway.operators.joins import require_unused_columns, resolve_right_names
from cairnway.operators.radius import radius_join

# Endpoints farther apart than this are nearly antipodal and do not define a unique route.
MAX_ROUTE_LENGTH_M = 20_015_000

_MIN_SEGMENT_LENGTH_M = 50_000
_SEGMENT_LENGTH_IN_WIDTHS = 10
_SEGMENT_POSITION = ("_piece_lat", "_piece_lon")


def corridor_join(
    routes: DataFrame,
    sites: DataFrame,
    start: Position,
    end: Position,
    site_position: Position,
    width_m: float,
) -> DataFrame:
    """Join each route to the sites within ``width_m`` of it.

    A route is the shorter great-circle arc between its endpoints, or a point if they coincide. The
    result has the columns of both sides, ``offset_m`` from the site to the nearest point on the
    route, and ``along_m`` from the start to that point. Invalid positions and antipodal endpoints
    produce no matches.
    """
    require_unused_columns(["offset_m", "along_m"], routes, sites)
    site_cols = resolve_right_names(routes, sites)
    segment_m = max(_SEGMENT_LENGTH_IN_WIDTHS * width_m, _MIN_SEGMENT_LENGTH_M)
    angle = F.col("_angle")
    n_segments = F.floor(F.col("_angle") * EARTH_RADIUS_M / segment_m) + 1
    segment_midpoint = _point_on_arc(
        (F.col("_piece") + 0.5) / n_segments * angle - angle / 2
    )
    segments = (
        _with_arc_columns(routes, start, end)
        .withColumn("_piece", F.explode(F.sequence(F.lit(0), n_segments - 1)))
        .withColumns(dict(zip(_SEGMENT_POSITION, vector_to_lat_lon(segment_midpoint))))
    )

    site = vector_from_columns("_site_")
    site_angle = F.atan2(
        _dot(site, vector_from_columns("_ahead_")),
        _dot(site, vector_from_columns("_middle_")),
    )
    along_angle = F.col("_turn") + angle / 2
    chord = F.sqrt(squared_distance(_point_on_arc(F.col("_turn")), site))
    # Adjacent segments can match the same site; keep only the one containing the nearest point.
    nearest_segment = F.least(
        F.floor(F.try_divide(along_angle, angle) * n_segments), n_segments - 1
    )
    return (
        radius_join(
            segments,
            sites,
            _SEGMENT_POSITION,
            site_position,
            segment_m / 2 + width_m + 1,
        )
        .withColumns(
            vector_columns(
                "_site_",
                unit_vector((site_cols[site_position[0]], site_cols[site_position[1]])),
            )
        )
        .withColumn("_turn", F.least(F.greatest(site_angle, -angle / 2), angle / 2))
        .withColumn(
            "offset_m", 2 * EARTH_RADIUS_M * F.asin(F.least(chord / 2, F.lit(1.0)))
        )
        .withColumn("along_m", along_angle * EARTH_RADIUS_M)
        .transform(
            _filter_without_pushdown,
            (F.col("offset_m") <= width_m) & (F.col("_piece") == nearest_segment),
        )
        .select(
            *map(column_named, [*routes.columns, *site_cols.values()]),
            "offset_m",
            "along_m",
        )
    )


def _with_arc_columns(routes: DataFrame, start: Position, end: Position) -> DataFrame:
    """Add each route's central ``_angle``, and unit vectors for its midpoint and tangent there."""
    origin, chord, tangent = (
        vector_from_columns(name) for name in ("_first_", "_step_", "_aside_")
    )
    norm = F.greatest(F.sqrt(squared_length(tangent)), F.lit(1e-300))
    cos = F.cos(F.col("_angle") / 2)
    sin = F.sin(F.col("_angle") / 2)
    vectors = {
        "_first_": unit_vector(start),
        "_step_": [e - o for o, e in zip(origin, unit_vector(end))],
        "_aside_": [c - _dot(chord, origin) * o for o, c in zip(origin, chord)],
        "_middle_": [cos * o + sin * t / norm for o, t in zip(origin, tangent)],
        "_ahead_": [cos * t / norm - sin * o for o, t in zip(origin, tangent)],
    }
    arcs = routes.filter(great_circle_m(start, end) <= MAX_ROUTE_LENGTH_M)
    arcs = arcs.withColumn("_angle", great_circle_m(start, end) / EARTH_RADIUS_M)
    for prefix, vector in vectors.items():
        arcs = arcs.withColumns(vector_columns(prefix, vector))
    return arcs


def _point_on_arc(angle: Column) -> Vector:
    """Return the point on a route's great circle ``angle`` radians past its midpoint."""
    coords = zip(vector_from_columns("_middle_"), vector_from_columns("_ahead_"))
    return [
        F.cos(angle) * midpoint + F.sin(angle) * tangent for midpoint, tangent in coords
    ]


def _dot(a: Vector, b: Vector) -> Column:
    return a[0] * b[0] + a[1] * b[1] + a[2] * b[2]


def _filter_without_pushdown(rows: DataFrame, condition: Column) -> DataFrame:
    """Filter with ``explode`` to block predicate pushdown, which would inline every expression."""
    return rows.withColumn("_kept", F.explode(F.when(condition, F.array(F.lit(0)))))
