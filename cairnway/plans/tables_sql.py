"""DuckDB SQL fragments shared by the ``*_sql`` modules.

Each table must be registered as a view of the same name. The formulas differ from the library's.
"""

from __future__ import annotations


def valid(lat: str = "lat", lon: str = "lon") -> str:
    """Return a null-safe predicate that checks whether coordinates are in range."""
    # DuckDB optimizes away range filters based on file statistics, which omit NaN.
    in_range = f"{lat} BETWEEN -90 AND 90 AND {lon} BETWEEN -180 AND 180"
    return f"coalesce(isfinite({lat} + {lon}) AND {in_range}, false)"


def usable(lat: str = "lat", lon: str = "lon") -> str:
    """Return a null-safe predicate for in-range coordinates other than the (0, 0) placeholder."""
    return f"({valid(lat, lon)} AND NOT ({lat} = 0 AND {lon} = 0))"


def great_circle_m(a: str, b: str) -> str:
    """Return great-circle distance SQL for the ``lat``/``lon`` columns prefixed ``a`` and ``b``."""
    lat1 = f"radians({a}lat)"
    lat2 = f"radians({b}lat)"
    dlon = f"radians({b}lon - {a}lon)"
    return f"""(6371008.8 * atan2(
        sqrt((cos({lat2}) * sin({dlon})) ^ 2
            + (cos({lat1}) * sin({lat2}) - sin({lat1}) * cos({lat2}) * cos({dlon})) ^ 2),
        sin({lat1}) * sin({lat2}) + cos({lat1}) * cos({lat2}) * cos({dlon})))"""


def with_geodesic(query: str, a: str, b: str) -> str:
    """Add ``distance_m`` to ``query`` using 12 Vincenty iterations; not for antipodal points."""
    vincenty_terms = """
        SELECT *,
            sqrt((cos(u2) * sin(turn)) ^ 2
                + (cos(u1) * sin(u2) - sin(u1) * cos(u2) * cos(turn)) ^ 2) AS s,
            sin(u1) * sin(u2) + cos(u1) * cos(u2) * cos(turn) AS c,
            if(s = 0, 0, cos(u1) * cos(u2) * sin(turn) / s) AS az,
            if(az ^ 2 >= 1, 0, c - 2 * sin(u1) * sin(u2) / (1 - az ^ 2)) AS m,
            f / 16 * (1 - az ^ 2) * (4 + f * (1 + 3 * az ^ 2)) AS k,
            1 - 2 / (1 + sqrt(1 + (1 - az ^ 2) * (1 / (1 - f) ^ 2 - 1))) AS e,
            e * (1 - 3 * e ^ 2 / 8) AS g
        FROM steps"""
    return f"""
        WITH RECURSIVE steps AS (
            SELECT given AS original, 1 / 298.257223563 AS f,
                atan((1 - f) * tan(radians({a}lat))) AS u1,
                atan((1 - f) * tan(radians({b}lat))) AS u2,
                radians({b}lon - {a}lon) AS span, span AS turn, 0 AS step
            FROM ({query}) given
            UNION ALL
            SELECT original, f, u1, u2, span,
                span + (1 - k) * f * az * (atan2(s, c) + k * s * (m + k * c * (2 * m ^ 2 - 1))),
                step + 1
            FROM ({vincenty_terms} WHERE step < 12))
        SELECT unnest(original),
            6378137 * (1 - f) * (1 + e ^ 2 / 4) / (1 - e) * (atan2(s, c) - g * s * (m + g / 4
                * (c * (2 * m ^ 2 - 1) - g / 6 * m * (4 * s ^ 2 - 3) * (4 * m ^ 2 - 3))))
                AS distance_m
        FROM ({vincenty_terms} WHERE step = 12)"""


def order_by_distance(distance: str, tiebreaker: str) -> str:
    """Return an ORDER BY clause on distance that treats rounding differences as ties."""
    return f"ORDER BY round({distance}, 6), {tiebreaker}"


INCIDENTS = f"(SELECT DISTINCT * EXCLUDE (note) FROM incidents WHERE {usable()})"
FIXES = f"(SELECT DISTINCT * FROM vehicle_fixes WHERE {usable()})"
STATIONS = f"(SELECT * FROM stations WHERE {usable()})"
ADDRESSES = f"(SELECT * FROM addresses WHERE {usable()})"

ASSIGNED = f"""(
    SELECT i.*, {great_circle_m("i.", "s.")} AS distance_m
    FROM {INCIDENTS} i JOIN {STATIONS} s USING (station_id))"""
