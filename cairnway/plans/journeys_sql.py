"""DuckDB SQL equivalents of the queries in :mod:`cairnway.plans.journeys`."""

from cairnway.plans.tables_sql import (
    STATIONS,
    great_circle_m,
    order_by_distance,
    usable,
    valid,
    with_geodesic,
)

GREAT_CIRCLE_LENGTHS = f"""
SELECT journey_id,
    CASE WHEN {valid("from_lat", "from_lon")} AND {valid("to_lat", "to_lon")}
        THEN {great_circle_m("from_", "to_")} END AS distance_m
FROM journeys
"""

_DESTINATION_PAIRS = f"""
SELECT journey_id, to_lat, to_lon, station_id, lat, lon, {great_circle_m("to_", "")} AS sphere_m
FROM journeys, {STATIONS} WHERE {usable("to_lat", "to_lon")}
"""
_NEAREST_CANDIDATE_FILTER = (
    "QUALIFY sphere_m <= 1.02 * min(sphere_m) OVER (PARTITION BY journey_id) + 1"
)

NEAREST_STATION_TO_DESTINATION = f"""
SELECT journey_id, station_id, distance_m
FROM ({with_geodesic(_DESTINATION_PAIRS + _NEAREST_CANDIDATE_FILTER, "to_", "")})
QUALIFY row_number() OVER (PARTITION BY journey_id {order_by_distance("distance_m", "station_id")}) = 1
"""

STATIONS_AROUND_DESTINATION = f"""
SELECT journey_id, station_id, distance_m
FROM ({with_geodesic(_DESTINATION_PAIRS + "AND sphere_m < 510000", "to_", "")})
WHERE distance_m <= 500000
"""


def _nearest_station_subquery(endpoint_prefix: str) -> str:
    return f"""(
        SELECT station_id FROM {STATIONS} WHERE {great_circle_m(endpoint_prefix, "")} <= 50000
        {order_by_distance(great_circle_m(endpoint_prefix, ""), "station_id")} LIMIT 1)"""


JOURNEY_FLOWS = f"""
SELECT {_nearest_station_subquery("from_")} AS from_station_id, {_nearest_station_subquery("to_")} AS to_station_id,
    count(*) AS n_journeys, sum({great_circle_m("from_", "to_")}) AS total_m
FROM journeys WHERE {usable("from_lat", "from_lon")} AND {usable("to_lat", "to_lon")}
GROUP BY 1, 2
"""


def _bearing(to_prefix: str) -> str:
    lat1 = "radians(from_lat)"
    lat2 = f"radians({to_prefix}lat)"
    delta_lon = f"radians({to_prefix}lon - from_lon)"
    return f"""atan2(sin({delta_lon}) * cos({lat2}),
        cos({lat1}) * sin({lat2}) - sin({lat1}) * cos({lat2}) * cos({delta_lon}))"""


STATIONS_ALONG_ROUTE = f"""
SELECT journey_id, station_id,
    floor(nearest[1] + 0.5)::BIGINT AS offset_m, floor(nearest[2] + 0.5)::BIGINT AS along_m
FROM (
    SELECT *, 6371008.8 * atan2(sin(arc) * cos(turn), cos(arc)) AS foot_m,
        if(foot_m BETWEEN 0 AND length_m, [6371008.8 * abs(asin(sin(arc) * sin(turn))), foot_m],
            least([6371008.8 * arc, 0], [end_m, length_m])) AS nearest
    FROM (
        SELECT journey_id, station_id, {great_circle_m("from_", "to_")} AS length_m,
            {great_circle_m("from_", "s.")} / 6371008.8 AS arc, {great_circle_m("to_", "s.")} AS end_m,
            {_bearing("s.")} - {_bearing("to_")} AS turn
        FROM journeys, {STATIONS} s
        WHERE {usable("from_lat", "from_lon")} AND {usable("to_lat", "to_lon")} OFFSET 0))
WHERE length_m <= 20015000 AND nearest[1] <= 5000
"""
