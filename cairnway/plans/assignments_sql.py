"""DuckDB reference queries for :mod:`cairnway.plans.assignments`."""

from cairnway.plans.tables_sql import (
    ASSIGNED,
    INCIDENTS,
    STATIONS,
    great_circle_m,
    order_by_distance,
    usable,
    valid,
    with_geodesic,
)

DISTANCE_TO_ASSIGNED_STATION = f"""
SELECT incident_id, i.station_id, station_name,
    CASE WHEN {valid("i.lat", "i.lon")} AND {valid("s.lat", "s.lon")}
        THEN {great_circle_m("i.", "s.")} END AS distance_m
FROM incidents i LEFT JOIN stations s USING (station_id)
"""

ASSIGNED_DISTANCE_SUMMARY = f"""
WITH measured AS (
    SELECT i.station_id, CASE WHEN {usable("i.lat", "i.lon")} THEN {great_circle_m("i.", "s.")} END AS m
    FROM (SELECT DISTINCT * FROM incidents) i LEFT JOIN {STATIONS} s USING (station_id))
SELECT station_id, count(*) AS n_incidents, count(m) AS n_distances,
    min(m) AS min_m, avg(m) AS mean_m, max(m) AS max_m
FROM measured GROUP BY 1
"""

_DATED_ASSIGNMENTS = f"""
SELECT year(occurred_at)::INT AS occurred_year, nullif(lower(trim(category, ' ')), '') AS category,
    i.lat, i.lon, s.lat AS to_lat, s.lon AS to_lon
FROM {INCIDENTS} i JOIN {STATIONS} s USING (station_id) WHERE occurred_at IS NOT NULL
"""

DISTANCE_BY_YEAR_CATEGORY = f"""
SELECT CASE grouping(occurred_year, category) WHEN 0 THEN 'category' WHEN 1 THEN 'year'
        ELSE 'all' END AS total_level,
    occurred_year, category, count(*) AS n_incidents, avg(distance_m) AS mean_m
FROM ({with_geodesic(_DATED_ASSIGNMENTS, "", "to_")})
GROUP BY ROLLUP (occurred_year, category) HAVING count(*) > 0
"""

FARTHEST_INCIDENTS = f"""
SELECT station_id,
    row_number() OVER (PARTITION BY station_id {order_by_distance("-distance_m", "incident_id")})::INT
        AS farthest_rank,
    incident_id, distance_m
FROM {ASSIGNED} QUALIFY farthest_rank <= 5
"""

ASSIGNED_VS_NEAREST = f"""
WITH compared AS (
    SELECT incident_id, i.station_id, distance_m, min({great_circle_m("i.", "s.")}) AS nearest_m
    FROM {ASSIGNED} i, {STATIONS} s GROUP BY ALL)
SELECT station_id, count(*) AS n_incidents,
    count(*) FILTER (nearest_m < distance_m - 1) AS n_nearer,
    avg(distance_m) AS mean_assigned_m, avg(nearest_m) AS mean_nearest_m
FROM compared GROUP BY 1
"""

STATION_BY_NEIGHBOURS = f"""
WITH voters AS (
    SELECT i.incident_id, e.station_id FROM {INCIDENTS} i, {INCIDENTS} e
    WHERE i.station_id IS NULL AND e.station_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY i.incident_id
        ORDER BY floor({great_circle_m("i.", "e.")} * 1000 + 0.5), e.incident_id) <= 5)
SELECT incident_id, station_id AS suggested_station_id, count(*)::INT AS n_votes
FROM voters GROUP BY 1, 2
QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY n_votes DESC, station_id) = 1
"""
