"""DuckDB SQL equivalents of the queries in :mod:`cairnway.plans.positions`."""

from cairnway.plans.tables_sql import STATIONS, great_circle_m, valid

INCIDENTS_WITH_VALID_POSITION = f"""
SELECT incident_id, lat, lon, lat = 0 AND lon = 0 AS at_origin FROM incidents WHERE {valid()}
"""

COORDINATE_QUALITY = """
SELECT station_id,
    CASE WHEN lat IS NULL OR lon IS NULL THEN 'missing'
        WHEN isnan(lat) OR isnan(lon) THEN 'not_a_number'
        WHEN abs(lat) > 90 OR abs(lon) > 180 THEN 'out_of_range'
        WHEN lat = 0 AND lon = 0 THEN 'placeholder'
        ELSE 'usable' END AS verdict,
    count(*) AS n_rows,
    count(*) / sum(count(*)) OVER (PARTITION BY station_id) AS row_share
FROM incidents GROUP BY 1, 2
"""

SWAPPED_COORDINATES = f"""
WITH far AS (
    SELECT DISTINCT incident_id, station_id, i.lon AS lat, i.lat AS lon
    FROM incidents i JOIN {STATIONS} s USING (station_id)
    WHERE CASE WHEN {valid("i.lat", "i.lon")} THEN {great_circle_m("i.", "s.")} > 100000 ELSE true END)
SELECT i.*, {great_circle_m("i.", "s.")} AS distance_m
FROM (FROM far WHERE {valid()}) i JOIN {STATIONS} s USING (station_id) WHERE distance_m <= 100000
"""
