"""DuckDB SQL equivalents of the queries in :mod:`cairnway.plans.hotspots`."""

from cairnway.plans.tables_sql import ADDRESSES, INCIDENTS, great_circle_m

NEAR_DUPLICATE_INCIDENTS = f"""
SELECT a.incident_id, b.incident_id AS incident_id_right, {great_circle_m("a.", "b.")} AS distance_m,
    abs(epoch_us(a.occurred_at) - epoch_us(b.occurred_at)) / 1e6 AS gap_s
FROM {INCIDENTS} a JOIN {INCIDENTS} b ON b.occurred_at
    BETWEEN a.occurred_at - INTERVAL 30 MINUTES AND a.occurred_at + INTERVAL 30 MINUTES
WHERE a.incident_id < b.incident_id AND distance_m <= 100
"""

BUSIEST_ADDRESSES = f"""
SELECT row_number() OVER (ORDER BY count(*) DESC, address_id)::INT AS busy_rank, address_id,
    count(*) AS n_incidents, avg({great_circle_m("a.", "i.")}) AS mean_m
FROM {ADDRESSES} a, {INCIDENTS} i
WHERE i.lat BETWEEN a.lat - 0.001 AND a.lat + 0.001 AND {great_circle_m("a.", "i.")} <= 100
GROUP BY address_id QUALIFY busy_rank <= 100
"""

INCIDENT_HOTSPOTS = f"""
WITH RECURSIVE neighbours AS MATERIALIZED (
    SELECT a.incident_id AS here, b.incident_id AS there FROM {INCIDENTS} a, {INCIDENTS} b
    WHERE b.lat BETWEEN a.lat - 0.0004 AND a.lat + 0.0004 AND {great_circle_m("a.", "b.")} <= 40
), core AS MATERIALIZED (SELECT here FROM neighbours GROUP BY here HAVING count(*) >= 10),
links AS MATERIALIZED (SELECT * FROM neighbours WHERE here IN (FROM core)),
reached(origin, here) AS (
    SELECT here, here FROM links WHERE there IN (FROM core) GROUP BY here HAVING here = min(there)
    UNION SELECT origin, there FROM reached JOIN links USING (here))
SELECT incident_id,
    CASE WHEN incident_id IN (FROM core) THEN 'core' WHEN min(origin) IS NOT NULL THEN 'border'
        ELSE 'noise' END AS point_role,
    min(origin) AS hotspot_id
FROM {INCIDENTS} LEFT JOIN reached ON here = incident_id GROUP BY incident_id
"""

INCIDENT_MAP_TILES = f"""
SELECT zoom::INT AS zoom,
    least(floor(2 ^ zoom * (lon + 180) / 360), 2 ^ zoom - 1)::INT AS tile_x,
    least(greatest(floor(2 ^ zoom * (1 - asinh(tan(radians(lat))) / pi()) / 2), 0),
        2 ^ zoom - 1)::INT AS tile_y,
    count(*) AS n_incidents
FROM {INCIDENTS}, range(17) zooms(zoom) GROUP BY ALL
"""
