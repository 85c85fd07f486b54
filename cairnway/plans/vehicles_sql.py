"""DuckDB SQL equivalents of :mod:`cairnway.plans.vehicles`."""

from cairnway.plans.tables_sql import (
    ADDRESSES,
    FIXES,
    great_circle_m,
    order_by_distance,
)

TRACK_LENGTH = f"""
WITH steps AS (
    SELECT *, lag(lat) OVER track AS last_lat, lag(lon) OVER track AS last_lon FROM {FIXES}
    WINDOW track AS (PARTITION BY vehicle_id, fixed_at::DATE ORDER BY fixed_at, fix_id)
), legs AS (SELECT *, coalesce({great_circle_m("last_", "")}, 0) AS leg_m FROM steps)
SELECT vehicle_id, fixed_at::DATE AS fixed_on, count(*) AS n_fixes,
    sum(leg_m) AS length_m, max(leg_m) AS longest_leg_m
FROM legs GROUP BY 1, 2
"""

POSITION_JUMPS = f"""
WITH steps AS (
    SELECT *, lag(f) OVER (PARTITION BY vehicle_id ORDER BY fixed_at, fix_id) AS previous
    FROM {FIXES} f)
SELECT fix_id, vehicle_id, fixed_at, previous.fix_id AS previous_fix_id,
    {great_circle_m("previous.", "")} AS leg_m,
    (epoch_us(fixed_at) - epoch_us(previous.fixed_at)) / 1e6 AS gap_s
FROM steps WHERE leg_m > 70 * gap_s + 100
"""

VEHICLE_STOPS = f"""
WITH RECURSIVE fixes AS MATERIALIZED (
    SELECT *, row_number() OVER track AS n,
        coalesce(fixed_at - lag(fixed_at) OVER track > INTERVAL 1800 SECONDS, true) AS is_cut_off
    FROM {FIXES} WINDOW track AS (PARTITION BY vehicle_id ORDER BY fixed_at, fix_id)),
walk AS (
    SELECT vehicle_id, n, fixed_at, struct_pack(fix_id, lat, lon) AS anchor
    FROM fixes WHERE is_cut_off
    UNION ALL
    SELECT f.vehicle_id, f.n, f.fixed_at,
        if({great_circle_m("f.", "anchor.")} > 100, struct_pack(f.fix_id, f.lat, f.lon), anchor)
    FROM walk w JOIN fixes f ON f.vehicle_id = w.vehicle_id AND f.n = w.n + 1
    WHERE NOT is_cut_off),
stops AS (
    SELECT vehicle_id, anchor, min(fixed_at) AS started_at, max(fixed_at) AS ended_at,
        count(*) AS n_fixes
    FROM walk GROUP BY ALL HAVING ended_at - started_at >= INTERVAL 60 SECONDS)
SELECT vehicle_id, anchor.fix_id, started_at, ended_at, n_fixes, address_id
FROM stops LEFT JOIN {ADDRESSES} a ON {great_circle_m("anchor.", "a.")} <= 100
QUALIFY row_number() OVER (
    PARTITION BY anchor {order_by_distance(great_circle_m("anchor.", "a."), "address_id")}) = 1
"""
