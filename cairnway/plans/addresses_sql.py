"""DuckDB reference queries for :mod:`cairnway.plans.addresses`."""

from cairnway.plans.tables_sql import ADDRESSES, great_circle_m, order_by_distance

ISOLATED_ADDRESSES = f"""
SELECT * FROM (
    SELECT a.address_id, b.address_id AS neighbour_id, {great_circle_m("a.", "b.")} AS distance_m
    FROM {ADDRESSES} a LEFT JOIN {ADDRESSES} b ON a.address_id != b.address_id
    QUALIFY row_number() OVER (
        PARTITION BY a.address_id {order_by_distance("distance_m", "neighbour_id")}) = 1)
WHERE coalesce(distance_m > 500, true)
"""

ADDRESS_SETTLEMENTS = f"""
WITH RECURSIVE links AS MATERIALIZED (
    SELECT a.address_id AS here, b.address_id AS there FROM {ADDRESSES} a, {ADDRESSES} b
    WHERE b.lat BETWEEN a.lat - 0.001 AND a.lat + 0.001 AND {great_circle_m("a.", "b.")} <= 100
), reached(origin, here) AS (
    SELECT here, here FROM links GROUP BY here HAVING here = min(there)
    UNION SELECT origin, there FROM reached JOIN links USING (here))
SELECT here AS address_id, min(origin) AS settlement_id,
    count(*) OVER (PARTITION BY min(origin)) AS n_addresses
FROM reached GROUP BY here
"""

POSTAL_CENTRES = f"""
WITH sums AS (
    SELECT postal_code, sum(cos(radians(lat)) * cos(radians(lon))) AS x,
        sum(cos(radians(lat)) * sin(radians(lon))) AS y, sum(sin(radians(lat))) AS z
    FROM {ADDRESSES} GROUP BY 1
), centres AS (
    SELECT postal_code, degrees(atan2(z, sqrt(x * x + y * y))) AS centre_lat,
        if(atan2(y, x) = -pi(), 180, degrees(atan2(y, x))) AS centre_lon
    FROM sums WHERE sqrt(x * x + y * y + z * z) >= 1e-9)
SELECT postal_code, count(*) AS n_addresses, centre_lat, centre_lon,
    round(max({great_circle_m("centre_", "")}))::BIGINT AS radius_m
FROM {ADDRESSES} LEFT JOIN centres USING (postal_code) WHERE postal_code IS NOT NULL GROUP BY ALL
"""
