"""DuckDB SQL equivalents of the queries in :mod:`cairnway.plans.geocoding`."""

from cairnway.plans.tables_sql import (
    ADDRESSES,
    INCIDENTS,
    great_circle_m,
    order_by_distance,
    usable,
)

_PAIRS = f"""(
    SELECT incident_id, address_id, a.postal_code, {great_circle_m("i.", "a.")} AS distance_m
    FROM {INCIDENTS} i, {ADDRESSES} a)"""
_RANK = f"""row_number() OVER (
    PARTITION BY incident_id {order_by_distance("distance_m", "address_id")})"""

NEAREST_ADDRESSES = f"""
SELECT incident_id, place::INT AS nearest_rank, address_id, distance_m
FROM (SELECT *, {_RANK} AS place FROM {_PAIRS} QUALIFY place <= 3)
"""

ADDRESSES_AROUND_INCIDENTS = f"""
SELECT incident_id, address_id, distance_m FROM {_PAIRS} WHERE distance_m <= 50
"""

REVERSE_GEOCODE = f"""
WITH nearest AS (
    SELECT * FROM {_PAIRS} WHERE postal_code != '' AND distance_m <= 200 QUALIFY {_RANK} = 1)
SELECT i.incident_id, coalesce(given, postal_code) AS postal_code,
    CASE WHEN given IS NOT NULL THEN 'given' WHEN address_id IS NOT NULL THEN 'nearest'
        ELSE 'none' END AS code_source,
    address_id, distance_m
FROM (SELECT DISTINCT incident_id, nullif(postal_code, '') AS given FROM incidents) i
LEFT JOIN nearest ON if(given IS NULL, i.incident_id, NULL) = nearest.incident_id
"""

_NORMALISED_STREET = (
    "regexp_replace(lower(trim(street_address, ' ')), ' +', ' ', 'g') AS street"
)

GEOCODE_BY_ADDRESS = f"""
SELECT incident_id, count(address_id) AS n_matches, min(address_id) AS address_id,
    arg_min(lat, address_id) AS lat, arg_min(lon, address_id) AS lon
FROM (SELECT DISTINCT incident_id, postal_code, {_NORMALISED_STREET} FROM incidents WHERE NOT {usable()})
LEFT JOIN (SELECT *, {_NORMALISED_STREET} FROM {ADDRESSES} WHERE postal_code != '' AND street != '')
    USING (postal_code, street)
GROUP BY 1
"""
