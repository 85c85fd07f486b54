"""DuckDB SQL equivalents of the queries in :mod:`cairnway.plans.coverage`."""

from cairnway.plans.tables_sql import (
    ADDRESSES,
    INCIDENTS,
    STATIONS,
    great_circle_m,
    order_by_distance,
    usable,
)


def _nearest(relation: str, key: str, k: int) -> str:
    return f"""(
        SELECT {key},
            row_number() OVER (PARTITION BY {key} {order_by_distance("distance_m", "station_id")})
                AS nearest_rank,
            station_id, distance_m
        FROM (
            SELECT {key}, s.station_id, {great_circle_m("r.", "s.")} AS distance_m
            FROM {relation} r, {STATIONS} s)
        QUALIFY nearest_rank <= {k})"""


_SERVED_INCIDENTS = _nearest(INCIDENTS, "incident_id", 1)

NEAREST_STATIONS = f"""
SELECT * REPLACE (nearest_rank::INT AS nearest_rank) FROM {_nearest(INCIDENTS, "incident_id", 3)}
"""

NEAREST_OPEN_STATION = f"""
SELECT incident_id, s.station_id, {great_circle_m("i.", "s.")} AS distance_m
FROM {INCIDENTS} i LEFT JOIN {STATIONS} s
    ON coalesce(opened_on, '-infinity') <= occurred_at::DATE
    AND coalesce(closed_on, 'infinity') > occurred_at::DATE
WHERE occurred_at IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY incident_id {order_by_distance("distance_m", "s.station_id")}) = 1
"""

STATIONS_AROUND_INCIDENTS = f"""
SELECT incident_id, i.station_id, s.station_id AS station_id_right, station_name,
    {great_circle_m("i.", "s.")} AS distance_m
FROM (SELECT * FROM incidents WHERE {usable()}) i, {STATIONS} s WHERE distance_m <= 3000
"""

NEAREST_STATION_REPORT = f"""
SELECT station_id, station_name, count(*) AS n_incidents,
    min(distance_m) AS min_m, avg(distance_m) AS mean_m, max(distance_m) AS max_m
FROM {_SERVED_INCIDENTS} JOIN stations USING (station_id) GROUP BY 1, 2
"""

DISTANCE_BANDS = f"""
SELECT year(occurred_at)::INT AS occurred_year,
    list_max([m FOR m IN [0, 1000, 2000, 5000, 10000, 50000] IF m <= distance_m]) AS band_from_m,
    count(*) AS n_incidents,
    sum(count(*)) OVER (PARTITION BY occurred_year ORDER BY band_from_m)
        / sum(count(*)) OVER (PARTITION BY occurred_year) AS running_share
FROM {_SERVED_INCIDENTS} JOIN {INCIDENTS} USING (incident_id) GROUP BY occurred_year, band_from_m
"""

CATCHMENT_RATES = f"""
WITH demand AS (SELECT station_id, count(*) AS n FROM {_SERVED_INCIDENTS} GROUP BY 1),
homes AS (
    SELECT station_id, count(*) AS n, sum(greatest(residents, 0)) AS people
    FROM {_nearest(ADDRESSES, "address_id", 1)} JOIN addresses USING (address_id) GROUP BY 1)
SELECT station_id, coalesce(demand.n, 0) AS n_incidents, coalesce(homes.n, 0) AS n_addresses,
    coalesce(people, 0)::BIGINT AS n_residents,
    1000 * n_incidents / nullif(n_residents, 0) AS per_thousand
FROM {STATIONS} LEFT JOIN demand USING (station_id) LEFT JOIN homes USING (station_id)
"""

COVERAGE_BY_POSTAL_CODE = f"""
WITH covered AS (
    SELECT *, (SELECT count(*) FROM {STATIONS} s WHERE {great_circle_m("a.", "s.")} <= 5000) AS n
    FROM {ADDRESSES} a)
SELECT postal_code, count(*) AS n_addresses,
    count(*) FILTER (n = 0) AS n_uncovered, count(*) FILTER (n = 1) AS n_single,
    sum(if(n = 0, greatest(residents, 0), 0))::BIGINT AS residents_uncovered
FROM covered GROUP BY 1
"""

STATION_CLOSURE_IMPACT = f"""
WITH ranked AS {_nearest(ADDRESSES, "address_id", 2)},
served AS (
    SELECT a.station_id, a.distance_m AS now_m, b.station_id AS fallback, b.distance_m AS after_m,
        count(*) OVER (PARTITION BY a.station_id, b.station_id) AS n_alike
    FROM ranked a LEFT JOIN ranked b ON a.address_id = b.address_id AND b.nearest_rank = 2
    WHERE a.nearest_rank = 1)
SELECT station_id, count(*) AS n_addresses, avg(now_m) AS mean_now_m,
    avg(after_m) AS mean_after_m, max(after_m) AS max_after_m,
    first(fallback ORDER BY n_alike DESC, fallback) AS fallback_station_id
FROM served GROUP BY 1
"""
