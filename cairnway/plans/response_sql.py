"""DuckDB SQL equivalents of the queries in :mod:`cairnway.plans.response`."""

from cairnway.plans.tables_sql import ASSIGNED

RESPONSE_TIME_FIT = f"""
WITH examples AS (
    SELECT station_id, response_s, distance_m / 1000 AS km FROM {ASSIGNED}
    WHERE distance_m <= 100000 AND response_s >= 0
), fitted AS (
    SELECT station_id, count(*) AS n_incidents, regr_intercept(response_s, km) AS intercept_s,
        regr_slope(response_s, km) AS seconds_per_km
    FROM examples GROUP BY 1 HAVING count(*) >= 10 AND max(km) - min(km) > 0.1)
SELECT fitted.*, sqrt(avg((response_s - intercept_s - seconds_per_km * km) ^ 2)) AS rmse_s
FROM fitted JOIN examples USING (station_id) GROUP BY ALL
"""
