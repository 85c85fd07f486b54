"""DuckDB SQL equivalents of :mod:`cairnway.plans.storage`, computed from the source table."""

STORE_BY_MONTH = """
SELECT year(occurred_at)::INT AS occurred_year, month(occurred_at)::INT AS occurred_month,
    count(*) AS n_rows, count(DISTINCT incident_id) AS n_incidents,
    min(occurred_at) AS first_at, max(occurred_at) AS last_at,
    coalesce(sum(length(note)), 0)::BIGINT AS note_chars
FROM incidents GROUP BY 1, 2
"""

ADD_LATE_DELIVERY = """
SELECT date_trunc('month', occurred_at)::DATE AS month_start,
    count(DISTINCT incident_id) FILTER (received_at < '2024-07-01') AS n_before,
    count(DISTINCT incident_id) AS n_after, n_after > n_before AS rewritten
FROM incidents GROUP BY 1
"""

INCIDENTS_IN_WINDOW = """
SELECT incident_id, occurred_at, category, lat, lon FROM incidents
WHERE year(occurred_at) = 2023 AND lat BETWEEN -22 AND -20 AND abs(lon) BETWEEN 179 AND 180
"""
