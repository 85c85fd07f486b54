"""DuckDB SQL equivalents of :mod:`cairnway.plans.trends`."""

BUSIEST_MONTHS = """
SELECT year(occurred_at)::INT AS occurred_year, month(occurred_at)::INT AS occurred_month,
    count(DISTINCT incident_id) AS n_incidents,
    row_number() OVER (PARTITION BY occurred_year ORDER BY n_incidents DESC, occurred_month)::INT
        AS busy_rank
FROM incidents WHERE occurred_at IS NOT NULL
GROUP BY occurred_year, occurred_month QUALIFY busy_rank <= 3
"""

INCIDENTS_BY_DAY_PART = """
WITH labelled AS (
    SELECT DISTINCT incident_id, nullif(lower(trim(category, ' ')), '') AS category,
        CASE WHEN hour(occurred_at) BETWEEN 6 AND 11 THEN 'morning'
            WHEN hour(occurred_at) BETWEEN 12 AND 17 THEN 'afternoon'
            WHEN hour(occurred_at) BETWEEN 18 AND 21 THEN 'evening' ELSE 'night' END AS day_part
    FROM incidents WHERE occurred_at IS NOT NULL)
SELECT category, day_part, count(*) AS n_incidents,
    count(*) / sum(count(*)) OVER (PARTITION BY category) AS category_share
FROM labelled GROUP BY 1, 2
"""

POSTAL_CODE_RATES = """
WITH homes AS (
    SELECT postal_code, sum(greatest(residents, 0))::BIGINT AS n_residents
    FROM addresses WHERE postal_code != '' GROUP BY 1)
SELECT postal_code, count(DISTINCT incident_id) AS n_incidents, n_residents,
    1000 * n_incidents / nullif(n_residents, 0) AS per_thousand
FROM homes LEFT JOIN incidents USING (postal_code) GROUP BY postal_code, n_residents
"""
