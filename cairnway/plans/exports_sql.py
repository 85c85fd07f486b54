"""DuckDB SQL equivalents of :mod:`cairnway.plans.exports`, run against the source tables."""

ORDERS_CSV_TOTALS = """
SELECT nullif(o_orderstatus, '') AS o_orderstatus, count(*) AS n_orders,
    sum(if(isfinite(o_totalprice), round(o_totalprice * 100)::BIGINT, NULL))::BIGINT AS total_cents
FROM orders GROUP BY 1
"""

DOCUMENTS_THROUGH_CSV = "SELECT * FROM documents"

EVENTS_THROUGH_CSV = "SELECT * FROM events"

CSV_PARQUET_PARITY = """
SELECT file_format, nullif(l_returnflag, '') AS l_returnflag, count(*) AS n_lines,
    sum(l_extendedprice * (1 - l_discount))
        FILTER (isfinite(l_extendedprice) AND isfinite(l_discount)) AS revenue
FROM lineitem, (VALUES ('csv'), ('parquet')) formats(file_format)
WHERE year(l_shipdate) = 1998 GROUP BY 1, 2
"""
