"""Arithmetic on ``timestamp_ntz`` columns, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def timestamp_ntz_literal(text: str) -> Column:
    """Build a ``timestamp_ntz`` literal, such as ``2024-01-01`` or ``2024-01-01 12:00:00``."""
    return F.lit(text).cast("timestamp_ntz")


def in_year(ts: Column, year: int) -> Column:
    """Return whether ``ts`` is in ``year``, using a range to allow Parquet predicate pushdown."""
    return (ts >= timestamp_ntz_literal(f"{year}-01-01")) & (
        ts < timestamp_ntz_literal(f"{year + 1}-01-01")
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return (end - start).cast("decimal(20,6)").cast("double")


def time_bucket(ts: Column, bucket_seconds: int) -> Column:
    """Return the fixed-width time bucket index of ``ts``, which is non-decreasing over time."""
    return F.floor(
        (ts - timestamp_ntz_literal("1970-01-01")).cast("bigint") / bucket_seconds
    )
