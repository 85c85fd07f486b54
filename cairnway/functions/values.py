"""Helpers for quoting column names and cleaning string and numeric values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def column_named(name: str) -> Column:
    """Return the top-level column ``name``, escaping any dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.when(text != "", text)


def tidy_label(text: Column) -> Column:
    """Trim and lowercase ``text``, returning null if the result is empty."""
    return F.lower(null_if_empty(F.trim(text)))


def normalize_street_address(text: Column) -> Column:
    """Normalize a free-text address for matching: trim, lowercase and collapse repeated spaces."""
    return F.regexp_replace(tidy_label(text), " {2,}", " ")


def null_if_non_finite(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) < float("inf"), value)


def non_negative_count(count: Column) -> Column:
    """Cast a count to ``bigint``, replacing null and negative values with 0."""
    return F.greatest(count, F.lit(0)).cast("bigint")


def weighted_mean(value_col: str, weight_col: str) -> Column:
    """Return an aggregate expression for the mean of ``value_col`` weighted by ``weight_col``."""
    return F.sum(F.col(value_col) * F.col(weight_col)) / F.sum(weight_col)
