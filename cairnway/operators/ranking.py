"""Per-group top-N and mode operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Columns = Sequence[Column | str]


def top_n_per_group(
    df: DataFrame,
    group_cols: Columns,
    order_by: Columns,
    n: int = 1,
    rank_col: str | None = None,
) -> DataFrame:
    """Return the top ``n`` rows per group, with a 1-based row number in ``rank_col`` if given.

    For ``n`` up to 1,000, Spark limits each group to ``n`` rows per task before the shuffle, so
    skewed groups are not a bottleneck.
    """
    col_name = rank_col or "_rank"
    ranked = df.withColumn(
        col_name,
        F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by)),
    )
    return ranked.filter(F.col(col_name) <= n).drop("_rank")


def mode_per_group(
    df: DataFrame, group_col: str, value_col: str, count_col: str
) -> DataFrame:
    """Return each group's most frequent value and its count. Ties go to the smallest value."""
    counts = df.groupBy(group_col, value_col).agg(F.count("*").alias(count_col))
    return top_n_per_group(counts, [group_col], [F.desc(count_col), F.asc(value_col)])
