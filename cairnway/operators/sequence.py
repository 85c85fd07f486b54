"""Skew-tolerant lag over groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cairnway.session import checkpoint

RANGE_ID = "_range"
ROWS_PER_WINDOW = 50_000


def get_num_ranges(df: DataFrame) -> int:
    """Return the maximum range count for :func:`partition_by_range`: one per shuffle partition."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def partition_by_range(df: DataFrame, *order: str) -> DataFrame:
    """Range-partition by ``order`` and add ``RANGE_ID``. Windows on it need no extra shuffle.

    Range boundaries are sampled, so checkpoint the result before reusing it.
    """
    partitioned = df.repartitionByRange(get_num_ranges(df), *order).withColumn(
        RANGE_ID, F.spark_partition_id()
    )
    return partitioned.repartitionById(get_num_ranges(df), RANGE_ID)


def with_lag_columns(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[str],
    lag_cols: Sequence[str],
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Add ``previous_<column>`` from the preceding row in each group; null for the first row.

    ``order`` must be unique within a group. A plain window sorts each group in a single task, so
    skewed input is range-partitioned instead. Each range is processed independently, and only its
    first and last rows are shuffled again to fill in lags across range boundaries.
    ``sized_by`` is an optional DataFrame with similar group sizes that is cheaper to count.
    """

    def add_lags(input_df: DataFrame, *partition_cols: str) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(*order)
        return input_df.withColumns(
            {f"previous_{name}": F.lag(name).over(window) for name in lag_cols}
        )

    group_sizes = (df if sized_by is None else sized_by).groupBy(*group_cols).count()
    max_group_size, n_rows = group_sizes.agg(F.max("count"), F.sum("count")).first()
    if not n_rows or max_group_size <= max(
        ROWS_PER_WINDOW, n_rows / get_num_ranges(df)
    ):
        return add_lags(df, *group_cols)

    range_window = Window.partitionBy(RANGE_ID, *group_cols).orderBy(*order)
    partitioned = partition_by_range(df, *group_cols, *order)
    # Range boundaries are sampled, so checkpoint to give both reads below the same partitioning.
    partitioned = checkpoint(
        add_lags(partitioned, RANGE_ID, *group_cols).withColumns(
            {
                "_first": F.lag(RANGE_ID).over(range_window).isNull(),
                "_last": F.lead(RANGE_ID).over(range_window).isNull(),
            }
        )
    )
    first_rows = add_lags(partitioned.filter("_first or _last"), *group_cols).filter(
        "_first"
    )
    return (
        partitioned.filter("not _first")
        .unionByName(first_rows)
        .drop(RANGE_ID, "_first", "_last")
    )
