"""Compare two tables as multisets of rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairnway.functions.values import column_named


def row_differences(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return rows whose counts differ, with ``surplus`` as the left count minus the right count.

    This diffs both directions in a single shuffle, whereas two ``exceptAll`` calls would need two.
    """
    return (
        left.withColumn("_sign", F.lit(1))
        .unionByName(right.withColumn("_sign", F.lit(-1)))
        .groupBy(*map(column_named, left.columns))
        .agg(F.sum("_sign").alias("surplus"))
        .filter("surplus != 0")
    )


def require_same_rows(original: DataFrame, copy: DataFrame) -> None:
    """Raise ``ValueError`` unless both tables contain the same rows, including duplicates."""
    if mismatch := row_differences(original, copy).head():
        raise ValueError(
            f"the copy differs from the original, for example in {mismatch!r:.500}"
        )
