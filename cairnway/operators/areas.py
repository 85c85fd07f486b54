"""Partition positions into compact areas with similar row counts, using sort-tile packing.

Positions are split into strips by latitude, and each strip into areas by longitude. A parallel
therefore crosses the areas of one strip, and a meridian crosses one area of each strip.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cairnway.functions.coordinates import Position, lat_lon_columns, is_usable
from cairnway.operators.sequence import RANGE_ID, partition_by_range
from cairnway.session import checkpoint


def assign_balanced_areas(
    df: DataFrame, position: Position, n_strips: int = 16
) -> Column:
    """Return a column of area ids from 1 to ``n_strips`` squared; null for unusable positions.

    Rows at the same position share an area. Excluding rows at its most frequent position, no area
    has more than twice the average row count. The expression compares each position against a few
    precomputed boundaries, so it needs no join.
    """
    lat, lon = lat_lon_columns(position)
    lat_key = F.array(lat, lon)
    lon_key = F.array(lon, lat)
    counts = checkpoint(df.filter(is_usable(position)).groupBy(*position).count())
    n_rows = counts.agg(F.sum("count")).first()[0] or 0
    # Cap weights: a hot position only ever fills one area and must not leave too few for the rest.
    counts = counts.withColumn(
        "weight", F.least("count", F.lit(2 * n_rows // n_strips**2 + 1))
    )
    strip = _weighted_ntile(counts, F.lit(0), lat_key, n_strips)
    area = strip * n_strips + _weighted_ntile(counts, strip, lon_key, n_strips) + 1
    return F.when(is_usable(position), area)


def _weighted_ntile(
    df: DataFrame, group: Column, key: Column, n_buckets: int
) -> Column:
    """Split each of up to ``n_buckets`` groups into equal-weight buckets, ordered by ``key``."""
    keyed = df.select(group.alias("group"), key.alias("key"), "weight")
    ranges = checkpoint(partition_by_range(keyed, "group", "key"))
    group_window = Window.partitionBy("group")
    weight_sum = F.sum("weight")
    offsets = (
        ranges.groupBy("group", RANGE_ID)
        .agg(weight_sum.alias("weight"))
        .withColumn("total", weight_sum.over(group_window))
        .withColumn(
            "base", weight_sum.over(group_window.orderBy(RANGE_ID)) - F.col("weight")
        )
    )
    running_sum = weight_sum.over(Window.partitionBy("group", RANGE_ID).orderBy("key"))
    bucket = F.floor(
        (F.col("base") + running_sum - F.col("weight")) * n_buckets / F.col("total")
    )
    min_keys = (
        ranges.join(offsets.drop("weight"), ["group", RANGE_ID])
        .withColumn("part", bucket)
        .filter("part > 0")
        .groupBy("group", "part")
        .agg(F.min("key").alias("key"))
        .collect()
    )
    bounds = F.lit(
        [[row.key for row in min_keys if row.group == i] for i in range(n_buckets)]
    )
    return F.size(
        F.filter(bounds.cast("array<array<array<double>>>")[group], lambda x: x <= key)
    )
