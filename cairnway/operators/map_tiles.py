"""Point counts per Web Mercator tile at every zoom level, for zoomable heat maps."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairnway.functions.coordinates import Position, lat_lon_columns, is_valid


def tile_counts(points: DataFrame, position: Position, max_zoom: int) -> DataFrame:
    """Count points with a valid position per ``zoom``, ``tile_x`` and ``tile_y``, as ``n_points``.

    Points are counted once at ``max_zoom`` and rolled up to coarser tiles. The poles are clamped to
    the first and last tile rows, and longitude 180 to the last tile column.
    """
    if not 0 <= max_zoom <= 30:
        raise ValueError("max_zoom must be from 0 to 30")

    def to_tile_index(fraction: Column) -> Column:
        return F.least(
            F.greatest(F.floor(fraction * 2**max_zoom), F.lit(0)),
            F.lit(2**max_zoom - 1),
        )

    lat, lon = lat_lon_columns(position)
    # Spark's asinh loses precision on negative numbers, so use abs and restore the sign afterwards.
    northing = F.signum(lat) * F.asinh(F.tan(F.radians(F.abs(lat))))
    tile_cols = {
        "tile_x": to_tile_index((lon + 180) / 360),
        "tile_y": to_tile_index((1 - northing / math.pi) / 2),
    }
    return (
        points.filter(is_valid(position))
        .groupBy(*(col.alias(name) for name, col in tile_cols.items()))
        .count()
        .withColumn("zoom", F.explode(F.sequence(F.lit(0), F.lit(max_zoom))))
        .withColumns(
            {name: F.expr(f"int({name} >> ({max_zoom} - zoom))") for name in tile_cols}
        )
        .groupBy("zoom", *tile_cols)
        .agg(F.sum("count").alias("n_points"))
    )
