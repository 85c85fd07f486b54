"""A Parquet table partitioned by geographic area, so bounding box queries skip most files."""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cairnway import filesystem
from cairnway.filesystem import literal_pattern
from cairnway.functions.coordinates import LAT_LON, Position, in_bounding_box
from cairnway.operators.areas import assign_balanced_areas
from cairnway.sources.parquet import parquet_scan, parquet_sink, read_back

AREA_COLUMN = "area_no"

Corner = tuple[float, float]


@dataclass(frozen=True)
class SpatialTable:
    """A table stored in ``folder`` as ``rows``, partitioned by area, and a bounding box ``index``.

    Rows without valid coordinates are stored in a separate partition with a null ``area_no``.
    """

    spark: SparkSession
    folder: str
    at: Position = LAT_LON

    @classmethod
    def write(
        cls,
        df: DataFrame,
        path: str,
        coord_cols: Position = LAT_LON,
        n_strips: int = 16,
    ) -> SpatialTable:
        """Atomically write all of ``df``, partitioned into at most ``n_strips ** 2`` areas."""
        if AREA_COLUMN in map(str.lower, df.columns):
            raise ValueError(
                f"rename {AREA_COLUMN} first: the table adds a column of that name"
            )
        spark = df.sparkSession
        with_area_df = df.withColumn(
            AREA_COLUMN, assign_balanced_areas(df, coord_cols, n_strips)
        )
        bounds = (
            agg_func(column).alias(f"{agg_func.__name__}_{name}")
            for column, name in zip(coord_cols, LAT_LON)
            for agg_func in (F.min, F.max)
        )
        with filesystem.staged(spark, path) as staging_path:
            parquet_sink(
                with_area_df, f"{staging_path}/rows", partition_by=[AREA_COLUMN]
            )
            stored_df = read_back(with_area_df, f"{staging_path}/rows").filter(
                F.isnotnull(AREA_COLUMN)
            )
            parquet_sink(
                stored_df.groupBy(AREA_COLUMN).agg(*bounds).repartition(1),
                f"{staging_path}/index",
            )
            filesystem.write_bytes(
                spark,
                f"{staging_path}/_schema.json",
                with_area_df.schema.json().encode(),
            )
        return cls(spark, path, coord_cols)

    def index(self) -> DataFrame:
        """Return ``min_lat``, ``max_lat``, ``min_lon`` and ``max_lon`` for each ``area_no``."""
        return parquet_scan(self.spark, literal_pattern(f"{self.folder}/index"))

    def read(self) -> DataFrame:
        """Read all rows, including the ``area_no`` column."""
        schema = json.loads(
            filesystem.read_bytes(self.spark, f"{self.folder}/_schema.json")
        )
        rows_path = literal_pattern(f"{self.folder}/rows")
        return parquet_scan(self.spark, rows_path, schema=StructType.fromJson(schema))

    def window(self, south_west: Corner, north_east: Corner) -> DataFrame:
        """Return rows with valid coordinates in a bounding box, scanning only overlapping areas."""
        (south, west), (north, east) = south_west, north_east
        lon_checks = F.col("max_lon") >= west, F.col("min_lon") <= east
        overlaps = (F.col("max_lat") >= south) & (F.col("min_lat") <= north)
        overlaps &= (
            lon_checks[0] & lon_checks[1]
            if west <= east
            else lon_checks[0] | lon_checks[1]
        )
        area_ids = [row[AREA_COLUMN] for row in self.index().filter(overlaps).collect()]
        in_bounds = in_bounding_box(self.at, south_west, north_east)
        return self.read().filter(F.col(AREA_COLUMN).isin(area_ids) & in_bounds)
