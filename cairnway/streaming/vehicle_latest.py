"""Track each vehicle's last known position from a stream of GPS fixes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairnway.functions.coordinates import LAT_LON, is_usable
from cairnway.operators.nearest import nearest_join
from cairnway.operators.ranking import top_n_per_group
from cairnway.session import checkpoint
from cairnway.sources.versioned import by_id_runs
from cairnway.streaming.job import TableJob

_VEHICLES_SCHEMA = """
    vehicle_id bigint, fix_id bigint, fixed_at timestamp_ntz, lat double, lon double,
    nearest_station_id bigint, distance_m double"""


class VehicleLatest(TableJob):
    """Maintain one row per vehicle with its latest valid fix and the nearest station.

    Fixes are ordered by event time, so a late-arriving older fix never overwrites a newer one.
    """

    def __init__(self, stations: DataFrame, target: str):
        super().__init__(
            stations.sparkSession, target, _VEHICLES_SCHEMA, by_id_runs("vehicle_id")
        )
        valid_stations = stations.filter(is_usable(LAT_LON))
        self._stations = valid_stations.select(
            F.col("station_id").alias("nearest_station_id"), *LAT_LON
        )

    def add(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert each vehicle's latest fix from a micro-batch."""
        latest_first = [F.desc("fixed_at"), F.desc("fix_id")]
        fixes = batch_df.filter(is_usable(LAT_LON)).select(
            "vehicle_id", "fix_id", "fixed_at", *LAT_LON
        )
        latest_fixes = top_n_per_group(fixes, ["vehicle_id"], latest_first)
        updates_df = nearest_join(
            latest_fixes, self._stations, "nearest_station_id", how="left"
        )
        updates_df = checkpoint(
            updates_df.select(*fixes.columns, "nearest_station_id", "distance_m")
        )
        self.table.upsert(updates_df, "vehicle_id", latest_first)
