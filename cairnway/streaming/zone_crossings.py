"""Detect vehicles entering or leaving their home station's geofence from a stream of GPS fixes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cairnway.functions.coordinates import LAT_LON, is_usable
from cairnway.operators.distance import distance_join
from cairnway.operators.joins import balanced_join
from cairnway.operators.sequence import with_lag_columns
from cairnway.session import checkpoint, checkpoint_with_count_bounds
from cairnway.streaming.history import DAY, PartitionLayout, HistoryTable, day_number
from cairnway.streaming.job import TableJob

ZONE_RADIUS_M = 2_000

_CROSSINGS_SCHEMA = f"""
    fix_id bigint, vehicle_id bigint, fixed_at timestamp_ntz, crossing string, distance_m double,
    {DAY} int"""
_FIXES_SCHEMA = f"fix_id bigint, vehicle_id bigint, fixed_at timestamp_ntz, distance_m double, {DAY} int"
_VEHICLE_DAYS_SCHEMA = f"vehicle_id bigint, {DAY} int"
_VEHICLE_DAY_KEY = ["vehicle_id", DAY]


class ZoneCrossings(TableJob):
    """Maintain one row per fix where the vehicle crossed the zone boundary since its previous fix.

    A late fix can add, move or remove a crossing, but only at that fix and the next one. Each
    batch therefore recomputes only the vehicle-days it has fixes for, plus each vehicle's next
    day with data, regardless of the gap.
    """

    def __init__(
        self,
        stations: DataFrame,
        target: str,
        radius_m: float = ZONE_RADIUS_M,
        folders: PartitionLayout = PartitionLayout(),
    ):
        spark = stations.sparkSession
        partitioning = folders.by_day_and_key("vehicle_id")
        super().__init__(spark, target, _CROSSINGS_SCHEMA, partitioning)
        self._stations = stations.filter(is_usable(LAT_LON)).select(
            "station_id", *LAT_LON
        )
        self._radius_m = radius_m
        self._fixes = HistoryTable(
            spark, f"{target}/fixes", _FIXES_SCHEMA, partitioning
        )
        self._days = HistoryTable(
            spark,
            f"{target}/vehicle_days",
            _VEHICLE_DAYS_SCHEMA,
            folders.by_key("vehicle_id"),
        )

    def add(self, batch_df: DataFrame, batch_id: int) -> None:
        """Recompute the crossings affected by a micro-batch of fixes."""
        valid_fixes = batch_df.filter(is_usable(LAT_LON))
        new_fixes, n_new_fixes = checkpoint_with_count_bounds(
            distance_join(
                valid_fixes, self._stations, "station_id", LAT_LON, LAT_LON
            ).select(
                "fix_id",
                "vehicle_id",
                "fixed_at",
                "distance_m",
                day_number(F.col("fixed_at")),
            )
        )
        if not n_new_fixes:
            return
        days_to_read = self._days_around(new_fixes.select(*_VEHICLE_DAY_KEY).distinct())
        self._fixes.append(new_fixes)

        fixes = balanced_join(
            self._fixes.beside(days_to_read), days_to_read, _VEHICLE_DAY_KEY
        ).distinct()
        fixes = with_lag_columns(
            fixes, ["vehicle_id"], ["fixed_at", "fix_id"], ["distance_m"]
        )
        is_inside = F.col("distance_m") <= self._radius_m
        was_inside = F.col("previous_distance_m") <= self._radius_m
        crossings = fixes.filter(F.col("is_stale") & (is_inside != was_inside))
        crossings = crossings.withColumn(
            "crossing", F.when(is_inside, "enter").otherwise("leave")
        )
        self.table.replace_matching(
            days_to_read.filter("is_stale").select(*_VEHICLE_DAY_KEY), crossings
        )

    def _days_around(self, batch_days: DataFrame) -> DataFrame:
        """Return the batch's vehicle-days plus the previous (context only) and next days with data.

        Adjacent days are looked up in the vehicle-day index, which this method also updates.
        """
        indexed_days = self._days.beside(batch_days)
        vehicle_window = Window.partitionBy("vehicle_id").orderBy(DAY)
        is_stale = F.col("is_touched") | F.lag("is_touched", default=False).over(
            vehicle_window
        )
        is_context = F.lead("is_touched", default=False).over(vehicle_window)
        days_to_read = checkpoint(
            indexed_days.join(batch_days, "vehicle_id", "semi")
            .withColumn("is_listed", F.lit(True))
            .join(
                batch_days.withColumn("is_touched", F.lit(True)),
                _VEHICLE_DAY_KEY,
                "full",
            )
            .fillna(False)
            .withColumns({"is_stale": is_stale, "is_context": is_context})
            .filter("is_stale or is_context")
        )
        self._days.append(days_to_read.filter("not is_listed"))
        return days_to_read.select(*_VEHICLE_DAY_KEY, "is_stale")
