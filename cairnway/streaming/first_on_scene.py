"""Find the first vehicle to reach each incident by joining the incident and GPS fix streams."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairnway.functions.coordinates import LAT_LON, is_usable
from cairnway.operators.earliest import earliest_join
from cairnway.operators.radius import TimeWindow
from cairnway.operators.ranking import top_n_per_group
from cairnway.session import checkpoint
from cairnway.streaming.history import DAY, PartitionLayout, HistoryTable, day_number
from cairnway.streaming.job import TableJob

ON_SCENE_RADIUS_M = 150
ON_SCENE_WINDOW = timedelta(hours=1)

_MATCHES_SCHEMA = f"""
    incident_id bigint, fix_id bigint, vehicle_id bigint, fixed_at timestamp_ntz,
    distance_m double, {DAY} int"""
_EVENTS_SCHEMA = f"""
    incident_id bigint, fix_id bigint, vehicle_id bigint, seen_at timestamp_ntz,
    lat double, lon double, {DAY} int"""


def union_feeds(incidents: DataFrame, fixes: DataFrame) -> DataFrame:
    """Union valid incidents and fixes into the input stream for :class:`FirstOnScene`."""
    incidents = incidents.select(
        "incident_id", F.col("occurred_at").alias("seen_at"), *LAT_LON
    )
    fixes = fixes.select(
        "fix_id", "vehicle_id", F.col("fixed_at").alias("seen_at"), *LAT_LON
    )
    events = incidents.unionByName(fixes, allowMissingColumns=True)
    return events.filter(is_usable(LAT_LON) & F.col("seen_at").isNotNull())


class FirstOnScene(TableJob):
    """Match each incident to the earliest fix, if any, within 150 m in the following hour.

    New events from either feed are joined to the other feed's stored events for the same or an
    adjacent day, so incidents and fixes can arrive in any order.
    """

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        folders: PartitionLayout = PartitionLayout(),
    ):
        super().__init__(
            spark, target, _MATCHES_SCHEMA, folders.by_day_and_key("incident_id")
        )
        self._sightings = HistoryTable(
            spark, f"{target}/sightings", _EVENTS_SCHEMA, folders.by_day()
        )

    def add(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process a micro-batch of events from :func:`union_feeds`."""
        # Deduplicate events. Among fixes with the same position and time, keep the lowest fix_id.
        new_events = top_n_per_group(
            batch_df, ["incident_id", "seen_at", *LAT_LON], ["fix_id"]
        )
        new_events = checkpoint(new_events.select("*", day_number(F.col("seen_at"))))
        incident_days, fix_days = _days(new_events)
        read_history = self._sightings.on_days
        new_incidents = _select_incidents(new_events)
        new_fixes = _fixes(new_events)
        old_incidents = _select_incidents(
            read_history(fix_days | {day - 1 for day in fix_days})
        )
        old_fixes = _fixes(
            read_history(incident_days | {day + 1 for day in incident_days})
        )

        matches = _on_scene(new_incidents, old_fixes.union(new_fixes))
        matches = checkpoint(matches.union(_on_scene(old_incidents, new_fixes)))
        self.table.upsert(matches, "incident_id", [F.asc("fixed_at"), F.asc("fix_id")])
        self._sightings.append(new_events)


def _days(events: DataFrame) -> tuple[set[int], set[int]]:
    """Return the distinct day numbers as ``(incident_days, fix_days)``."""
    days = events.select(DAY, F.isnotnull("fix_id")).distinct().collect()
    return {day for day, is_fix in days if not is_fix}, {
        day for day, is_fix in days if is_fix
    }


def _select_incidents(events: DataFrame) -> DataFrame:
    occurred_at = F.col("seen_at").alias("occurred_at")
    return events.filter("fix_id is null").select(
        "incident_id", occurred_at, DAY, *LAT_LON
    )


def _fixes(events: DataFrame) -> DataFrame:
    fixed_at = F.col("seen_at").alias("fixed_at")
    return events.filter("fix_id is not null").select(
        "fix_id", "vehicle_id", fixed_at, *LAT_LON
    )


def _on_scene(incidents: DataFrame, fixes: DataFrame) -> DataFrame:
    time_window = TimeWindow("occurred_at", "fixed_at", timedelta(0), ON_SCENE_WINDOW)
    return earliest_join(
        incidents,
        fixes,
        "incident_id",
        "fix_id",
        LAT_LON,
        LAT_LON,
        ON_SCENE_RADIUS_M,
        time_window,
    ).select("incident_id", "fix_id", "vehicle_id", "fixed_at", "distance_m", DAY)
