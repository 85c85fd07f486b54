"""Incrementally aggregate a stream of incidents into daily statistics per nearest station."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairnway.functions.coordinates import LAT_LON, is_usable
from cairnway.functions.values import weighted_mean
from cairnway.operators.nearest import nearest_join
from cairnway.session import checkpoint
from cairnway.streaming.history import DAY, PartitionLayout, HistoryTable, day_number
from cairnway.streaming.job import BATCH, TableJob

_DAILY_STATS_SCHEMA = f"""
    station_id bigint, occurred_on date, n_incidents bigint, mean_m double, max_m double,
    {DAY} int, {BATCH} bigint"""
_SEEN_INCIDENTS_SCHEMA = f"incident_id bigint, {DAY} int, {BATCH} bigint"


class NearestStationDaily(TableJob):
    """Maintain the incident count and the mean and maximum distance per nearest station and day.

    New incidents are aggregated by event date, however late they arrive. A duplicate has the same
    ``received_at`` as its original, so deduplication only needs to check the IDs received on the
    same day.
    """

    def __init__(
        self,
        stations: DataFrame,
        target: str,
        folders: PartitionLayout = PartitionLayout(),
    ):
        spark = stations.sparkSession
        super().__init__(spark, target, _DAILY_STATS_SCHEMA, folders.by_day())
        self._stations = stations.filter(is_usable(LAT_LON)).select(
            "station_id", *LAT_LON
        )
        self._seen = HistoryTable(
            spark,
            f"{target}/seen",
            _SEEN_INCIDENTS_SCHEMA,
            folders.by_day_and_key("incident_id"),
        )

    def add(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch of incidents into the daily statistics."""
        matches = nearest_join(
            self._first_seen(batch_df, batch_id), self._stations, "station_id"
        )
        incident_stats = matches.selectExpr(
            "*", "1 n_incidents", "distance_m mean_m", "distance_m max_m"
        )
        batch_stats = checkpoint(_merge_daily_stats(incident_stats))
        partitions = self.table.partitions_of(batch_stats)
        existing_stats = self.table.read(partitions)
        if partitions and existing_stats.filter(F.col(BATCH) == batch_id).isEmpty():
            self.table.replace(
                partitions, _merge_daily_stats(existing_stats.unionByName(batch_stats))
            )

    def _first_seen(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Record the batch's incident IDs and return the incidents not seen in earlier batches."""
        incidents = checkpoint(
            batch_df.filter(is_usable(LAT_LON) & F.col("occurred_at").isNotNull())
            .withColumns(
                {
                    "occurred_on": F.col("occurred_at").cast("date"),
                    BATCH: F.lit(batch_id),
                }
            )
            .select(
                "incident_id",
                "occurred_on",
                *LAT_LON,
                day_number(F.col("received_at")),
                BATCH,
            )
            .distinct()
        )
        seen_incidents = self._seen.beside(incidents).filter(F.col(BATCH) < batch_id)
        self._seen.append(incidents)
        return incidents.join(seen_incidents, "incident_id", "anti").drop(DAY)


def _merge_daily_stats(stats: DataFrame) -> DataFrame:
    return stats.groupBy(
        "station_id", "occurred_on", day_number(F.col("occurred_on"))
    ).agg(
        F.sum("n_incidents").alias("n_incidents"),
        weighted_mean("mean_m", "n_incidents").alias("mean_m"),
        F.max("max_m").alias("max_m"),
        F.max(BATCH).alias(BATCH),
    )
