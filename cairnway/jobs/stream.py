"""Stream files from a landing directory into a table, resuming from the checkpoint on restart."""

from __future__ import annotations

from argparse import Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cairnway.jobs.launch import CommandLineApp
from cairnway.plans.tables import SCHEMAS
from cairnway.sources.parquet import parquet_scan
from cairnway.streaming.conversion import StreamingConversion
from cairnway.streaming.first_on_scene import FirstOnScene, union_feeds
from cairnway.streaming.history import PartitionLayout
from cairnway.streaming.job import FILES_PER_BATCH, TableJob, read_feed
from cairnway.streaming.station_days import NearestStationDaily
from cairnway.streaming.vehicle_latest import VehicleLatest
from cairnway.streaming.zone_crossings import ZoneCrossings


def csv(spark: SparkSession, options: Namespace) -> DataFrame:
    """Convert CSV files to Parquet as they arrive."""
    job = StreamingConversion(spark, options.landing, options.target, options.schema)
    job.start(
        job.landed_files(options.files_per_batch), options.every
    ).awaitTermination()
    return job.output.table()


def station_days(spark: SparkSession, options: Namespace) -> DataFrame:
    """Maintain daily incident counts and distances per nearest station."""
    stations_df = parquet_scan(spark, options.stations)
    job = NearestStationDaily(stations_df, options.target, _get_folder_layout(options))
    return _run_stream_job(
        job, _read_table_stream(spark, options, "incidents"), options
    )


def vehicle_latest(spark: SparkSession, options: Namespace) -> DataFrame:
    """Track each vehicle's last known position and nearest station."""
    job = VehicleLatest(parquet_scan(spark, options.stations), options.target)
    return _run_stream_job(
        job, _read_table_stream(spark, options, "vehicle_fixes"), options
    )


def zone_crossings(spark: SparkSession, options: Namespace) -> DataFrame:
    """Record the GPS fixes at which vehicles enter or exit their home station's geofence."""
    stations_df = parquet_scan(spark, options.stations)
    job = ZoneCrossings(
        stations_df, options.target, folders=_get_folder_layout(options)
    )
    return _run_stream_job(
        job, _read_table_stream(spark, options, "vehicle_fixes"), options
    )


def first_on_scene(spark: SparkSession, options: Namespace) -> DataFrame:
    """Track the first vehicle to arrive at each incident."""
    stream_df = union_feeds(
        _read_table_stream(spark, options, "incidents"),
        _read_table_stream(spark, options, "vehicle_fixes"),
    )
    return _run_stream_job(
        FirstOnScene(spark, options.target, _get_folder_layout(options)),
        stream_df,
        options,
    )


def _read_table_stream(
    spark: SparkSession, options: Namespace, table: str
) -> DataFrame:
    return read_feed(
        spark, getattr(options, table), SCHEMAS[table], options.files_per_batch
    )


def _get_folder_layout(options: Namespace) -> PartitionLayout:
    return PartitionLayout(options.days_per_folder, options.buckets)


def _run_stream_job(
    job: TableJob, stream_df: DataFrame, options: Namespace
) -> DataFrame:
    job.start(stream_df, options.every).awaitTermination()
    return job.result()


def main(argv: Sequence[str] | None = None) -> None:
    """Run the streaming job selected on the command line."""
    app = CommandLineApp(__doc__)
    csv_parser = app.add(csv, "landing", "target")
    csv_parser.add_argument(
        "--schema", required=True, help='such as "id bigint, name string"'
    )
    latest_parser = app.add(vehicle_latest, "vehicle_fixes", "stations", "target")
    history_parsers = (
        app.add(station_days, "incidents", "stations", "target"),
        app.add(zone_crossings, "vehicle_fixes", "stations", "target"),
        app.add(first_on_scene, "incidents", "vehicle_fixes", "target"),
    )
    for parser in history_parsers:
        parser.add_argument(
            "--days-per-folder",
            type=int,
            default=PartitionLayout.days,
            help="the days that are stored, and rewritten, together; use more for a light feed",
        )
        parser.add_argument(
            "--buckets",
            type=int,
            default=PartitionLayout.buckets,
            help="the folders for those days' keys",
        )
    for parser in (csv_parser, latest_parser, *history_parsers):
        parser.add_argument("--files-per-batch", type=int, default=FILES_PER_BATCH)
        parser.add_argument(
            "--every", help='keep running, and look for files every "1 minute"'
        )
    app.run(argv)


if __name__ == "__main__":
    main()
