"""Test that streaming results are independent of batching, arrival order and duplicate delivery."""

from __future__ import annotations

import os
from datetime import date, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from cairnway.session import create_local_df
from cairnway.sources.parquet import parquet_sink
from cairnway.streaming import first_on_scene
from cairnway.streaming.conversion import StreamingConversion
from cairnway.streaming.first_on_scene import FirstOnScene, union_feeds
from cairnway.streaming.history import PartitionLayout, HistoryTable
from cairnway.streaming.job import read_feed
from cairnway.streaming.station_days import NearestStationDaily
from cairnway.streaming.vehicle_latest import VehicleLatest
from cairnway.streaming.zone_crossings import ZoneCrossings
from tests.support import (
    METRES_PER_DEGREE,
    assert_same_rows,
    crash_at_rename,
    create_positions_df,
    to_sorted_rows,
    write_files,
)

pytestmark = pytest.mark.usefixtures("other_time_zone")

COMMON_EVENT_FIELDS = "lat double, lon double, received_at timestamp_ntz"
INCIDENT_SCHEMA = (
    f"incident_id bigint, occurred_at timestamp_ntz, {COMMON_EVENT_FIELDS}"
)
GPS_FIX_SCHEMA = f"fix_id bigint, vehicle_id bigint, station_id bigint, fixed_at timestamp_ntz, {COMMON_EVENT_FIELDS}"
START_TIME = datetime(2023, 1, 1, 23, 30)


def make_incident(incident_id, north_m, **time_offset):
    event_time = START_TIME + timedelta(**time_offset)
    return (
        incident_id,
        event_time,
        north_m / METRES_PER_DEGREE,
        10.0,
        event_time + timedelta(days=40),
    )


def fix(fix_id, north_m, vehicle_id=1, **time_offset):
    return fix_id, vehicle_id, 0, *make_incident(None, north_m, **time_offset)[1:]


@pytest.fixture
def stations(spark):
    return create_positions_df(spark, [(0, 10), (0, 10), (0, 0)], "station_id")


@pytest.fixture
def land(spark, tmp_path):
    """Provide a helper that appends rows to a feed's landing directory and returns its stream."""

    def append_to_feed(schema, *rows):
        landing_dir = f"{tmp_path}/{schema.split()[0]}"
        parquet_sink(
            create_local_df(spark, rows, schema).coalesce(1), landing_dir, "append"
        )
        return read_feed(spark, landing_dir, schema)

    return append_to_feed


def _run_streaming_job(job, stream):
    job.start(stream).awaitTermination()
    return job.result()


def _run_until_crash(job, stream, n_renames=0):
    with crash_at_rename(n_renames), pytest.raises(
        StreamingQueryException, match="crash"
    ):
        job.start(stream).awaitTermination()


@pytest.mark.parametrize("n_renames", [0, 2, 3])
def test_landing_files_are_converted_exactly_once_after_crash(
    spark, tmp_path, n_renames
):
    landing_dir = write_files(
        tmp_path / "in", {"a b.csv": "id\n1\nbad\n", "x/b.csv": "id\n2\n2\n"}
    )
    job = StreamingConversion(spark, landing_dir, f"{tmp_path}/out", "id int")
    _run_until_crash(job, job.landed_files(files_per_batch=1), n_renames)
    write_files(tmp_path / "in", {"c.csv": "id\n3\n"})
    os.utime(f"{landing_dir}/c.csv", (1e9, 1e9))
    job.start(job.landed_files()).awaitTermination()
    expected = [("a b.csv", 1), ("c.csv", 3), ("x/b.csv", 2), ("x/b.csv", 2)]
    assert to_sorted_rows(job.output.table()) == expected
    assert to_sorted_rows(job.output.rejects()) == [
        ("a b.csv", "bad", "bad_value", "id")
    ]


def test_batch_of_empty_files_writes_no_rows(spark, tmp_path):
    landing_dir = write_files(tmp_path / "in", {"a.csv": ""})
    job = StreamingConversion(spark, landing_dir, f"{tmp_path}/out", "id int")
    job.start(job.landed_files()).awaitTermination()
    assert job.output.table().isEmpty()


def test_daily_stats_include_late_incidents_and_exclude_duplicates(
    stations, land, tmp_path
):
    job = NearestStationDaily(stations, f"{tmp_path}/out")
    first_day = date(2023, 1, 1)
    undated_incident = (9, None, 1.0, 1.0, START_TIME)
    daily_stats = _run_streaming_job(
        job,
        land(
            INCIDENT_SCHEMA,
            make_incident(1, 100),
            make_incident(1, 100),
            undated_incident,
        ),
    )
    assert_same_rows(daily_stats, [(0, first_day, 1, 100.0, 100.0)])

    _run_streaming_job(
        job,
        land(
            INCIDENT_SCHEMA,
            make_incident(2, 50, days=1),
            make_incident(3, 70, days=400),
        ),
    )
    _run_until_crash(
        job, land(INCIDENT_SCHEMA, make_incident(1, 100), make_incident(4, 300))
    )
    expected = [
        (0, first_day, 2, 200.0, 300.0),
        (0, date(2023, 1, 2), 1, 50.0, 50.0),
        (0, date(2024, 2, 5), 1, 70.0, 70.0),
    ]
    assert_same_rows(_run_streaming_job(job, land(INCIDENT_SCHEMA)), expected)


def test_replaying_committed_batch_is_idempotent(spark, stations, tmp_path):
    job = NearestStationDaily(stations, f"{tmp_path}/out")
    for batch_id in (0, 0, 1, 1):
        job.add(
            create_local_df(spark, [make_incident(batch_id, 100)], INCIDENT_SCHEMA),
            batch_id,
        )
    assert job.result().first().n_incidents == 2


def test_late_fix_does_not_overwrite_newer_fix(stations, land, tmp_path):
    job = VehicleLatest(stations, f"{tmp_path}/out")
    _run_streaming_job(
        job, land(GPS_FIX_SCHEMA, fix(5, 100), fix(1, 200, vehicle_id=2))
    )
    _run_until_crash(
        job,
        land(
            GPS_FIX_SCHEMA,
            fix(9, 300, seconds=-1),
            fix(4, 400),
            fix(2, 500, vehicle_id=2),
        ),
    )
    latest = _run_streaming_job(job, land(GPS_FIX_SCHEMA, fix(10, 1e8, days=1)))
    actual = latest.select("vehicle_id", "fix_id", "nearest_station_id", "distance_m")
    assert_same_rows(actual, [(1, 5, 0, 100.0), (2, 2, 0, 500.0)])


def test_nearest_station_is_null_without_usable_stations(stations, land, tmp_path):
    job = VehicleLatest(stations.filter("lon = 0"), f"{tmp_path}/out")
    latest = _run_streaming_job(job, land(GPS_FIX_SCHEMA, fix(1, 0)))
    assert to_sorted_rows(latest) == [(1, 1, START_TIME, 0.0, 10.0, None, None)]


def test_late_fixes_insert_update_and_delete_crossings_across_months(
    stations, land, tmp_path
):
    job = ZoneCrossings(stations, f"{tmp_path}/out")

    def ingest_and_get_crossings(*fixes):
        return to_sorted_rows(
            _run_streaming_job(job, land(GPS_FIX_SCHEMA, *fixes)).select(
                "fix_id", "crossing"
            )
        )

    assert ingest_and_get_crossings(
        fix(1, 0), fix(2, 3_000, days=200), fix(9, 3_000, 2)
    ) == [(2, "leave")]
    _run_until_crash(
        job, land(GPS_FIX_SCHEMA, fix(3, 3_000, days=100), fix(3, 3_000, days=100))
    )
    assert ingest_and_get_crossings() == [(3, "leave")]
    expected = [(1, "enter"), (2, "leave"), (3, "leave"), (4, "enter")]
    assert (
        ingest_and_get_crossings(fix(4, 0, days=100), fix(5, 3_000, days=-20_000))
        == expected
    )


@pytest.mark.usefixtures("either_size")
def test_incidents_and_fixes_join_regardless_of_arrival_order(spark, land, tmp_path):
    job = FirstOnScene(spark, f"{tmp_path}/out")

    def append_to_feeds(incidents, fixes):
        return union_feeds(
            land(INCIDENT_SCHEMA, *incidents), land(GPS_FIX_SCHEMA, *fixes)
        )

    def ingest_and_get_first_fixes(incidents, fixes):
        return to_sorted_rows(
            _run_streaming_job(job, append_to_feeds(incidents, fixes)).select(
                "incident_id", "fix_id"
            )
        )

    unmatched_fixes = [
        fix(1, 0, microseconds=-1),
        fix(2, 151),
        fix(3, 0, hours=1, microseconds=1),
    ]
    assert ingest_and_get_first_fixes([make_incident(1, 0)], unmatched_fixes) == []
    assert ingest_and_get_first_fixes([], [fix(4, 149, hours=1)]) == [(1, 4)]
    _run_until_crash(
        job,
        append_to_feeds(
            [make_incident(2, 0, minutes=20)], [fix(6, 0), fix(5, 0), fix(7, 9)]
        ),
    )
    assert ingest_and_get_first_fixes([], []) == [(1, 5), (2, 4)]


def _spy_on_row_counts(monkeypatch, target, name) -> list[int]:
    """Patch a function to record the row count of each DataFrame it returns."""
    original, counts = getattr(target, name), []

    def record_row_count(*args):
        df = original(*args)
        counts.append(df.count())
        return df

    monkeypatch.setattr(target, name, record_row_count)
    return counts


def test_late_fix_reads_and_rewrites_only_affected_partitions(
    spark, stations, tmp_path, monkeypatch
):
    job = ZoneCrossings(
        stations, f"{tmp_path}/out", folders=PartitionLayout(days=1, buckets=8)
    )
    history = [
        fix(n, n // 40 % 2 * 3_000, n % 40, hours=n // 40 * 6)
        for n in range(40 * 4 * 20)
    ]
    job.add(create_local_df(spark, history, GPS_FIX_SCHEMA), 0)
    read_counts = _spy_on_row_counts(monkeypatch, HistoryTable, "beside")
    job.add(create_local_df(spark, [fix(9_999, 0, days=10)], GPS_FIX_SCHEMA), 1)
    n_rewritten = spark.read.parquet(f"{tmp_path}/out/table/v0000000001").count()
    assert (
        sum(read_counts) < len(history) / 10
        and 0 < n_rewritten < job.result().count() / 30
    )


def test_late_incidents_avoid_join_explosion_with_stored_fixes(
    spark, tmp_path, monkeypatch
):
    def make_batch(incidents, fixes):
        return union_feeds(
            create_local_df(spark, incidents, INCIDENT_SCHEMA),
            create_local_df(spark, fixes, GPS_FIX_SCHEMA),
        )

    job = FirstOnScene(spark, f"{tmp_path}/out")
    job.add(make_batch([], [fix(n, n % 100, seconds=n) for n in range(3_600)]), 0)
    pair_counts = _spy_on_row_counts(monkeypatch, first_on_scene, "_on_scene")
    job.add(make_batch([make_incident(n, 0, seconds=n) for n in range(10)], []), 1)
    assert to_sorted_rows(job.result().select("incident_id", "fix_id")) == [
        (n, n) for n in range(10)
    ]
    assert sum(pair_counts) <= 20
