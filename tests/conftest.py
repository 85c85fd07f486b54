"""Fixtures for the Spark session, test tables, and settings that force large-table code paths."""

from __future__ import annotations

import os

import pytest

from cairnway.operators import (
    clusters,
    components,
    earliest,
    joins,
    nearest,
    radius,
    range_sum,
    sequence,
    tiles,
)
from cairnway.session import build_session
from tests import awkward_tables
from tests.support import settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "cairnway-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory of sample tables at scale factor 0.01."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    """Write small tables covering poles, the antimeridian, co-located points, nulls and duplicates."""
    return awkward_tables.write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    """Write an empty version of every table."""
    return awkward_tables.write(
        tmp_path_factory.mktemp("empty"), keep=lambda name, rows: []
    )


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Lower every size threshold so that small inputs exercise the large-table code paths."""
    monkeypatch.setattr(joins, "ROWS_PER_LANE", 20)
    monkeypatch.setattr(radius, "TALL_STACK", 3)
    monkeypatch.setattr(nearest, "VISITS_PER_LANE", 100)
    monkeypatch.setattr(range_sum, "PLACES_PER_LANE", 20)
    monkeypatch.setattr(range_sum, "WEIGHTS_PER_LANE", 25)
    monkeypatch.setattr(tiles, "SITES_PER_TILE", 16)
    monkeypatch.setattr(tiles, "SAMPLES_PER_TILE", 8)
    monkeypatch.setattr(sequence, "ROWS_PER_WINDOW", 1)
    monkeypatch.setattr(clusters, "CHEAP_COMPARISONS", 4)
    monkeypatch.setattr(components, "BLOCK_WIDTH_IN_CUBES", 2)
    monkeypatch.setattr(components, "LINKS_PER_TASK", 5)
    monkeypatch.setattr(earliest, "LEFT_PER_LANE", 20)
    monkeypatch.setattr(earliest, "RIGHT_PER_LANE", 50)
    with settings(spark, {joins.BROADCAST_LIMIT_SETTING: 0}):
        yield


@pytest.fixture(params=["small", "as_if_large"])
def either_size(request):
    """Run a test against both the small-table and large-table code paths."""
    if request.param == "as_if_large":
        request.getfixturevalue("as_if_large")


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def any_dir(request):
    """Run a test on each dataset, using the large-table code paths for the edge-case tables."""
    if request.param == "awkward_dir":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(request.param)


@pytest.fixture(params=["whole_files", "in_blocks"])
def either_reader(request, spark):
    """Run a test with CSV files read whole, and again with very small input splits."""
    split_conf = {
        "spark.sql.files.maxPartitionBytes": 23,
        "spark.sql.files.maxPartitionNum": 8,
    }
    with settings(spark, split_conf if request.param == "in_blocks" else {}):
        yield


@pytest.fixture
def other_time_zone(spark):
    """Use a session time zone with a large UTC offset and a DST gap on 2023-03-12."""
    with settings(spark, {"spark.sql.session.timeZone": "America/Los_Angeles"}):
        yield
