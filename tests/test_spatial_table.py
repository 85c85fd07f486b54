"""Tests for spatial partitioning: balance, compactness, completeness and file pruning."""

from __future__ import annotations

import pytest

from cairnway.functions.coordinates import LAT_LON, in_bounding_box, is_usable
from cairnway.plans.storage import store_by_area
from cairnway.plans.tables import load
from cairnway.sources.spatial import SpatialTable
from tests.support import (
    assert_same_rows,
    create_positions_df,
    get_plan_metric,
    generate_positions,
)


def _assert_balanced_and_compact(assigned_pdf, n_strips):
    position_counts = assigned_pdf.groupby(["area_no", "lat", "lon"]).size()
    assert position_counts.droplevel("area_no").index.is_unique
    counts_excluding_mode = (
        position_counts.groupby("area_no").sum()
        - position_counts.groupby("area_no").max()
    )
    assert (counts_excluding_mode <= 2 * len(assigned_pdf) / n_strips**2).all()
    assert assigned_pdf.area_no.between(1, n_strips**2).all()
    for column in LAT_LON:
        low, high = (
            assigned_pdf.groupby("area_no")[column].agg(["min", "max"]).to_numpy().T
        )
        assert all(((low <= edge) & (edge < high)).sum() <= n_strips for edge in low)


def test_all_incidents_are_stored_in_balanced_partitions(spark, any_dir, tmp_path):
    actual_pdf = store_by_area(spark, any_dir, f"{tmp_path}/table").toPandas()
    stored_df = SpatialTable(spark, f"{tmp_path}/table").read()
    incidents = load(spark, any_dir, "incidents")
    assert_same_rows(stored_df.drop("area_no"), incidents)

    assigned_pdf = actual_pdf.dropna(subset="area_no")
    assert len(actual_pdf) == incidents.count()
    assert len(assigned_pdf) == incidents.where(is_usable(LAT_LON)).count()
    _assert_balanced_and_compact(assigned_pdf, 16)
    for bound in ("min_lat", "max_lat", "min_lon", "max_lon"):
        assert assigned_pdf[bound].equals(
            assigned_pdf.groupby("area_no")[bound[4:]].transform(bound[:3])
        )


@pytest.fixture(scope="module")
def crowded(spark, tmp_path_factory):
    """Return skewed rows and their table: a third share a position and a sixth share a latitude."""
    positions = (
        generate_positions(1, 1_500, 3e4)
        + [(38.0, 23.7)] * 1_000
        + [(0.1, n / 9) for n in range(500)]
    )
    df = create_positions_df(spark, positions)
    return df, SpatialTable.write(
        df, f"{tmp_path_factory.mktemp('areas')}/table", n_strips=6
    )


def test_partitions_stay_balanced_with_duplicate_coordinates(crowded):
    _assert_balanced_and_compact(crowded[1].read().toPandas(), 6)


@pytest.mark.parametrize(
    "corners", [((37.9, 23.8), (38.1, 24)), ((-21.1, 179.9), (-21, -179.9))]
)
def test_bounding_box_query_prunes_files(crowded, corners):
    df, table = crowded
    actual = table.window(*corners).drop("area_no")
    assert_same_rows(actual.collect(), df.where(in_bounding_box(LAT_LON, *corners)))
    assert 0 < sum(get_plan_metric(actual, "", "numFiles")) <= 9
