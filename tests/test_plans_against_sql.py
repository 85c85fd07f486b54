"""Test that every analysis expressible in SQL matches its reference query."""

from __future__ import annotations

import importlib
import pkgutil

import pytest

from cairnway import plans
from tests import awkward_tables
from tests.support import assert_matches_sql


def _discover_analysis_cases():
    """Pair each plan function with the same-named query constant in its ``_sql`` module."""
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        if module_info.name.endswith("_sql") and not module_info.name.endswith(
            ".tables_sql"
        ):
            plan_module = importlib.import_module(module_info.name.removesuffix("_sql"))
            for name, sql in vars(importlib.import_module(module_info.name)).items():
                if name.isupper() and hasattr(plan_module, name.lower()):
                    yield pytest.param(
                        getattr(plan_module, name.lower()), sql, id=name.lower()
                    )


ANALYSIS_CASES = list(_discover_analysis_cases())
COVERAGE_CASES = [
    case for case in ANALYSIS_CASES if case.values[0].__module__.endswith(".coverage")
]


@pytest.mark.parametrize("analysis, sql", ANALYSIS_CASES)
def test_matches_sql_on_sample_tables(spark, sample_dir, analysis, sql):
    assert_matches_sql(analysis(spark, sample_dir), sample_dir, sql)


@pytest.mark.usefixtures("as_if_large", "other_time_zone")
@pytest.mark.parametrize("analysis, sql", ANALYSIS_CASES)
def test_matches_sql_on_edge_case_tables_treated_as_large(
    spark, awkward_dir, analysis, sql
):
    assert_matches_sql(analysis(spark, awkward_dir), awkward_dir, sql)


@pytest.mark.parametrize("analysis, sql", ANALYSIS_CASES)
def test_matches_sql_on_empty_tables(spark, empty_dir, analysis, sql):
    assert_matches_sql(analysis(spark, empty_dir), empty_dir, sql)


@pytest.mark.parametrize("n_stations", [0, 1])
@pytest.mark.parametrize("analysis, sql", COVERAGE_CASES)
def test_matches_sql_with_zero_or_one_station(
    spark, tmp_path, analysis, sql, n_stations
):
    data_dir = awkward_tables.write(
        tmp_path,
        keep=lambda name, rows: rows[:n_stations] if name == "stations" else rows,
    )
    assert_matches_sql(analysis(spark, data_dir), data_dir, sql)
