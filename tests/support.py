"""Shared test helpers: table assertions and reference implementations for expected results."""

from __future__ import annotations

import io
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from itertools import chain, repeat
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from cairnway import filesystem
from cairnway.session import create_local_df

METRES_PER_DEGREE = 6_371_008.8 * math.pi / 180

# A town, the antimeridian, the North Pole and the equator.
CLUSTER_CENTRES = ((37.98, 23.72), (-21.0, 180.0), (90.0, 0.0), (0.0, 71.5))


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def crash_at_rename(n_renames: int) -> Iterator[None]:
    """Let ``n_renames`` renames succeed, then fail the next. All output is committed by rename."""
    error = OSError("a crash, made up for the test")
    side_effects = chain([mock.DEFAULT] * n_renames, [error], repeat(mock.DEFAULT))
    with mock.patch.object(
        filesystem, "rename", wraps=filesystem.rename, side_effect=side_effects
    ):
        yield


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def to_sorted_rows(table: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    """Return the rows of a table as tuples in a deterministic order."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    if isinstance(table, pa.Table):
        table = zip(*(column.to_pylist() for column in table.columns))
    return sorted(map(tuple, table), key=_sort_key)


def _sort_key(row: tuple) -> tuple:
    non_float_keys = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_keys, [
        f"{value + 0.0:.4f}" for value in row if isinstance(value, float)
    ]


def assert_same_rows(actual, expected, tolerance: float = 1e-6) -> None:
    """Assert that rows match in any order, comparing floats within ``tolerance``."""
    actual = to_sorted_rows(actual)
    expected = to_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            approx_values = (
                (
                    pytest.approx(x, rel=1e-9, abs=tolerance, nan_ok=True)
                    if type(x) is float
                    else x
                )
                for x in expected_row
            )
            assert actual_row == tuple(approx_values), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that column names, types and rows match the DuckDB result for ``sql``."""
    actual = result_df.toArrow()
    expected = run_sql(data_dir, sql)
    schemas = [
        [(field.name, field.type) for field in table.schema]
        for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1], f"{schemas[0]} != {schemas[1]}"
    assert_same_rows(actual, expected, tolerance=1e-5)


def physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan of ``df``."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def get_plan_metric(df: DataFrame, node_name: str, metric: str) -> list[int]:
    """Return ``metric`` for each plan node whose name ends with ``node_name``.

    Call ``df.collect()`` first to populate the metrics.
    """
    metric_values = []
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        elif node.nodeName().endswith(node_name) and node.metrics().contains(metric):
            metric_values.append(node.metrics().apply(metric).value())
        stack += [node.children().apply(n) for n in range(node.children().size())]
    return metric_values


def write_files(directory: Path, files: Mapping[str, str]) -> str:
    """Write text files under ``directory``, preserving their line endings."""
    directory.mkdir(parents=True, exist_ok=True)
    for name, text in files.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(text.encode())
    return str(directory)


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    """Return the modification time, in nanoseconds, of every file under ``directory``."""
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


def vectors(positions: Sequence[Sequence[float]]) -> np.ndarray:
    """Convert (latitude, longitude) pairs to 3D unit vectors."""
    lat, lon = np.radians(np.reshape(positions, (-1, 2))).T
    return np.column_stack(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
    )


def vector_to_lat_lon(vector: np.ndarray) -> tuple[float, float]:
    """Convert a 3D vector to (latitude, longitude) in degrees."""
    x, y, z = vector
    return math.degrees(math.atan2(z, math.hypot(x, y))), math.degrees(math.atan2(y, x))


def pairwise_distances(
    a: Sequence[Sequence[float]], b: Sequence[Sequence[float]]
) -> np.ndarray:
    """Return the great-circle distance matrix in metres for ``a`` (rows) and ``b`` (columns)."""
    a, b = vectors(a)[:, None], vectors(b)[None]
    half_angle = np.arctan2(
        np.linalg.norm(a - b, axis=2), np.linalg.norm(a + b, axis=2)
    )
    return np.degrees(2 * half_angle) * METRES_PER_DEGREE


def generate_positions(
    seed: int,
    n: int,
    spread_m: float,
    centres: Sequence[Sequence[float]] = CLUSTER_CENTRES,
) -> list[tuple[float, float]]:
    """Generate ``n`` random positions around the given centres."""
    rng = np.random.default_rng(seed)
    centre_vectors = vectors(centres)[rng.integers(len(centres), size=n)]
    noise = rng.normal(0, math.radians(spread_m / METRES_PER_DEGREE), (n, 3))
    return [vector_to_lat_lon(vector) for vector in centre_vectors + noise]


def create_positions_df(
    spark: SparkSession, positions: Sequence[Sequence], id_col: str = "id"
) -> DataFrame:
    """Create a DataFrame of positions, using their list indices as IDs."""
    rows = [(index, *position) for index, position in enumerate(positions)]
    return create_local_df(spark, rows, f"{id_col} bigint, lat double, lon double")
