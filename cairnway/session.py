"""Spark session setup, the shared working directory, and package distribution to executors."""

from __future__ import annotations

import io
import math
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    # The JVM does not JIT-compile larger methods, which parsing a wide table would generate.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Recording a Python call site for every column expression slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_PACKAGE_DIR = Path(__file__).parent
_ARCHIVE_NAME = f"{_PACKAGE_DIR.name}.zip"
_SHIP_PACKAGE_LOCK = threading.Lock()


def build_session(
    app_name: str = "cairnway", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with recommended settings; ``spark-submit`` sets the master and resources."""
    config = {**SESSION_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=config).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave the setting out, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if checkpoint_dir is None and not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="cairnway-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory for output with no explicit destination."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def checkpoint_with_count_bounds(df: DataFrame, *conditions: Column) -> tuple:
    """Return the :func:`checkpoint` result and upper bounds on total and per-condition row counts.

    The bounds need no extra job. They are exact unless a rerun task was counted twice.
    """
    name = f"bounds_{uuid.uuid4().hex}"
    observed_df = df.observe(name, F.count("*"), *map(F.count_if, conditions))
    checkpointed_df = checkpoint(observed_df)
    # Spark removes the observation when it determines that the plan is empty.
    counts = observed_df._jdf.queryExecution().observedMetrics().get(name)
    indices = range(len(conditions) + 1)
    return checkpointed_df, *(
        counts.get().getLong(i) if counts.isDefined() else 0 for i in indices
    )


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition ``df`` ahead of expensive per-row work, but only if it has too few partitions."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n_cores) if 2 * df.rdd.getNumPartitions() <= n_cores else df


def choose_num_groups(spark: SparkSession, n_rows: int, rows_per_group: int) -> int:
    """Choose a group count. Groups are hash-partitioned, so several per core are needed."""
    return max(
        math.ceil(n_rows / rows_per_group), 8 * spark.sparkContext.defaultParallelism
    )


def as_schema(schema: StructType | str) -> StructType:
    """Return ``schema`` as a ``StructType``, parsing DDL like ``id bigint, name string``."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame, such as a job report, that can be read without a Python worker."""
    schema = as_schema(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers, once per application.

    A package imported from an archive was already distributed via ``--py-files``. Otherwise, it
    is zipped into the application's ``SparkFiles`` directory and distributed with ``addPyFile``.
    """
    sc = spark.sparkContext
    with _SHIP_PACKAGE_LOCK:
        if _PACKAGE_DIR.is_dir() and not any(
            f.endswith(_ARCHIVE_NAME) for f in sc.listFiles
        ):
            path = Path(SparkFiles.getRootDirectory(), uuid.uuid4().hex, _ARCHIVE_NAME)
            path.parent.mkdir()
            path.write_bytes(_zip_package())
            sc.addPyFile(str(path))


def _zip_package() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                str(module.relative_to(_PACKAGE_DIR.parent)), module.read_bytes()
            )
    return buffer.getvalue()
