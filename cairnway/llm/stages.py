"""Materialise large, reused intermediate results as tables in the shared directory."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from cairnway.filesystem import literal_pattern, temporary_folder
from cairnway.llm.batches import MEBIBYTE
from cairnway.session import get_shared_dir

_BYTES_PER_BATCH_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Rows can hold megabytes of binary data, so keep row groups small and check the size after each row.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.block.size": 8 * MEBIBYTE,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": False,
}


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to the new directory ``path`` and read it back, so it survives executor loss.

    The upstream shuffle files are not needed after the write, so Spark cleans them up immediately.
    """
    spark = df.sparkSession
    with _temporary_conf(spark, _SHUFFLE_CLEANUP_KEY, True):
        df.write.options(**_PARQUET_OPTIONS).parquet(path)
    return spark.read.schema(df.schema).parquet(literal_pattern(path))


@contextmanager
def working_table(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that writes the next version of a table and deletes the previous one.

    The last version is deleted when the context exits.
    """
    with ExitStack() as stack:

        def write_version(df: DataFrame) -> DataFrame:
            with stack.pop_all():
                temp_dir = temporary_folder(spark, get_shared_dir(spark), "work")
                return stored(df, f"{stack.enter_context(temp_dir)}/table")

        yield write_version


def limit_arrow_batch_bytes(
    spark: SparkSession, max_bytes: int
) -> AbstractContextManager:
    """Temporarily cap the size of Arrow batches sent to Python; each has several off-heap copies."""
    return _temporary_conf(spark, _BYTES_PER_BATCH_KEY, max_bytes)


@contextmanager
def _temporary_conf(
    spark: SparkSession, name: str, value: int | bool
) -> Iterator[None]:
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)
