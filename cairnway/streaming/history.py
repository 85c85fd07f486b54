"""Append-only stream history, partitioned for efficient lookups."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cairnway import filesystem
from cairnway.filesystem import literal_pattern
from cairnway.session import as_schema, create_local_df
from cairnway.sources.parquet import parquet_scan, partitioned_writer

DAY = "day_no"


@dataclass(frozen=True)
class PartitionLayout:
    """Partition granularity for a job's tables. A batch touches only the partitions of its rows.

    Attributes:
        days: Number of days per partition. Increase it if batches span months, as in a backfill.
        buckets: Number of hash buckets for the keys within each date range.
    """

    days: int = 1
    buckets: int = 16

    def by_day(self) -> str:
        """Return a SQL expression that partitions by the ``DAY`` column."""
        return f"floor({DAY} / {self.days})"

    def by_key(self, key: str) -> str:
        """Return a SQL expression for the hash bucket of ``key``."""
        return f"pmod(xxhash64({key}), {self.buckets})"

    def by_day_and_key(self, key: str) -> str:
        """Return a SQL expression that partitions by both day and hash bucket."""
        return f"{self.by_day()} * {self.buckets} + {self.by_key(key)}"


def day_number(timestamp: Column) -> Column:
    """Convert ``timestamp`` to days since the Unix epoch, aliased as ``DAY``."""
    return F.unix_date(timestamp.cast("date")).alias(DAY)


@dataclass(frozen=True)
class HistoryTable:
    """An append-only Parquet table, partitioned by the SQL expression ``partitioning``.

    A retried batch is appended again, so readers must tolerate duplicates. Small files can be
    compacted between batches with ``compact_table``.
    """

    spark: SparkSession
    folder: str
    schema: str
    partitioning: str

    def append(self, df: DataFrame) -> None:
        """Append ``df`` without reading or rewriting existing data."""
        output_df = df.to(as_schema(self.schema)).withColumn(
            "part_no", F.expr(self.partitioning)
        )
        partitioned_writer(output_df, ["part_no"]).mode("append").parquet(self.folder)

    def beside(self, df: DataFrame) -> DataFrame:
        """Read the partitions that the rows of ``df`` map to, without listing any others."""
        partitions = df.selectExpr(self.partitioning).distinct().collect()
        partition_dirs = (
            f"{self.folder}/part_no={part}" for (part,) in sorted(partitions)
        )
        paths = [
            literal_pattern(path)
            for path in partition_dirs
            if filesystem.exists(self.spark, path)
        ]
        return parquet_scan(self.spark, paths, schema=self.schema)

    def on_days(self, days: Collection[int]) -> DataFrame:
        """Read the rows for ``days``. The table must be partitioned by day only."""
        days_df = create_local_df(self.spark, [[day] for day in days], f"{DAY} int")
        return self.beside(days_df).filter(
            f"{DAY} in ({', '.join(map(str, days)) or 'null'})"
        )
