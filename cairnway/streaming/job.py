"""Shared file source reader and base classes for micro-batch streaming jobs.

Data can arrive arbitrarily late, so a watermark would drop rows, and without one Spark's state
would grow unbounded. These jobs store their state in Parquet instead, and read only the partitions
relevant to each batch. Batch processing is idempotent, so restarting after any failure is safe.
"""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from cairnway.sources.versioned import VersionedTable
from cairnway.streaming.history import DAY

BATCH = "batch_no"
FILES_PER_BATCH = 10_000

# By default Spark skips files that arrive with a modification time more than a week old.
_MAX_FILE_AGE = "36500d"


def read_feed(
    spark: SparkSession,
    landing_dir: str,
    schema: StructType | str,
    files_per_batch: int = FILES_PER_BATCH,
    file_format: str = "parquet",
) -> DataFrame:
    """Read the files under ``landing_dir`` recursively as a streaming DataFrame."""
    return (
        spark.readStream.format(file_format)
        .schema(schema)
        .options(
            maxFilesPerTrigger=files_per_batch,
            maxFileAge=_MAX_FILE_AGE,
            recursiveFileLookup=True,
        )
        .load(landing_dir)
    )


class StreamJob(ABC):
    """Base class for jobs that store their output and streaming checkpoint under ``target``."""

    def __init__(self, target: str):
        self.target = target

    @abstractmethod
    def add(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the output."""

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query, stopping once all available data has been processed.

        With a ``trigger_interval`` such as ``"1 minute"``, keep running and poll at that interval.
        """
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            stream_df.writeStream.foreachBatch(self.add)
            .option("checkpointLocation", f"{self.target}/checkpoint")
            .trigger(**trigger)
            .start()
        )


class TableJob(StreamJob):
    """A job whose output is the versioned table ``<target>/table``."""

    def __init__(
        self, spark: SparkSession, target: str, schema: str, partitioning: str
    ):
        super().__init__(target)
        self.table = VersionedTable(spark, f"{target}/table", schema, partitioning)

    def result(self) -> DataFrame:
        """Return the current table snapshot without its internal bookkeeping columns."""
        return self.table.read().drop(DAY, BATCH)
