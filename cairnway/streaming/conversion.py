"""Convert CSV files to Parquet as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cairnway.filesystem import literal_pattern
from cairnway.sources.hidden import require_no_hidden_data
from cairnway.sources.incremental import IncrementalConversion
from cairnway.streaming.job import FILES_PER_BATCH, StreamJob, read_feed

# Schema of Spark's binaryFile source.
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


class StreamingConversion(StreamJob):
    """Append each record under ``landing_dir`` to the target table or its rejects, exactly once.

    The stream carries file paths rather than file contents, so each micro-batch is parsed like
    any other conversion, with large files split across tasks.
    """

    def __init__(
        self,
        spark: SparkSession,
        landing_dir: str,
        target: str,
        schema: StructType | str,
    ):
        super().__init__(target)
        self.output = IncrementalConversion(spark, landing_dir, target, schema)

    def landed_files(self, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
        """Return the input stream of file paths. Fail on hidden data, which Spark would skip."""
        spark = self.output.spark
        landing_dir = self.output.source
        require_no_hidden_data(spark, literal_pattern(landing_dir))
        files_df = read_feed(
            spark, landing_dir, _BINARY_FILE_SCHEMA, files_per_batch, "binaryFile"
        )
        return files_df.select("path")

    def add(self, batch_df: DataFrame, batch_id: int) -> None:
        """Convert the micro-batch's files, unless a previous attempt already committed them."""
        self.output.convert_batch(batch_id, [row.path for row in batch_df.collect()])
