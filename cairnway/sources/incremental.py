"""Incrementally convert a directory of CSV files in batches, processing each file exactly once.

Each batch writes its valid rows, rejects and file list to a staging directory. A single rename
into the progress directory commits all three. Only then are the rows and rejects published to
their tables. On restart, any publish interrupted by a crash is completed.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cairnway import filesystem
from cairnway.filesystem import literal_pattern
from cairnway.functions.values import column_named
from cairnway.session import as_schema, create_local_df
from cairnway.sources.hidden import require_no_hidden_data
from cairnway.sources.parquet import parquet_scan, parquet_sink, read_batches
from cairnway.sources.parsing import REJECTS_SCHEMA, parse_records, sorted_out
from cairnway.sources.records import FILE, read_records

FILES_PER_BATCH = 10_000

_FILE_LIST_SCHEMA = "file_path string"


@dataclass(frozen=True)
class IncrementalConversion:
    """Converts the CSV files in ``source`` to Parquet in ``target``. Runs must not overlap.

    ``target`` holds the Parquet directories ``table`` and ``rejects``, whose ``file_path`` column
    is relative to ``source``, and ``progress``, which is the only state needed for a restart.
    Files must arrive complete and never change; upload them as ``.<name>.tmp``, then rename.
    """

    spark: SparkSession
    source: str
    target: str
    schema: StructType | str
    delimiter: str = ","

    def run(
        self, files_per_batch: int = FILES_PER_BATCH, max_batches: int | None = None
    ) -> int:
        """Convert pending files and return the number of files converted.

        If ``max_batches`` is set, stop after that many batches and leave the rest for the next run.
        """
        committed_batches = self._committed()
        if committed_batches:
            self._publish(committed_batches[-1])
        require_no_hidden_data(self.spark, literal_pattern(self.source))
        pending_paths = (row.path for row in self._waiting_files().toLocalIterator())
        batches = iter(lambda: list(islice(pending_paths, files_per_batch)), [])
        n_files = 0
        for batch_id, files in enumerate(
            islice(batches, max_batches), start=len(committed_batches)
        ):
            self.convert_batch(batch_id, files)
            n_files += len(files)
        return n_files

    def convert_batch(self, batch_id: int, files: Sequence[str]) -> None:
        """Convert ``files`` as batch ``batch_id`` (zero-based). This operation is idempotent."""
        batch_name = f"batch={batch_id:010d}"
        if not filesystem.exists(self.spark, f"{self.target}/progress/{batch_name}"):
            with filesystem.staged(
                self.spark, f"{self.target}/progress/{batch_name}"
            ) as staging_path:
                self._write(files, staging_path)
        self._publish(batch_name)

    def table(self) -> DataFrame:
        """Return the valid records converted so far."""
        table_schema = StructType(
            [*as_schema(_FILE_LIST_SCHEMA), *as_schema(self.schema)]
        )
        return read_batches(self.spark, f"{self.target}/table", table_schema)

    def rejects(self) -> DataFrame:
        """Return the malformed records rejected so far."""
        return read_batches(self.spark, f"{self.target}/rejects", REJECTS_SCHEMA)

    def finished_files(self) -> DataFrame:
        """Return the ``file_path`` of every file in a committed batch."""
        manifest_paths = [
            f"{self.target}/progress/{batch_name}/files"
            for batch_name in self._committed()
        ]
        return parquet_scan(
            self.spark,
            list(map(literal_pattern, manifest_paths)),
            schema=_FILE_LIST_SCHEMA,
        )

    def file_report(self) -> DataFrame:
        """Count ``rows_written`` and ``rows_rejected`` per processed file in the output tables."""
        dfs_by_kind = {
            "file": self.finished_files(),
            "row": self.table(),
            "reject": self.rejects(),
        }
        files_df, rows_df, rejects_df = (
            df.select("file_path", F.lit(kind).alias("kind"))
            for kind, df in dfs_by_kind.items()
        )
        return (
            files_df.union(rows_df)
            .union(rejects_df)
            .groupBy("file_path")
            .agg(
                F.count_if(F.col("kind") == "row").alias("rows_written"),
                F.count_if(F.col("kind") == "reject").alias("rows_rejected"),
            )
        )

    def _committed(self) -> list[str]:
        return filesystem.list_child_names(self.spark, f"{self.target}/progress")

    def _source_prefix(self) -> str:
        return filesystem.qualify_path(self.spark, self.source).rstrip("/") + "/"

    def _waiting_files(self) -> DataFrame:
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        relative_path = F.substr("path", F.lit(len(self._source_prefix()) + 1))
        return (
            reader.load(literal_pattern(self.source))
            .select("path", relative_path.alias("file_path"))
            .join(self.finished_files(), "file_path", "anti")
            .orderBy("file_path")
        )

    def _write(self, files: Sequence[str], output_dir: str) -> None:
        schema = as_schema(self.schema)
        prefix = self._source_prefix()
        paths = [literal_pattern(file) for file in files]
        records = read_records(
            self.spark, paths, self.source, self.delimiter, listed=True
        )
        with sorted_out(parse_records(records, schema, self.delimiter)) as (
            valid_df,
            rejects_df,
        ):
            output_df = valid_df.select(
                F.col(FILE).alias("file_path"), *map(column_named, schema.names)
            )
            parquet_sink(output_df, f"{output_dir}/table")
            parquet_sink(rejects_df, f"{output_dir}/rejects")
        manifest_df = create_local_df(
            self.spark, [[file[len(prefix) :]] for file in files], _FILE_LIST_SCHEMA
        )
        parquet_sink(manifest_df.coalesce(1), f"{output_dir}/files")

    def _publish(self, batch_name: str) -> None:
        for subdir in ("rejects", "table"):
            committed_path = f"{self.target}/progress/{batch_name}/{subdir}"
            if filesystem.exists(self.spark, committed_path):
                filesystem.rename(
                    self.spark, committed_path, f"{self.target}/{subdir}/{batch_name}"
                )
