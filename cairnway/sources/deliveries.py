"""Upsert incremental CSV deliveries into a table holding the latest version of each record."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegralType, StructType

from cairnway.filesystem import Paths
from cairnway.functions.values import column_named
from cairnway.operators.joins import balanced_join
from cairnway.session import as_schema
from cairnway.sources.parquet import write_atomically, read_batches
from cairnway.sources.parsing import (
    REJECTS_SCHEMA,
    parse_records,
    reject_null,
    sorted_out,
)
from cairnway.sources.records import FILE, RECORD_POSITION, read_records
from cairnway.sources.versioned import VersionedTable, by_hash, by_id_runs


@dataclass(frozen=True)
class MergedDeliveries:
    """Maintains the latest record per ``key`` across all files delivered under ``root``.

    The latest record has the highest ``version`` value (nulls rank lowest), with ties broken by
    greatest file path, then last position in the file. Merges are therefore order-independent
    and idempotent, so a file can safely be redelivered.

    ``target`` holds the versioned ``table``, plus ``rejects`` for malformed records and records
    with null keys. A merge rewrites every partition containing an incoming key, so very large
    tables need a sufficiently fine-grained ``partitioning`` of the key.
    """

    spark: SparkSession
    root: str
    target: str
    schema: StructType | str
    key: str
    version: str
    delimiter: str = ","
    partitioning: str | None = None

    def merge(self, paths: Paths) -> None:
        """Upsert records from the given files, directories or glob patterns into the table."""
        schema = as_schema(self.schema)
        records = read_records(self.spark, paths, self.root, self.delimiter)
        parsed_df = reject_null(
            parse_records(records, schema, self.delimiter), self.key
        )
        order_by = [
            column_named(name).desc_nulls_last()
            for name in (self.version, "file_path", RECORD_POSITION)
        ]
        with sorted_out(parsed_df) as (valid_df, rejects_df):
            self._set_aside(rejects_df)
            self._table().upsert(
                valid_df.withColumnRenamed(FILE, "file_path"), self.key, order_by
            )

    def current(self) -> DataFrame:
        """Return the latest record for each key, with its source ``file_path``."""
        return self._table().read().drop(RECORD_POSITION)

    def rejects(self) -> DataFrame:
        """Return the rejected records from all delivered files."""
        return read_batches(self.spark, f"{self.target}/rejects", REJECTS_SCHEMA)

    def _table(self) -> VersionedTable:
        schema = as_schema(self.schema)
        partitioner = (
            by_id_runs
            if isinstance(schema[self.key].dataType, IntegralType)
            else by_hash
        )
        table_schema = (
            StructType(list(schema))
            .add("file_path", "string")
            .add(RECORD_POSITION, "long")
        )
        partitioning = self.partitioning or partitioner(self.key)
        return VersionedTable(
            self.spark, f"{self.target}/table", table_schema, partitioning
        )

    def _set_aside(self, rejects_df: DataFrame) -> None:
        """Append rejected records, skipping source files whose rejects are already stored."""
        known_files = self.rejects().select("file_path").distinct()
        new_rejects_df = balanced_join(rejects_df, known_files, "file_path", "anti")
        write_atomically(
            new_rejects_df, f"{self.target}/rejects/delivery={uuid.uuid4()}"
        )
