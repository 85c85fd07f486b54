"""A partitioned Parquet table with atomic multi-partition commits.

Each commit writes the affected partitions to a new version directory, along with a manifest that
maps each partition to its version, and publishes that directory with a single rename. Files are
never modified or deleted, so a failed commit leaves the table unchanged.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cairnway import filesystem
from cairnway.filesystem import literal_pattern
from cairnway.operators.joins import balanced_join
from cairnway.operators.ranking import top_n_per_group
from cairnway.session import as_schema
from cairnway.sources.parquet import parquet_scan, parquet_sink

_PARTITION_COLUMN = "part_no"
_MANIFEST = "_manifest.json"


def by_id_runs(
    column: str, run_length: int = 1_000_000, n_partitions: int = 1024
) -> str:
    """Return SQL that partitions by ID range, so a batch of recent IDs touches few partitions."""
    return f"pmod(`{column}` div {run_length}, {n_partitions})"


def by_hash(column: str, n_partitions: int = 64) -> str:
    """Return SQL that partitions by hash, for keys with no useful ordering."""
    return f"pmod(xxhash64(`{column}`), {n_partitions})"


@dataclass(frozen=True)
class VersionedTable:
    """A versioned table in ``folder`` that supports a single writer and concurrent readers.

    ``partitioning`` is a SQL expression that returns each row's integer partition ID. It cannot
    change once the table has been created.
    """

    spark: SparkSession
    folder: str
    schema: StructType | str
    partitioning: str

    @classmethod
    def open(cls, spark: SparkSession, table_dir: str) -> VersionedTable:
        """Open an existing table, loading its schema and partitioning from the latest manifest."""
        manifest = _read_latest_manifest(spark, table_dir)
        if manifest is None:
            raise FileNotFoundError(table_dir)
        schema = StructType.fromJson(manifest["schema"])
        return cls(spark, table_dir, schema, manifest["partitioning"])

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read a snapshot of ``partitions`` (default: all). Later commits are not visible."""
        _, partition_versions = self._state()
        selected = (
            partition_versions.keys()
            if partitions is None
            else partition_versions.keys() & set(partitions)
        )
        paths = [
            literal_pattern(self._path(partition_versions[part], part))
            for part in sorted(selected)
        ]
        return parquet_scan(self.spark, paths, schema=self.schema)

    def partitions_of(self, df: DataFrame) -> list[int]:
        """Return the distinct partition IDs of the rows in ``df``."""
        return [row[0] for row in df.selectExpr(self.partitioning).distinct().collect()]

    def replace(self, partitions: Collection[int], df: DataFrame) -> None:
        """Atomically overwrite ``partitions`` with ``df``, whose rows must all belong to them."""
        latest_version, partition_versions = self._state()
        version = latest_version + 1
        schema = as_schema(self.schema)
        with filesystem.staged(self.spark, self._path(version)) as staging_dir:
            output_df = df.to(schema).withColumn(
                _PARTITION_COLUMN, F.expr(self.partitioning)
            )
            parquet_sink(output_df, staging_dir, partition_by=[_PARTITION_COLUMN])
            written = self._partitions_in(staging_dir)
            if unexpected := written - set(partitions):
                raise ValueError(
                    f"rows belong to partitions that are not being replaced: {unexpected}"
                )
            unchanged = {
                part: partition_versions[part]
                for part in partition_versions.keys() - set(partitions)
            }
            manifest = {
                "version": version,
                "schema": schema.jsonValue(),
                "partitioning": self.partitioning,
                "holders": unchanged | dict.fromkeys(written, version),
            }
            content = json.dumps(manifest).encode()
            filesystem.write_bytes(self.spark, f"{staging_dir}/{_MANIFEST}", content)

    def replace_matching(self, keys_df: DataFrame, updates_df: DataFrame) -> None:
        """Delete the rows that match ``keys_df`` and insert ``updates_df`` in a single commit.

        ``keys_df`` has a subset of the table's columns, including all those used for partitioning.
        """
        if partitions := self.partitions_of(keys_df):
            unmatched_df = balanced_join(
                self.read(partitions), keys_df, keys_df.columns, "anti"
            )
            self.replace(
                partitions,
                unmatched_df.unionByName(updates_df.select(unmatched_df.columns)),
            )

    def upsert(
        self, updates_df: DataFrame, key: str, order_by: Sequence[Column]
    ) -> None:
        """Merge ``updates_df`` into the table, keeping the first row per ``key`` by ``order_by``.

        The operation is idempotent, and the result does not depend on how rows are batched.
        ``updates_df`` is evaluated twice.
        """
        if partitions := self.partitions_of(updates_df):
            candidates_df = self.read(partitions).unionByName(updates_df)
            self.replace(partitions, top_n_per_group(candidates_df, [key], order_by))

    def superseded_folders(self) -> list[str]:
        """List the directories used only by older versions, which a retention job may delete."""
        latest_version, partition_versions = self._state()
        versions = (
            int(name[1:])
            for name in filesystem.list_child_names(self.spark, self.folder)
        )
        active_versions = set(partition_versions.values())
        unused_dirs = [
            self._path(v)
            for v in versions
            if v < latest_version and v not in active_versions
        ]
        return unused_dirs + [
            self._path(version, part)
            for version in sorted(active_versions)
            for part in sorted(self._partitions_in(self._path(version)))
            if partition_versions.get(part) != version
        ]

    def _state(self) -> tuple[int, dict[int, int]]:
        """Return the latest version and the partition-to-version mapping."""
        manifest = _read_latest_manifest(self.spark, self.folder)
        if manifest is None:
            return -1, {}
        if manifest["partitioning"] != self.partitioning:
            raise ValueError(
                f"{self.folder} is partitioned by {manifest['partitioning']}"
            )
        return manifest["version"], {
            int(part): version for part, version in manifest["holders"].items()
        }

    def _path(self, version: int, partition: int | None = None) -> str:
        version_dir = f"{self.folder}/v{version:010d}"
        return (
            version_dir
            if partition is None
            else f"{version_dir}/{_PARTITION_COLUMN}={partition}"
        )

    def _partitions_in(self, version_dir: str) -> set[int]:
        names = filesystem.list_child_names(self.spark, version_dir)
        return {int(name.removeprefix(f"{_PARTITION_COLUMN}=")) for name in names}


def _read_latest_manifest(spark: SparkSession, table_dir: str) -> dict | None:
    latest_dir = filesystem.last_glob_match(spark, f"{literal_pattern(table_dir)}/v*")
    return (
        json.loads(filesystem.read_bytes(spark, f"{latest_dir}/{_MANIFEST}"))
        if latest_dir
        else None
    )
