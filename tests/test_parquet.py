"""Tests for writing, overwriting and scanning Parquet tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cairnway.plans.storage import incidents_in_window
from cairnway.session import create_local_df
from cairnway.sources.parquet import (
    parquet_scan,
    parquet_sink,
    write_atomically,
    read_back,
    replace_partitions,
)
from cairnway.sources.versioned import VersionedTable, by_id_runs
from tests.support import (
    assert_same_rows,
    crash_at_rename,
    get_file_mtimes,
    physical_plan,
    to_sorted_rows,
)


def test_write_modes(spark, tmp_path):
    target = f"{tmp_path}/table"
    assert parquet_sink(spark.range(0), target)
    assert parquet_scan(spark, target).count() == 0
    assert parquet_sink(spark.range(5), target, "append")

    mtimes_before = get_file_mtimes(tmp_path)
    assert not parquet_sink(spark.range(9), target, "ignore")
    with pytest.raises(FileExistsError):
        parquet_sink(spark.range(9), target)
    with pytest.raises(FileExistsError):
        write_atomically(spark.range(9), target)
    with pytest.raises(ValueError):
        parquet_sink(spark.range(9), target, "replace")
    assert get_file_mtimes(tmp_path) == mtimes_before

    assert parquet_sink(spark.range(2), target, "overwrite")
    assert parquet_scan(spark, target).count() == 2


def test_failed_overwrite_preserves_existing_table(spark, tmp_path):
    target = f"{tmp_path}/table"
    parquet_sink(spark.range(3), target)
    failing_df = spark.range(100).selectExpr(
        "if(id < 50, id, raise_error('halfway')) as id"
    )
    with pytest.raises(Exception, match="halfway"):
        parquet_sink(failing_df, target, "overwrite")
    for n_renames in (0, 1):
        with crash_at_rename(n_renames), pytest.raises(OSError, match="crash"):
            parquet_sink(spark.range(9), target, "overwrite")
    assert to_sorted_rows(parquet_scan(spark, target)) == [(0,), (1,), (2,)]
    parquet_sink(parquet_scan(spark, target).filter("id > 1"), target, "overwrite")
    assert to_sorted_rows(parquet_scan(spark, target)) == [(2,)]


def test_append_rejects_column_type_mismatch(spark, tmp_path):
    parquet_sink(spark.range(3), f"{tmp_path}/table")
    with pytest.raises(ValueError, match="stored as bigint, not as string"):
        parquet_sink(
            create_local_df(spark, [["a"]], "ID string"), f"{tmp_path}/table", "append"
        )


def test_merge_schema_matches_columns_by_name(spark, tmp_path):
    old_path = f"{tmp_path}/old"
    new_path = f"{tmp_path}/new"
    parquet_sink(create_local_df(spark, [(1, "a")], "id int, gone string"), old_path)
    parquet_sink(create_local_df(spark, [(0.5, 2)], "added double, id int"), new_path)
    for paths in ([old_path, new_path], [new_path, old_path]):
        merged_df = parquet_scan(spark, paths, merge_schema=True).select(
            "id", "gone", "added"
        )
        assert to_sorted_rows(merged_df) == [(1, "a", None), (2, None, 0.5)]


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, awkward_dir):
    plan = physical_plan(incidents_in_window(spark, awkward_dir))
    [pushed_filters] = [
        line for line in plan.splitlines() if line.startswith("PushedFilters")
    ]
    for column in ("occurred_at", "lat", "lon"):
        assert f"GreaterThanOrEqual({column}," in pushed_filters
    assert "note" not in plan


def test_upsert_rewrites_only_affected_partitions_and_is_idempotent(spark, tmp_path):
    schema = "id int, part string, value int"
    target = f"{tmp_path}/table"
    existing_df = create_local_df(
        spark, [(1, "a", 0), (2, "b", 0), (3, "b", 0), (4, None, 0)], schema
    )
    updates_df = create_local_df(
        spark, [(3, "b", 1), (5, None, 1), (6, "007", 1)], schema
    )
    write_atomically(existing_df, target, ["part"])
    # Corrupt the unaffected partition's file to verify that it is never read.
    [unaffected_file] = tmp_path.glob("table/part=a/*.parquet")
    original_bytes = unaffected_file.read_bytes()
    unaffected_file.write_bytes(b"spoiled")

    for _ in range(2):
        affected_partitions = replace_partitions(updates_df, target, "id", ["part"])
    assert unaffected_file.read_bytes() == b"spoiled"
    unaffected_file.write_bytes(original_bytes)
    assert_same_rows(affected_partitions, [("b",), ("007",), (None,)])
    assert_same_rows(
        read_back(existing_df, target), existing_df.filter("id != 3").union(updates_df)
    )


class TestVersionedTable:
    COLUMNS = "id int, version int"

    @pytest.fixture
    def table(self, spark, tmp_path):
        table = VersionedTable(
            spark, f"{tmp_path}/table", self.COLUMNS, by_id_runs("id", 10)
        )
        self.upsert(table, (1, 1), (2, 5), (11, 1))
        return table

    def upsert(self, table, *rows):
        table.upsert(
            create_local_df(table.spark, rows, self.COLUMNS), "id", [F.desc("version")]
        )

    def test_upsert_writes_only_affected_partitions_and_preserves_snapshots(
        self, spark, table
    ):
        snapshot_df = table.read()
        self.upsert(table, (1, 2), (2, 2))
        assert_same_rows(
            VersionedTable.open(spark, table.folder).read(), [(1, 2), (2, 5), (11, 1)]
        )
        assert_same_rows(snapshot_df, [(1, 1), (2, 5), (11, 1)])
        assert table.superseded_folders() == [f"{table.folder}/v0000000000/part_no=0"]
        self.upsert(table, (12, 1))
        assert table.superseded_folders() == [f"{table.folder}/v0000000000"]

    def test_can_delete_all_rows_in_partition(self, spark, table):
        keys_df = create_local_df(spark, [(11,)], "id int")
        table.replace_matching(keys_df, create_local_df(spark, [], self.COLUMNS))
        assert to_sorted_rows(table.read()) == [(1, 1), (2, 5)]

    def test_rejects_rows_outside_replaced_partitions(self, spark, table):
        with pytest.raises(ValueError, match="not being replaced"):
            table.replace([0], create_local_df(spark, [(12, 1)], self.COLUMNS))
        assert table.read().count() == 3

    def test_rejects_partitioning_change(self, spark, table):
        with pytest.raises(ValueError, match="is partitioned by"):
            VersionedTable(
                spark, table.folder, self.COLUMNS, by_id_runs("id", 5)
            ).read()
