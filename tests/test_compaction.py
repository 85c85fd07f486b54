"""Tests that compaction rewrites a table's files but preserves its rows, even if interrupted."""

from __future__ import annotations

from collections import Counter

import pyarrow.parquet as pq
import pytest

from cairnway.jobs import convert
from cairnway.sources import compaction
from cairnway.sources.compaction import compact_table
from cairnway.sources.parquet import read_back
from tests.support import assert_same_rows, crash_at_rename, get_file_mtimes


@pytest.fixture
def rows(spark):
    return spark.range(0, 60, 1, 6).selectExpr(
        "id % 7 as id",
        "elt(int(id % 3) + 1, '', ' É ', null) as note",
        "map('x', double('NaN')) as extra",
        "case when id = 0 then 'done' when id % 3 > 0 then 'a/b [c]+%' end as part",
    )


@pytest.fixture
def table(rows, tmp_path):
    rows.write.partitionBy("part").parquet(f"{tmp_path}/table")
    return tmp_path / "table"


def _count_files_by_row_count(table_dir):
    return Counter(
        pq.read_metadata(path).num_rows for path in table_dir.rglob("*.parquet")
    )


def test_minimises_files_per_partition_and_skips_compacted_partitions(
    spark, rows, table
):
    skipped_mtimes = get_file_mtimes(table / "part=done")
    assert len(compact_table(spark, str(table), rows_per_file=15)) == 2
    assert _count_files_by_row_count(table) == {15: 3, 10: 1, 4: 1, 1: 1}
    assert_same_rows(read_back(rows, str(table)).drop("extra"), rows.drop("extra"))

    compacted_mtimes = get_file_mtimes(table)
    assert compact_table(spark, str(table), rows_per_file=15) == []
    assert (
        skipped_mtimes.items()
        < compacted_mtimes.items()
        == get_file_mtimes(table).items()
    )


@pytest.mark.parametrize("n_renames", range(6))
def test_rerun_after_crash_and_append_does_not_lose_or_duplicate_rows(
    spark, rows, table, n_renames
):
    with crash_at_rename(n_renames), pytest.raises(OSError, match="crash"):
        compact_table(spark, str(table))
    rows.write.partitionBy("part").mode("append").parquet(str(table))
    compact_table(spark, str(table))
    assert _count_files_by_row_count(table) == {80: 1, 38: 1, 2: 1}


def test_failed_validation_leaves_original_files_unchanged(spark, table, monkeypatch):
    original_mtimes = get_file_mtimes(table)
    original_read = compaction._read

    def lossy_read(spark, *directories):
        return original_read(spark, *directories).filter(
            "row_no > 0 or not contains(file, '_staging')"
        )

    monkeypatch.setattr(compaction, "_read", lossy_read)
    with pytest.raises(RuntimeError, match="do not hold"):
        compact_table(spark, str(table))
    assert get_file_mtimes(table) == original_mtimes


def test_handles_unpartitioned_and_empty_tables(spark, rows, tmp_path):
    rows.write.parquet(f"{tmp_path}/flat")
    rows.limit(0).write.mode("append").parquet(f"{tmp_path}/flat")
    convert.main(["compact", f"{tmp_path}/flat"])
    assert _count_files_by_row_count(tmp_path / "flat") == {60: 1}
    rows.limit(0).write.partitionBy("part").parquet(f"{tmp_path}/empty")
    assert compact_table(spark, f"{tmp_path}/empty") == []
