"""Tests for incremental conversion, upserts and crash recovery."""

from __future__ import annotations

import pytest

from cairnway.sources.deliveries import MergedDeliveries
from cairnway.sources.incremental import IncrementalConversion
from tests.support import crash_at_rename, get_file_mtimes, to_sorted_rows, write_files

# Synthetic test data; the record "bad" is intentionally malformed.
FILES = {
    "a[1].csv": "id\n1\n1\nbad\n",
    "b/%41 é.csv": "id\n2\n",
    "c.csv": "id\n",
    "d.csv": "id\n3",
}
EXPECTED_REPORT = [
    ("a[1].csv", 2, 1),
    ("b/%41 é.csv", 1, 0),
    ("c.csv", 0, 0),
    ("d.csv", 1, 0),
]


@pytest.fixture
def conversion(spark, tmp_path):
    source_dir = write_files(tmp_path / "raw files", FILES)
    return IncrementalConversion(spark, source_dir, f"{tmp_path}/out", "id int")


def test_each_run_converts_only_unprocessed_files(conversion, tmp_path):
    assert conversion.run(files_per_batch=3, max_batches=1) == 3
    first_run_mtimes = get_file_mtimes(tmp_path / "out")
    assert conversion.run() == 1
    second_run_mtimes = get_file_mtimes(tmp_path / "out")
    assert conversion.run() == 0
    assert (
        first_run_mtimes.items()
        < second_run_mtimes.items()
        == get_file_mtimes(tmp_path / "out").items()
    )
    assert to_sorted_rows(conversion.file_report()) == EXPECTED_REPORT


@pytest.mark.parametrize("n_renames", range(5))
def test_recovers_from_crash_without_data_loss_or_duplicates(conversion, n_renames):
    with crash_at_rename(n_renames), pytest.raises(OSError, match="crash"):
        conversion.run(files_per_batch=2)
    assert conversion.table().count() == (3 if n_renames >= 3 else 0)
    conversion.run()
    assert to_sorted_rows(conversion.file_report()) == EXPECTED_REPORT


def test_empty_source_dir_produces_empty_tables(spark, tmp_path):
    source_dir = write_files(tmp_path / "raw", {})
    conversion = IncrementalConversion(spark, source_dir, f"{tmp_path}/out", "id int")
    assert conversion.run() == 0
    assert conversion.file_report().isEmpty()


UPSERT_FILES = {
    "a.csv": "id,v,note\n1,2,newest\n2,1,earlier file\n3,,no version\n,1,no key\n",
    "b.csv": "id,v,note\n1,1,older\n2,1,first in file\n2,1,\n3,0,any version\n",
    "c.csv": "id,v,note\n9000000,,alone\nbroken\n",
}
EXPECTED_MERGED_ROWS = [
    *[(1, 2, "newest", "a.csv"), (2, 1, None, "b.csv")],
    *[(3, 0, "any version", "b.csv"), (9000000, None, "alone", "c.csv")],
]


@pytest.fixture
def deliveries(spark, tmp_path):
    source_dir = write_files(tmp_path / "raw", UPSERT_FILES)
    schema = "id bigint, v int, note string"
    return MergedDeliveries(spark, source_dir, f"{tmp_path}/out", schema, "id", "v")


@pytest.mark.usefixtures("either_reader")
@pytest.mark.parametrize("order", [["a", "bc"], ["cb", "a", "ab"]])
def test_merge_is_idempotent_and_independent_of_order_and_batching(deliveries, order):
    for batch in order:
        deliveries.merge([f"{deliveries.root}/{name}.csv" for name in batch])
    assert to_sorted_rows(deliveries.current()) == EXPECTED_MERGED_ROWS
    assert to_sorted_rows(deliveries.rejects()) == [
        ("a.csv", ",1,no key", "missing_value", "id"),
        ("c.csv", "broken", "too_few_fields", None),
    ]


def test_failed_merge_preserves_existing_table(deliveries):
    deliveries.merge(f"{deliveries.root}/a.csv")
    rows_before = to_sorted_rows(deliveries.current())
    with crash_at_rename(1), pytest.raises(OSError, match="crash"):
        deliveries.merge(f"{deliveries.root}/b.csv")
    assert to_sorted_rows(deliveries.current()) == rows_before


def test_merge_supports_string_keys(spark, tmp_path):
    source_dir = write_files(
        tmp_path / "raw", {"a.csv": "code,place\n007,1\n7,1\n007,2\n"}
    )
    schema = "code string, place int"
    table = MergedDeliveries(
        spark, source_dir, f"{tmp_path}/out", schema, "code", "place"
    )
    table.merge(source_dir)
    assert to_sorted_rows(table.current()) == [("007", 2, "a.csv"), ("7", 1, "a.csv")]
