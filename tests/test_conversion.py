"""Tests that CSV-to-Parquet conversion never loses records or publishes partial output."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.errors import AnalysisException

from cairnway.plans import datasets
from cairnway.session import as_schema
from cairnway.sources import parsing
from cairnway.sources.convert import (
    Conversion,
    convert,
    convert_datasets,
    convert_datasets_strict,
    csv_to_parquet,
)
from cairnway.sources.errors import MalformedCsvError
from cairnway.sources.records import read_records
from tests.support import (
    assert_same_rows,
    get_file_mtimes,
    physical_plan,
    to_sorted_rows,
    settings,
    write_files,
)

SCHEMA = "id bigint, name string, amount double"
HEADER = "id,name,amount\n"
VALID_CSV = (
    HEADER + '1, plain ,1.5\n2,"a,b\nc",2.5\n3,"say ""hi""",3.5\n4,Αθήνα,\n8,"",8.5\n'
)
VALID_ROWS = [
    *[(1, " plain ", 1.5), (2, "a,b\nc", 2.5), (3, 'say "hi"', 3.5)],
    *[(4, "Αθήνα", None), (8, None, 8.5)],
]
# Synthetic malformed records, each with its expected rejection reason and column.
MALFORMED_RECORDS = [
    ('5,"two\nlines",abc', "bad_value", "amount"),
    ("x,short", "too_few_fields", None),
    ("7,long,7.5,", "too_many_fields", None),
    (HEADER.strip(), "bad_value", "id"),
]
CSV_WITH_ERRORS = VALID_CSV + "\n".join(text for text, _, _ in MALFORMED_RECORDS)


def _create_conversion_job(base_dir, text, **overrides):
    source = write_files(base_dir / "raw", {"2024/a.csv": text})
    return Conversion(
        source, f"{base_dir}/table", **{"schema": SCHEMA, "root": source, **overrides}
    )


@pytest.mark.usefixtures("either_reader")
def test_every_record_is_either_written_or_rejected(spark, tmp_path):
    job = _create_conversion_job(
        tmp_path, CSV_WITH_ERRORS, rejects=f"{tmp_path}/rejects"
    )
    assert convert(spark, job) == (9, 5, 4)
    assert_same_rows(job.read_table(spark), VALID_ROWS)
    assert_same_rows(
        job.read_rejects(spark),
        [("2024/a.csv", *record) for record in MALFORMED_RECORDS],
    )


@pytest.mark.parametrize("read_options", [None, {"multiLine": True}])
@pytest.mark.parametrize(
    "text, rejects", [(CSV_WITH_ERRORS, None), ("id,amount,name\n1,2,3\n", "rejects")]
)
def test_failed_conversion_publishes_no_output(
    spark, tmp_path, text, rejects, read_options
):
    job = _create_conversion_job(
        tmp_path,
        text,
        rejects=rejects and f"{tmp_path}/rejects",
        read_options=read_options,
    )
    with pytest.raises(MalformedCsvError):
        convert(spark, job)
    assert [path.name for path in tmp_path.glob("[!_]*")] == ["raw"]


@pytest.mark.parametrize("block_bytes", [2**27, 1_000])
@pytest.mark.parametrize("marked", [[10], [10, 900]])
def test_quotes_inside_unquoted_fields_are_literal(
    spark, tmp_path, marked, block_bytes
):
    rows = [(n, '5" pipe' if n in marked else "pipe", 1.0) for n in range(1_000)]
    text = HEADER + "".join(f"{n},{name},1\n" for n, name, _ in rows)
    job = _create_conversion_job(tmp_path, text, rejects=f"{tmp_path}/rejects")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": block_bytes}):
        assert convert(spark, job) == (1_000, 1_000, 0)
    assert_same_rows(job.read_table(spark), rows)


@pytest.mark.parametrize("rejects", [None, "rejects"])
def test_row_count_audit_detects_record_dropped_by_parser(
    spark, tmp_path, monkeypatch, rejects
):
    original_parse = parsing.parse_records
    monkeypatch.setattr(
        parsing, "parse_records", lambda *args: original_parse(*args).filter("id != 3")
    )
    with pytest.raises(RuntimeError, match="rows_read=5, rows_written=4"):
        convert(
            spark,
            _create_conversion_job(
                tmp_path, VALID_CSV, rejects=rejects and f"{tmp_path}/rejects"
            ),
        )
    assert [path.name for path in tmp_path.iterdir()] == ["raw"]


def test_splitting_rejects_reads_source_once_without_caching(spark, tmp_path):
    records_df = read_records(spark, write_files(tmp_path, {"a.csv": CSV_WITH_ERRORS}))
    with parsing.sorted_out(
        parsing.parse_records(records_df, as_schema(SCHEMA))
    ) as split_dfs:
        for plan in map(physical_plan, split_dfs):
            assert "Scan parquet" in plan
            assert "Scan text" not in plan and "InMemoryTable" not in plan


@pytest.mark.usefixtures("either_reader")
def test_supports_hadoop_viewfs_paths(spark, tmp_path):
    mount = tmp_path.name.replace("_", "")
    link_key = f"fs.viewfs.mounttable.{mount}.link./data"
    spark.sparkContext._jsc.hadoopConfiguration().set(link_key, tmp_path.as_uri())
    write_files(tmp_path / "raw", {"2024/a.csv": CSV_WITH_ERRORS})
    raw_path, table_path, rejects_path = (
        f"viewfs://{mount}/data/{name}" for name in ("raw", "table", "rejects")
    )
    job = Conversion(raw_path, table_path, SCHEMA, rejects_path, root=raw_path)
    assert convert(spark, job) == (9, 5, 4)
    assert_same_rows(
        job.read_rejects(spark),
        [("2024/a.csv", *record) for record in MALFORMED_RECORDS],
    )


def test_does_not_overwrite_existing_table(spark, tmp_path):
    job = _create_conversion_job(tmp_path, VALID_CSV)
    convert(spark, job)
    original_mtimes = get_file_mtimes(tmp_path)
    with pytest.raises(FileExistsError):
        convert(spark, job)
    assert get_file_mtimes(tmp_path) == original_mtimes


def test_columns_default_to_string_without_schema(spark, tmp_path):
    source = write_files(
        tmp_path / "raw", {"a.csv": "Zip Code|`odd.name`\n00501|1.50\n"}
    )
    counts_df = csv_to_parquet(
        spark, f"file://{source}", f"file://{tmp_path}/table", delimiter="|"
    )
    assert to_sorted_rows(counts_df) == [(1, 1, 0)]
    written_row = spark.read.parquet(f"{tmp_path}/table").first()
    assert written_row.asDict() == {"Zip Code": "00501", "`odd.name`": "1.50"}


def test_custom_date_format_uses_spark_reader_and_writes_partitions(spark, tmp_path):
    job = _create_conversion_job(
        tmp_path,
        "id,day\n1,31/01/2024\n2,2024-01-31\n",
        schema="id int, day date",
        rejects=f"{tmp_path}/rejects",
        read_options={"dateFormat": "dd/MM/yyyy"},
        write_options={"partition_by": ["day"], "compression": "zstd"},
    )
    assert convert(spark, job) == (2, 1, 1)
    assert to_sorted_rows(job.read_table(spark)) == [(1, date(2024, 1, 31))]
    assert to_sorted_rows(job.read_rejects(spark)) == [
        ("2024/a.csv", "2,2024-01-31", "malformed", None)
    ]
    assert list(tmp_path.glob("table/day=2024-01-31/*.zstd.parquet"))


def test_empty_datasets_produce_table_and_report_row(spark, tmp_path):
    jobs = {
        "dirty": _create_conversion_job(
            tmp_path / "1", CSV_WITH_ERRORS, rejects=f"{tmp_path}/rejects"
        ),
        "header only": _create_conversion_job(tmp_path / "2", HEADER),
        "no files": Conversion(
            write_files(tmp_path / "3", {}), f"{tmp_path}/table", SCHEMA
        ),
    }
    expected = [("dirty", 9, 5, 4), ("header only", 0, 0, 0), ("no files", 0, 0, 0)]
    assert to_sorted_rows(convert_datasets(spark, jobs)) == expected
    assert spark.read.parquet(f"{tmp_path}/table").columns == ["id", "name", "amount"]


def test_error_lists_datasets_already_written(spark, tmp_path):
    jobs = {
        "a": _create_conversion_job(tmp_path / "a", VALID_CSV),
        "b": _create_conversion_job(tmp_path / "b", CSV_WITH_ERRORS),
    }
    with pytest.raises(MalformedCsvError, match=r"already written: \['a'\]"):
        convert_datasets(spark, jobs)


def test_strict_mode_stops_at_first_malformed_dataset(spark, tmp_path):
    texts = {"a": VALID_CSV, "b": VALID_CSV + "9,last column,bad\n", "c": VALID_CSV}
    jobs = {
        name: _create_conversion_job(tmp_path / name, text)
        for name, text in texts.items()
    }
    report_df = convert_datasets_strict(spark, jobs)
    assert to_sorted_rows(report_df) == [
        ("a", "written", 5),
        ("b", "failed", 0),
        ("c", "skipped", 0),
    ]
    assert list(tmp_path.glob("*/table")) == [tmp_path / "a" / "table"]


def test_strict_mode_propagates_non_data_errors(spark, tmp_path):
    missing_source_job = Conversion(f"{tmp_path}/nowhere", f"{tmp_path}/table", SCHEMA)
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        convert_datasets_strict(spark, {"a": missing_source_job})
    invalid_partition_job = _create_conversion_job(
        tmp_path, VALID_CSV, write_options={"partition_by": ["nmae"]}
    )
    with pytest.raises(AnalysisException, match="nmae"):
        convert_datasets_strict(spark, {"a": invalid_partition_job})


def test_site_report_measures_distance_to_nearest_site_with_matching_code(
    spark, tmp_path
):
    def build_csv(dataset, *records):
        return "\n".join(
            [",".join(as_schema(datasets.CSV_SCHEMAS[dataset]).names), *records]
        )

    dated_report = "1,007,2023-05-01 10:00:00,,,0,11,,"
    reports = [
        dated_report,
        dated_report,
        "2,007,2023-05-01 10:00:00,,,0,20,,",
        "3,007,,,,0,10,,",
    ]
    excluded_reports = [
        "4,7,,,,0,10,,",
        "5,,,,,0,10,,",
        "6,007,,,,0,0,,",
        "7,007,,,,north,10,,",
    ]
    sites = ["007,A,0,10,", "007,A,0,10,", "007,B,0,20,", ",C,0,10,", "007,D,NaN,11,"]
    files = {
        "reports/a.csv": build_csv("reports", *reports, *excluded_reports),
        "sites/a.csv": build_csv("sites", *sites),
    }
    report_df = datasets.site_report(
        spark, write_files(tmp_path / "raw", files), f"{tmp_path}/out"
    )
    expected = [
        ("007", 2023, 3, 0.0, 74212.994, 111319.491),
        ("007", None, 1, 0.0, 0.0, 0.0),
    ]
    assert_same_rows(report_df, expected, tolerance=1e-3)
    assert spark.read.parquet(f"{tmp_path}/out/rejects/reports").count() == 1
