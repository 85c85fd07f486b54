"""Tests for manually created uploads with varying delimiters, line endings and column order."""

from __future__ import annotations

import csv
import io
import re

import pytest

from cairnway.plans import uploads
from cairnway.session import create_local_df
from cairnway.sources.uploads import check_headers, gather_by_header
from tests.support import assert_same_rows, to_sorted_rows, run_sql

EXPECTED_COLUMNS = ["point_id", "label", "lat", "lon"]
FILE_SCHEMA = "file_path string, field_delimiter string, file_text string"

# Synthetic test data with intentionally malformed headers and records.
FILES = [
    (
        "ok",
        ",",
        '\N{BOM}\r\n Point_ID ,"label",LAT,lon\r\n1,"a\r\nb",95,NaN\r\n\r\n2,,,',
    ),
    ("reordered", "|", 'lon|lat|label|point_id\n1|2|"x|y"|3\n1|2|z\n1|2 |z|3\n'),
    ("repeats", "\t", "lat\tlat\tother\t\n1\tbad\tx\ty\n"),
    ("one column", ";", "point_id,label,lat,lon\n1,a,2,3\n"),
    ("empty", ",", ""),
    ("blank", ",", "\N{BOM}\n\r\n"),
]


def _parse_csv_files(files):
    """Yield each file's path, normalised header and records, parsed with the stdlib CSV reader."""
    for path, delimiter, text in files:
        lines = io.StringIO(text.removeprefix("\N{BOM}"), newline="")
        header, *records = [
            row for row in csv.reader(lines, delimiter=delimiter) if row
        ] or [[]]
        yield path, [name.strip(" ").lower() for name in header], records


def _expected_header_reports(files):
    for path, header, _ in _parse_csv_files(files):
        n_matched = len(set(header) & set(EXPECTED_COLUMNS))
        status = (
            "reordered" if sorted(header) == sorted(EXPECTED_COLUMNS) else "mismatch"
        )
        status = {(): "empty", tuple(EXPECTED_COLUMNS): "ok"}.get(tuple(header), status)
        yield path, status, 4 - n_matched, len(header) - n_matched


def _expected_points(files):
    number_pattern = r"|NaN|[+-]?[\d.]+([eE][+-]?\d+)?"
    patterns = (r"\d*", r"(?s).*", number_pattern, number_pattern)
    field_types = (int, str, float, float)
    for path, header, records in _parse_csv_files(files):
        for record in (record for record in records if len(record) == len(header)):
            values = [
                record[header.index(name)] if name in header else ""
                for name in EXPECTED_COLUMNS
            ]
            if all(map(re.fullmatch, patterns, values)):
                yield path, *(
                    field_type(value) if value else None
                    for value, field_type in zip(values, field_types)
                )


def test_header_validation_handles_edge_cases(spark):
    assert to_sorted_rows(
        check_headers(create_local_df(spark, FILES, FILE_SCHEMA), EXPECTED_COLUMNS)
    ) == [
        *[("blank", "empty", 4, 0), ("empty", "empty", 4, 0), ("ok", "ok", 0, 0)],
        *[("one column", "mismatch", 4, 1), ("reordered", "reordered", 0, 0)],
        ("repeats", "mismatch", 3, 3),
    ]


def test_parses_valid_points_and_rejects_malformed_records(spark, tmp_path):
    files = create_local_df(spark, FILES, FILE_SCHEMA)
    rejects_path = f"{tmp_path}/rejects"
    points = gather_by_header(
        files, uploads.POINT_SCHEMA, f"{tmp_path}/points", rejects_path
    )
    assert_same_rows(points, _expected_points(FILES))
    assert to_sorted_rows(spark.read.parquet(rejects_path)) == [
        ("reordered", "1|2 |z|3", "bad_value", "lat"),
        ("reordered", "1|2|z", "too_few_fields", None),
    ]


@pytest.mark.parametrize("last_name", ['5" x', '"left open'])
def test_data_rows_do_not_affect_header_validation(spark, last_name):
    header = ",".join([*EXPECTED_COLUMNS, last_name])
    files = [
        ("alone", ",", header),
        ("followed", ",", f'{header}\r\n1,a,2,3,4\n2,"b",2,3,4\n'),
    ]
    actual = check_headers(create_local_df(spark, files, FILE_SCHEMA), EXPECTED_COLUMNS)
    assert to_sorted_rows(actual) == [
        ("alone", "mismatch", 0, 1),
        ("followed", "mismatch", 0, 1),
    ]


def test_quote_inside_unquoted_field_is_literal(spark, tmp_path):
    text = 'point_id;label;lat;lon\n1;5" pipe;2;3\n2;a,"b;2;3\n3;c;2;3\n'
    files = create_local_df(spark, [("a", ";", text)], FILE_SCHEMA)
    points = gather_by_header(
        files, uploads.POINT_SCHEMA, f"{tmp_path}/in", f"{tmp_path}/out"
    )
    assert to_sorted_rows(points.select("point_id", "label")) == [
        (1, '5" pipe'),
        (2, 'a,"b'),
        (3, "c"),
    ]


def test_sample_uploads_match_reference_parser(spark, sample_dir):
    files = to_sorted_rows(run_sql(sample_dir, "SELECT * FROM upload_files"))
    assert_same_rows(
        uploads.upload_headers(spark, sample_dir), _expected_header_reports(files)
    )
    assert_same_rows(
        uploads.uploaded_points(spark, sample_dir), _expected_points(files)
    )
