"""Tests for splitting CSV files into records and parsing fields into typed values."""

from __future__ import annotations

import csv
import gzip
import io
import random
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, TimestampNTZType

from cairnway.functions.csv_text import parse_value
from cairnway.session import create_local_df
from cairnway.sources.csv_files import csv_scan, csv_sink, export_read_options
from cairnway.sources.errors import MalformedCsvError, malformed_as_error
from cairnway.sources.parsing import scan_as_text
from cairnway.sources.profiling import infer_schema, infer_types, profile_columns
from cairnway.sources.records import RECORD_POSITION, TEXT, read_records
from tests.support import (
    assert_same_rows,
    physical_plan,
    get_plan_metric,
    to_sorted_rows,
    settings,
    write_files,
)

# For each type: valid strings mapped to their parsed values, and strings that must be rejected.
PARSING_CASES = {
    "int": (
        {"+007": 7, "-2147483648": -(2**31)},
        ["2147483648", "1.0", " 1", "1\n", "١", "1e3"],
    ),
    "double": (
        {"1": 1.0, "-.5": -0.5, "2.E-3": 0.002},
        ["Infinity", "nan", "1d", "0x1p3", "1,5", "1e999", "-1E309", "9" * 400],
    ),
    "float": ({"1e2": 100.0}, ["1e39", "9" * 39]),
    "decimal(4,2)": (
        {"-12.5": Decimal("-12.50"), "7": Decimal(7)},
        ["1.005", "100", "1e1", "."],
    ),
    "boolean": ({"true": True, "false": False}, ["TRUE", "1", "t"]),
    "date": (
        {"2024-02-29": date(2024, 2, 29)},
        ["2023-02-29", "2024-2-1", "2024-02-01 00:00:00"],
    ),
    "timestamp_ntz": (
        {"2023-03-12 02:30:00": datetime(2023, 3, 12, 2, 30)},
        [
            "2023-03-12",
            "2023-03-12T02:30:00",
            "2023-03-12 24:00:00",
            "2023-03-12 02:30:00.5",
        ],
    ),
}


def _generate_fuzz_rows(n_rows: int) -> list[list[str]]:
    """Generate random three-field rows containing CSV special characters."""
    rng, alphabet = random.Random(3), [
        '"',
        ",",
        "\n",
        "\r\n",
        "\r",
        "\\",
        " ",
        "#",
        "a",
        "é🚧",
    ]
    return [
        [
            "".join(rng.choices(alphabet, k=rng.choice([0, 0, 1, 1, 2, 40])))
            for _ in range(3)
        ]
        for _ in range(n_rows)
    ]


@pytest.mark.usefixtures("other_time_zone")
@pytest.mark.parametrize("type_name", PARSING_CASES)
def test_parse_value_enforces_strict_format_per_type(spark, type_name):
    accepted, rejected = PARSING_CASES[type_name]
    input_df = create_local_df(
        spark, [[text] for text in [*accepted, *rejected]], "text string"
    )
    parsed_df = input_df.select(
        "text", parse_value(F.col("text"), DataType.fromDDL(type_name))
    )
    assert dict(parsed_df.collect()) == accepted | dict.fromkeys(rejected)


@pytest.mark.usefixtures("either_reader")
class TestRecords:
    @pytest.mark.parametrize(
        "end, quoting", [("\n", csv.QUOTE_ALL), ("\r\n", csv.QUOTE_MINIMAL)]
    )
    def test_reads_stdlib_csv_writer_output(self, spark, tmp_path, end, quoting):
        rows = _generate_fuzz_rows(80)
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator=end, quoting=quoting).writerows(
            [["a", "b", "c"], *rows]
        )
        result_df = scan_as_text(
            spark, write_files(tmp_path, {"x.csv": buffer.getvalue()})
        )
        assert_same_rows(
            result_df.drop("file_path"),
            [[cell or None for cell in row] for row in rows],
        )

    def test_preserves_order_and_drops_bom_and_blank_lines(self, spark, tmp_path):
        records = [
            "id,note",
            *(f'{n},"{"line" + chr(10) * n}"' for n in range(40)),
            "40,last",
        ]
        input_dir = write_files(
            tmp_path, {"x.csv": "\N{BOM}\r\n" + "\n\n".join(records)}
        )
        actual = sorted(
            read_records(spark, input_dir).select(RECORD_POSITION, TEXT).collect()
        )
        assert [text for _, text in actual] == records
        assert actual[0][0] == 0 < actual[1][0]

    def test_files_directories_and_globs_return_same_rows(self, spark, tmp_path):
        files = {
            "a b/x+1%20é.csv": "code,a.b\n00501\n",
            "k=v/deep/y.csv": "code,a.b\n1.50,2,3\n",
        }
        root = write_files(
            tmp_path, {**files, "k=v/empty.csv": "", "k=v/head.csv": "code,a.b"}
        )
        expected = [("a b/x+1%20é.csv", "00501", None), ("k=v/deep/y.csv", "1.50", "2")]
        for paths in (root, f"file://{root}/*", [f"{root}/{name}" for name in files]):
            assert to_sorted_rows(scan_as_text(spark, paths, root)) == expected

    def test_rejects_non_utf8_input(self, spark, tmp_path):
        (tmp_path / "x.csv").write_bytes("town\nΑθήνα\n".encode("iso-8859-7"))
        with pytest.raises(MalformedCsvError, match="not UTF-8"), malformed_as_error():
            read_records(spark, str(tmp_path)).collect()

    @pytest.mark.usefixtures("either_size")
    def test_only_leading_quote_starts_quoted_field(self, spark, tmp_path):
        rng = random.Random(1)
        fields = ['5" pipe', 'a""', '";\n"', '"\n;"', '"""\n"""', ',"', "x"]
        records = [";".join(rng.choices(fields, k=3)) for _ in range(120)]
        input_dir = write_files(tmp_path, {"x.csv": "\n" * 50 + "\n".join(records)})
        result_df = read_records(spark, input_dir, delimiter=";").select(
            RECORD_POSITION, TEXT
        )
        assert sorted(result_df.collect()) == list(enumerate(records))

    def test_strips_only_first_bom_and_one_trailing_carriage_return(
        self, spark, tmp_path
    ):
        records = ["\N{BOM}a", *["\N{BOM}", "b\rc"] * 9, "d\r", "last"]
        input_dir = write_files(
            tmp_path, {"x.csv": "\N{BOM}" + "\r\n".join(records) + "\r"}
        )
        result_df = read_records(spark, input_dir).select(RECORD_POSITION, TEXT)
        assert sorted(result_df.collect()) == list(enumerate(records))

    @pytest.mark.parametrize(
        "end, problem", [("", "never closed"), ('"6 pipe\n', "astray")]
    )
    def test_unclosed_quote_raises_instead_of_merging_records(
        self, spark, tmp_path, end, problem
    ):
        input_dir = write_files(tmp_path, {"x.csv": 'a\n"open\n' + "1\n" * 50 + end})
        with pytest.raises(
            MalformedCsvError, match=f"x.csv.*{problem}"
        ), malformed_as_error():
            read_records(spark, input_dir).collect()

    def test_enforces_max_record_size_between_stray_quotes(
        self, spark, tmp_path, monkeypatch
    ):
        input_dir = write_files(tmp_path, {"x.csv": 'a\n"\n' + "1\n" * 50 + '"\n'})
        monkeypatch.setattr("cairnway.sources.records.MAX_RECORD_BYTES", 104)
        assert len(read_records(spark, input_dir).collect()) == 2
        monkeypatch.setattr("cairnway.sources.records.MAX_RECORD_BYTES", 103)
        with pytest.raises(MalformedCsvError, match="too long"), malformed_as_error():
            read_records(spark, input_dir).collect()

    def test_reads_compressed_files(self, spark, tmp_path):
        (tmp_path / "x.csv.gz").write_bytes(gzip.compress(b'a;b\n1;"x\ny"\n'))
        result_df = scan_as_text(spark, str(tmp_path), str(tmp_path), delimiter=";")
        assert to_sorted_rows(result_df) == [("x.csv.gz", "1", "x\ny")]


def test_rejects_hidden_data_files_but_ignores_marker_files(spark, tmp_path):
    markers = dict.fromkeys(["_SUCCESS", "x/.a.csv.tmp", "_temporary/0/_a"], "")
    input_dir = write_files(tmp_path, {"a.csv": "a\n1\n", **markers})
    assert read_records(spark, input_dir).count() == 2
    write_files(tmp_path, dict.fromkeys(["_b.csv", "_z/c.csv", "x/y/.d.csv"], "a\n2\n"))
    for paths in (input_dir, f"{input_dir}/*"):
        with pytest.raises(MalformedCsvError, match=r"_b\.csv.*_z.*x/y/\.d\.csv"):
            read_records(spark, paths)


def test_small_and_large_files_can_be_mixed(spark, tmp_path):
    input_dir = write_files(
        tmp_path, {"small.csv": "a\n1\n", "large.csv": "a\n" + "2\n" * 50}
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 20}):
        assert to_sorted_rows(scan_as_text(spark, input_dir).groupBy("a").count()) == [
            ("1", 1),
            ("2", 50),
        ]


def test_large_file_detection_does_not_read_small_files(spark, tmp_path):
    # Deliberately invalid gzip file: any attempt to decompress it would fail.
    input_dir = write_files(tmp_path, {"x.csv.gz": "not compressed at all"})
    assert "Exchange" not in physical_plan(read_records(spark, input_dir))


def test_shuffles_only_record_fragments_at_block_boundaries(spark, tmp_path):
    records = ["id,note", *(f'{n},"one\r\n{n**7}\r\n""three"""' for n in range(20_000))]
    input_dir = write_files(tmp_path, {"x.csv": "\r\n".join(records)})
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 50_000}):
        result_df = read_records(spark, input_dir).select(
            RECORD_POSITION, TEXT, F.spark_partition_id()
        )
        positions, texts, partition_ids = zip(*sorted(result_df.collect()))
    assert (list(positions), list(texts)) == (list(range(len(records))), records)
    assert len(set(partition_ids)) > 20
    assert (
        0
        < sum(get_plan_metric(result_df, "Exchange", "shuffleRecordsWritten"))
        <= 2 * len(set(partition_ids))
    )


class TestSparkCsvReader:
    def test_reads_with_string_inferred_or_explicit_schema(self, spark, tmp_path):
        input_dir = write_files(
            tmp_path, {"deep/x.csv": 'code,note\n00501,"say ""hi"""\n'}
        )
        assert to_sorted_rows(csv_scan(spark, input_dir)) == [("00501", 'say "hi"')]
        assert to_sorted_rows(csv_scan(spark, input_dir, infer=True)) == [
            (501, 'say "hi"')
        ]
        assert (
            csv_scan(spark, input_dir, "code double, note string").first().code == 501.0
        )

    def test_rejects_mismatched_column_order(self, spark, tmp_path):
        input_dir = write_files(
            tmp_path, {"a.csv": "id,x,y\n1,2,3\n", "b.csv": "id,y,x\n1,2,3\n"}
        )
        with pytest.raises(MalformedCsvError, match="header"), malformed_as_error():
            csv_scan(spark, input_dir, "id int, x int, y int").collect()

    def test_export_round_trip_preserves_all_characters(self, spark, tmp_path):
        rows = [
            *_generate_fuzz_rows(500),
            [None, "", "\\N"],
            [None] * 3,
            ["\N{BOM}", "\0", "\uffff"],
        ]
        df = create_local_df(spark, rows, "a string, b string, c string")
        output_dir = f"{tmp_path}/out"
        csv_sink(df, output_dir)
        assert_same_rows(
            csv_scan(spark, output_dir, df.schema, **export_read_options()), rows
        )

    def test_export_without_multiline_fields_is_splittable(self, spark, tmp_path):
        rows = [
            [" ".join(cell.splitlines()) for cell in row]
            for row in _generate_fuzz_rows(500)
        ]
        rows += [
            [None, "", "\\N"],
            [None] * 3,
            ["\0", "\N{BOM}", "\uffff"],
            ["a", "b", "c"],
        ]
        df = create_local_df(spark, rows, "a string, b string, c string")
        output_dir = f"{tmp_path}/out"
        read_options = csv_sink(df.coalesce(1), output_dir)
        with settings(spark, {"spark.sql.files.maxPartitionBytes": 1_000}):
            result_df = csv_scan(spark, output_dir, df.schema, **read_options)
            assert_same_rows(result_df, rows)
            assert result_df.rdd.getNumPartitions() > 9

    def test_rejects_export_that_would_lose_rows(self, spark, tmp_path):
        with pytest.raises(ValueError, match="empty line"):
            csv_sink(create_local_df(spark, [[None]], "a string"), f"{tmp_path}/out")


def test_single_outlier_widens_inferred_type(spark, tmp_path):
    header = "code,area,huge,lot,lift,day,at,mixed,remark\n"
    typical_row = "007,1,1,1,true,2024-01-01,2024-01-01 00:00:00,2024-01-01,\n"
    outlier_row = ',1.5,9223372036854775808,1/b,,,,2024-01-01 00:00:00,""\n'
    input_dir = write_files(
        tmp_path,
        {"a.csv": header + typical_row * 50, "b.csv": f"{header}{outlier_row}x,y\n"},
    )
    assert [
        row.inferred_type for row in sorted(infer_types(spark, input_dir).collect())
    ] == [
        *("integer", "double", "double", "string", "boolean", "date", "timestamp"),
        *("string", "string"),
    ]
    assert infer_schema(spark, input_dir)["at"].dataType == TimestampNTZType()


def test_profile_computes_exact_counts_from_raw_strings(spark, tmp_path):
    input_dir = write_files(
        tmp_path, {"a.csv": 'x,y,z\n1.0,🚧a,\n1.00,"🚧a",""\nbad,,\nbad,A,\n1,2\n'}
    )
    profile_df = profile_columns(spark, input_dir, "x double, y string, z date")
    assert to_sorted_rows(profile_df) == [
        ("x", 0, 2, 3, 4),
        ("y", 1, 0, 2, 2),
        ("z", 4, 0, 0, None),
    ]


def test_profile_lists_columns_without_input_files(spark, tmp_path):
    assert to_sorted_rows(profile_columns(spark, str(tmp_path), "x int")) == [
        ("x", 0, 0, 0, None)
    ]
