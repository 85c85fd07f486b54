"""Ingest many small, manually created CSV files with varying delimiters and column orders.

The input DataFrame has one row per file: ``file_path``, ``field_delimiter`` and ``file_text``.
Header names are trimmed and lowercased before comparison. No shuffle is required.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cairnway import filesystem
from cairnway.functions.csv_text import (
    first_line,
    first_record,
    split_fields,
    split_records,
)
from cairnway.functions.values import column_named, tidy_label
from cairnway.session import as_schema
from cairnway.sources.parquet import parquet_sink, read_back
from cairnway.sources.parsing import FIELDS, parse_fields, sorted_out
from cairnway.sources.records import FILE, RECORD_POSITION, TEXT


def check_headers(files_df: DataFrame, expected_names: Sequence[str]) -> DataFrame:
    """Return a header ``status`` per ``file_path``: ``ok``, ``reordered``, ``mismatch`` or ``empty``.

    ``n_missing`` counts the expected names that are absent, and ``n_extra`` counts unexpected or
    duplicate header fields.
    """
    expected_header = F.lit([name.lower() for name in expected_names])
    header = F.col("_header")
    n_matched = F.size(F.array_intersect(expected_header, header))
    status = (
        F.when(F.size(header) == 0, "empty")
        .when(header == expected_header, "ok")
        .when(F.col("n_missing") + F.col("n_extra") == 0, "reordered")
        .otherwise("mismatch")
    )
    return (
        files_df.withColumn(
            "_header",
            F.coalesce(_parse_header_names(first_line(F.col("file_text"))), F.array()),
        )
        .withColumns(
            {
                "n_missing": len(expected_names) - n_matched,
                "n_extra": F.size(header) - n_matched,
            }
        )
        .select("file_path", status.alias("status"), "n_missing", "n_extra")
    )


def gather_by_header(
    files_df: DataFrame, schema: StructType | str, target_path: str, rejects_path: str
) -> DataFrame:
    """Write the records of all files to a single Parquet table, and return that table.

    Each column of ``schema`` maps to the first header field with that name, or is null if the file
    has no such field. Records whose field count differs from the header's, or that contain an
    unparseable value, are written to ``rejects_path``.
    """
    spark, schema = files_df.sparkSession, as_schema(schema)
    indexes = {
        f"_index{i}": (F.array_position("_header", name.lower()) - 1).cast("int")
        for i, name in enumerate(schema.names)
    }
    text = F.col("file_text")
    delimiter = F.col("field_delimiter")
    fields = (
        files_df.withColumn(
            "_header", _parse_header_names(first_record(text, delimiter))
        )
        .withColumns(
            {**indexes, "_n_fields": F.size("_header"), FILE: F.col("file_path")}
        )
        .select(
            "*",
            F.posexplode(split_records(text, delimiter)).alias(RECORD_POSITION, TEXT),
        )
        .filter(F.col(RECORD_POSITION) > 0)
        .withColumn(FIELDS, split_fields(F.col(TEXT), delimiter))
    )
    parsed = parse_fields(fields, schema, list(map(F.col, indexes)), F.col("_n_fields"))
    with (
        filesystem.staged(spark, target_path) as staging_path,
        filesystem.staged(spark, rejects_path) as rejects_staging_path,
        sorted_out(parsed) as (valid_df, rejects_df),
    ):
        output_df = valid_df.select(
            F.col(FILE).alias("file_path"), *map(column_named, schema.names)
        )
        parquet_sink(output_df, staging_path)
        parquet_sink(rejects_df, rejects_staging_path)
    return read_back(output_df, target_path)


def _parse_header_names(header: Column) -> Column:
    return F.transform(split_fields(header, F.col("field_delimiter")), tidy_label)
