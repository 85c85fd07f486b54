"""Parse CSV files into typed columns and validate each record.

A *parsed* DataFrame has the schema's columns plus ``FILE``, ``TEXT``, ``REASON`` and
``BAD_COLUMN``. The last two are null for valid records.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from cairnway.filesystem import Paths, temporary_folder
from cairnway.functions.csv_text import split_fields, parse_value
from cairnway.functions.values import column_named, null_if_empty
from cairnway.session import get_shared_dir
from cairnway.sources.csv_files import csv_scan, relative_file_path
from cairnway.sources.errors import fail_as_malformed, malformed_as_error
from cairnway.sources.parquet import parquet_sink, read_back
from cairnway.sources.records import FILE, RECORD_POSITION, TEXT, read_records

FIELDS = "_fields"
REASON = "_reason"
BAD_COLUMN = "_bad_column"

_REJECT_COLUMNS = ("file_path", "record_text", "reason", "bad_column")
REJECTS_SCHEMA = StructType(
    [StructField(name, StringType()) for name in _REJECT_COLUMNS]
)


def read_header_names(records: DataFrame, delimiter: str = ",") -> list[str]:
    """Return the header names of an arbitrary file, or an empty list if there is no header."""
    header_row = (
        records.filter(F.col(RECORD_POSITION) == 0).select(_fields(delimiter)).head()
    )
    return header_row[0] if header_row else []


def split_data_records(
    records: DataFrame, column_names: Sequence[str], delimiter: str = ","
) -> DataFrame:
    """Drop headers and add ``FIELDS``. A header other than ``column_names`` fails the job."""
    fields = _fields(delimiter)
    error_message = F.concat(
        F.lit(f"the header should be {delimiter.join(column_names)} but is "),
        F.col(TEXT),
    )
    is_data = (
        F.when(F.col(RECORD_POSITION) > 0, True)
        .when(fields == F.lit(list(column_names)), False)
        .otherwise(fail_as_malformed(F.col(FILE), error_message))
    )
    return records.filter(is_data).withColumn(FIELDS, fields)


def scan_as_text(
    spark: SparkSession, paths: Paths, root: str | None = None, delimiter: str = ","
) -> DataFrame:
    """Read CSV files as ``file_path`` and one string column for each name in their header.

    Missing fields are null, and extra fields are dropped.
    """
    records = read_records(spark, paths, root, delimiter)
    column_names = read_header_names(records, delimiter)
    return split_data_records(records, column_names, delimiter).select(
        F.col(FILE).alias("file_path"),
        *(
            null_if_empty(F.get(FIELDS, index)).alias(name)
            for index, name in enumerate(column_names)
        ),
    )


def parse_records(
    records: DataFrame, schema: StructType, delimiter: str = ","
) -> DataFrame:
    """Parse records, mapping fields to ``schema`` by position. Preserves ``RECORD_POSITION``."""
    fields = split_data_records(records, schema.names, delimiter)
    indexes = [F.lit(index) for index in range(len(schema))]
    return parse_fields(fields, schema, indexes, F.lit(len(schema)))


def parse_fields(
    fields: DataFrame, schema: StructType, indexes: Sequence[Column], n_expected: Column
) -> DataFrame:
    """Parse split records, taking each column of ``schema`` from the field at its index."""
    raw_cols = [f"_field{i}" for i in range(len(schema))]
    raw_values = {
        raw_col: null_if_empty(F.get(FIELDS, index))
        for raw_col, index in zip(raw_cols, indexes)
    }
    typed_values = {
        column.name: parse_value(F.col(raw_col), column.dataType)
        for column, raw_col in zip(schema, raw_cols)
    }
    parse_failures = [
        F.when(F.col(raw_col).isNotNull() & column_named(name).isNull(), name)
        for name, raw_col in zip(schema.names, raw_cols)
    ]
    field_count_diff = F.col("_surplus")
    reason = (
        F.when(field_count_diff < 0, "too_few_fields")
        .when(field_count_diff > 0, "too_many_fields")
        .when(F.col(BAD_COLUMN).isNotNull(), "bad_value")
    )
    return (
        fields.withColumns({**raw_values, "_surplus": F.size(FIELDS) - n_expected})
        .withColumns(typed_values)
        .withColumn(
            BAD_COLUMN, F.when(field_count_diff == 0, F.coalesce(*parse_failures))
        )
        .select(
            *map(column_named, typed_values),
            FILE,
            RECORD_POSITION,
            reason.alias(REASON),
            BAD_COLUMN,
            TEXT,
        )
    )


def parse_with_options(
    spark: SparkSession,
    paths: Paths,
    schema: StructType,
    options: Mapping[str, object],
    root: str | None = None,
) -> DataFrame:
    """Parse with Spark's CSV reader, which supports more formats but gives no reject details."""
    permissive_options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": TEXT}
    read_schema = StructType([*schema, StructField(TEXT, StringType())])
    return csv_scan(
        spark, paths, read_schema, **{**options, **permissive_options}
    ).withColumns(
        {
            FILE: relative_file_path(spark, F.col("_metadata.file_path"), root),
            REASON: F.when(F.col(TEXT).isNotNull(), "malformed"),
            BAD_COLUMN: F.lit(None).cast("string"),
        }
    )


def reject_null(parsed: DataFrame, column_name: str) -> DataFrame:
    """Mark otherwise valid records as rejected where ``column_name`` is null."""
    is_missing = F.col(REASON).isNull() & column_named(column_name).isNull()
    return parsed.withColumns(
        {
            REASON: F.when(is_missing, "missing_value").otherwise(F.col(REASON)),
            BAD_COLUMN: F.when(is_missing, column_name).otherwise(F.col(BAD_COLUMN)),
        }
    )


@contextmanager
def sorted_out(parsed: DataFrame) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield the valid and rejected records, scanning the source files only once.

    The result is staged as Parquet in the shared directory, so nothing is cached on the executors.
    """
    spark = parsed.sparkSession
    is_rejected = F.col(REASON).isNotNull()
    with malformed_as_error(), temporary_folder(
        spark, get_shared_dir(spark), "parsed"
    ) as temp_dir:
        parquet_sink(
            parsed.withColumn(TEXT, F.when(is_rejected, F.col(TEXT))),
            f"{temp_dir}/records",
        )
        staged_df = read_back(parsed, f"{temp_dir}/records")
        yield (
            staged_df.filter(~is_rejected).drop(REASON, BAD_COLUMN, TEXT),
            staged_df.filter(is_rejected)
            .select(FILE, TEXT, REASON, BAD_COLUMN)
            .toDF(*_REJECT_COLUMNS),
        )


def require_well_formed(parsed: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Select ``column_names``, failing the job on the first malformed record."""
    error_message = F.concat_ws(" in column ", REASON, BAD_COLUMN)
    error_expr = fail_as_malformed(
        F.col(FILE), F.concat(error_message, F.lit(": "), F.col(TEXT))
    )
    # Avoid a filter here: predicate pushdown would evaluate all the parsing expressions again.
    validated_col = F.when(
        F.col(REASON).isNull(), column_named(column_names[0])
    ).otherwise(error_expr)
    return parsed.select(
        validated_col.alias(column_names[0]), *map(column_named, column_names[1:])
    )


def _fields(delimiter: str) -> Column:
    return split_fields(F.col(TEXT), F.lit(delimiter))
