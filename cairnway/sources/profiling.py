"""Profile a CSV dataset and infer its schema before conversion. Scans every record."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from cairnway.filesystem import Paths
from cairnway.functions.csv_text import parse_value
from cairnway.functions.values import null_if_empty
from cairnway.session import as_schema, create_local_df
from cairnway.sources.parsing import FIELDS, read_header_names, split_data_records
from cairnway.sources.records import read_records

# Candidate types for inference, in order of preference.
INFERRED_TYPES = {
    "integer": LongType(),
    "double": DoubleType(),
    "boolean": BooleanType(),
    "date": DateType(),
    "timestamp": TimestampNTZType(),
}


def infer_types(spark: SparkSession, paths: Paths, delimiter: str = ",") -> DataFrame:
    """Return ``column_no`` (1-based), ``column_name`` and ``inferred_type`` per header column.

    Uses the first of ``INFERRED_TYPES`` that parses every value in the column, or ``string`` if
    none does or the column is empty. Records with the wrong field count are ignored.
    """
    records = read_records(spark, paths, delimiter=delimiter)
    column_names = read_header_names(records, delimiter)
    first_matching_type = F.coalesce(
        *(
            F.when(_can_parse_as(data_type), name)
            for name, data_type in INFERRED_TYPES.items()
        ),
        F.lit("string"),
    )
    # Only integers parse as two candidate types, so the only widening is integer to double.
    observed_types = F.sort_array(F.collect_list("kind"))
    common_type = F.when(F.size(observed_types) == 1, observed_types[0]).when(
        observed_types == F.lit(["double", "integer"]), "double"
    )
    types_df = (
        _explode_fields(records, column_names, delimiter)
        .select(
            "column_no",
            F.when(F.col("text").isNotNull(), first_matching_type).alias("kind"),
        )
        .distinct()
        .groupBy("column_no")
        .agg(common_type.alias("inferred_type"))
    )
    return _join_to_columns(column_names, types_df).fillna({"inferred_type": "string"})


def infer_schema(spark: SparkSession, paths: Paths, delimiter: str = ",") -> StructType:
    """Return the result of :func:`infer_types` as a schema for conversion.

    Review it before use: codes with leading zeros are inferred as numeric.
    """
    return StructType(
        [
            StructField(name, INFERRED_TYPES.get(type_name, StringType()))
            for _, name, type_name in sorted(
                infer_types(spark, paths, delimiter).collect()
            )
        ]
    )


def profile_columns(
    spark: SparkSession, paths: Paths, schema: StructType | str, delimiter: str = ","
) -> DataFrame:
    """Profile each ``column_name`` in ``schema``, ignoring records with the wrong field count.

    Reports ``n_null`` (empty fields), ``n_bad`` (values that fail to parse as the column's type),
    ``n_distinct`` (distinct raw values) and ``max_chars`` (maximum length).
    """
    schema = as_schema(schema)
    is_invalid = F.coalesce(
        *(
            F.when(F.col("column_no") == column_no, ~_can_parse_as(column.dataType))
            for column_no, column in enumerate(schema, start=1)
        )
    )
    is_null = F.col("text").isNull()
    profile_df = (
        _explode_fields(
            read_records(spark, paths, delimiter=delimiter), schema.names, delimiter
        )
        .groupBy("column_no", "text")
        .count()
        .groupBy("column_no")
        .agg(
            F.sum(F.when(is_null, F.col("count"))).alias("n_null"),
            F.sum(F.when(~is_null & is_invalid, F.col("count"))).alias("n_bad"),
            F.count("text").alias("n_distinct"),
            F.max(F.length("text")).alias("max_chars"),
        )
    )
    count_cols = ["n_null", "n_bad", "n_distinct"]
    return (
        _join_to_columns(schema.names, profile_df)
        .drop("column_no")
        .fillna(0, count_cols)
    )


def _explode_fields(
    records: DataFrame, column_names: list[str], delimiter: str
) -> DataFrame:
    """Explode records with the expected field count into ``(column_no, text)`` rows."""
    complete_fields = F.when(F.size(FIELDS) == len(column_names), F.col(FIELDS))
    return (
        split_data_records(records, column_names, delimiter)
        .select(F.posexplode(complete_fields).alias("index", "field"))
        .select(F.col("index") + 1, null_if_empty(F.col("field")))
        .toDF("column_no", "text")
    )


def _can_parse_as(data_type: DataType) -> Column:
    return parse_value(F.col("text"), data_type).isNotNull()


def _join_to_columns(column_names: list[str], stats_df: DataFrame) -> DataFrame:
    numbered_names = enumerate(column_names, start=1)
    columns_df = create_local_df(
        stats_df.sparkSession, numbered_names, "column_no int, column_name string"
    )
    return columns_df.join(stats_df, "column_no", "left")
