"""Export tables to CSV and verify that the round trip is lossless."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairnway.functions.clock import in_year
from cairnway.functions.values import null_if_non_finite, null_if_empty
from cairnway.operators.compare import require_same_rows
from cairnway.plans.tables import load
from cairnway.session import repartition_if_small, new_scratch_path
from cairnway.sources.convert import Conversion, convert
from cairnway.sources.csv_files import csv_scan, csv_sink
from cairnway.sources.parquet import read_back

PARITY_YEAR = 1998


def orders_csv_totals(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Export orders to CSV, convert them to Parquet, and aggregate the Parquet copy by status."""
    target = target or new_scratch_path(spark, "orders")
    orders = _CsvExport(load(spark, data_dir, "orders"), target).converted()
    price_cents = F.round(null_if_non_finite(F.col("o_totalprice")) * 100).cast(
        "bigint"
    )
    return orders.groupBy(
        null_if_empty(F.col("o_orderstatus")).alias("o_orderstatus")
    ).agg(F.count("*").alias("n_orders"), F.sum(price_cents).alias("total_cents"))


def documents_through_csv(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Round-trip documents through CSV to Parquet, raising if the copy differs from the source."""
    target = target or new_scratch_path(spark, "documents")
    documents = load(spark, data_dir, "documents")
    round_tripped = _CsvExport(documents, target).converted()
    require_same_rows(documents, round_tripped)
    return round_tripped


def events_through_csv(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Export events to CSV and read them back, preserving microseconds, doubles and JSON."""
    target = target or new_scratch_path(spark, "events")
    return _CsvExport(load(spark, data_dir, "events"), target).scanned()


def csv_parquet_parity(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Compute one year's revenue per return flag from both a CSV export and its Parquet copy."""
    target = target or new_scratch_path(spark, "lineitem")
    export = _CsvExport(load(spark, data_dir, "lineitem"), target)
    csv_df = export.scanned()
    parquet_df = export.converted()
    revenue = null_if_non_finite(F.col("l_extendedprice")) * (
        1 - null_if_non_finite(F.col("l_discount"))
    )
    return (
        csv_df.withColumn("file_format", F.lit("csv"))
        .union(parquet_df.withColumn("file_format", F.lit("parquet")))
        .filter(in_year(F.col("l_shipdate"), PARITY_YEAR))
        .groupBy(
            "file_format", null_if_empty(F.col("l_returnflag")).alias("l_returnflag")
        )
        .agg(F.count("*").alias("n_lines"), F.sum(revenue).alias("revenue"))
    )


class _CsvExport:
    """A CSV export of a DataFrame, written to ``<target>/csv`` on construction."""

    def __init__(self, table: DataFrame, target: str):
        self._table = table
        self._csv = f"{target}/csv"
        self._parquet = f"{target}/parquet"
        self._options = csv_sink(repartition_if_small(table), self._csv)

    def scanned(self) -> DataFrame:
        return csv_scan(
            self._table.sparkSession, self._csv, self._table.schema, **self._options
        )

    def converted(self) -> DataFrame:
        """Convert the CSV files to Parquet at ``<target>/parquet`` and read the result."""
        conversion = Conversion(
            self._csv, self._parquet, self._table.schema, read_options=self._options
        )
        convert(self._table.sparkSession, conversion)
        return read_back(self._table, self._parquet)
