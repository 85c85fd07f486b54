"""Validate and ingest the small CSV files of labelled points uploaded by field teams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cairnway.plans.tables import load
from cairnway.session import as_schema, new_scratch_path
from cairnway.sources.uploads import check_headers, gather_by_header

POINT_SCHEMA = "point_id bigint, label string, lat double, lon double"


def upload_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate upload headers so reordered or missing columns cannot silently misalign values."""
    return check_headers(
        load(spark, data_dir, "upload_files"), as_schema(POINT_SCHEMA).names
    )


def uploaded_points(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Ingest all uploads into ``<target>/points``, writing bad records to ``<target>/rejects``."""
    target = target or new_scratch_path(spark, "uploads")
    files = load(spark, data_dir, "upload_files")
    return gather_by_header(
        files, POINT_SCHEMA, f"{target}/points", f"{target}/rejects"
    )
