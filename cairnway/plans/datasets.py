"""Schemas and ingestion jobs for the raw CSV datasets.

``raw_dir`` contains one directory per dataset; ``file_path`` in any output is relative to the
dataset's directory. Each job creates its output directories under ``target``.
"""

from __future__ import annotations

from collections.abc import Collection
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairnway.filesystem import literal_pattern
from cairnway.functions.coordinates import LAT_LON
from cairnway.functions.values import weighted_mean
from cairnway.operators.distance import (
    distance_join,
    valid_coordinates,
    weighted_positions,
)
from cairnway.operators.matching import greedy_matches
from cairnway.sources.convert import Conversion, convert_datasets
from cairnway.sources.deliveries import MergedDeliveries
from cairnway.sources.parquet import write_atomically
from cairnway.sources.profiling import infer_types

CSV_SCHEMAS = {
    "buildings": """
        building_id bigint, postal_code string, lot string, floors int, area_m2 double,
        has_lift boolean, inspected_on date, logged_at timestamp_ntz, lat double, lon double,
        remark string""",
    "reports": """
        report_id bigint, site_code string, occurred_at timestamp_ntz, updated_at timestamp_ntz,
        category string, lat double, lon double, damage decimal(12,2), note string""",
    "sites": "site_code string, site_name string, lat double, lon double, opened_on date",
}

BUILDING_MATCH_RADIUS_M = 30


def build_conversions(
    raw_dir: str, target: str, names: Collection[str] = tuple(CSV_SCHEMAS)
) -> dict[str, Conversion]:
    """Build a CSV-to-Parquet conversion config for each dataset.

    Output goes to ``<target>/<name>.parquet`` and rejected records to ``<target>/rejects/<name>``.
    """
    return {
        name: Conversion(
            source=literal_pattern(f"{raw_dir}/{name}"),
            target=f"{target}/{name}.parquet",
            schema=CSV_SCHEMAS[name],
            rejects=f"{target}/rejects/{name}",
            root=f"{raw_dir}/{name}",
        )
        for name in names
    }


def infer_dataset_types(
    spark: SparkSession, raw_dir: str, names: Collection[str]
) -> DataFrame:
    """Infer the column types of each ``dataset`` from its raw CSV values."""
    inferred_types = (
        infer_types(spark, literal_pattern(f"{raw_dir}/{name}")).select(
            F.lit(name).alias("dataset"), "*"
        )
        for name in names
    )
    return reduce(DataFrame.union, inferred_types)


def current_reports(spark: SparkSession, raw_dir: str, target: str) -> MergedDeliveries:
    """Return the merge target table that holds the latest version of each damage report."""
    root = f"{raw_dir}/reports"
    schema = CSV_SCHEMAS["reports"]
    return MergedDeliveries(spark, root, target, schema, "report_id", "updated_at")


def reconcile_buildings(addresses: DataFrame, raw_dir: str, target: str) -> DataFrame:
    """Ingest the building survey and reconcile it with the address register.

    Buildings are deduplicated to their last record, ordered by file and then by position in the
    file. The result of :func:`match_register` is written to ``<target>/reconciliation``.
    """
    spark = addresses.sparkSession
    root = f"{raw_dir}/buildings"
    key = "building_id"
    survey = MergedDeliveries(
        spark, root, f"{target}/survey", CSV_SCHEMAS["buildings"], key, key
    )
    survey.merge(literal_pattern(root))
    return write_atomically(
        match_register(survey.current(), addresses), f"{target}/reconciliation"
    )


def match_register(buildings: DataFrame, addresses: DataFrame) -> DataFrame:
    """Match buildings one-to-one with addresses within 30 m, keeping unmatched rows from both.

    ``status`` is ``matched``, ``survey_only`` or ``register_only``.
    """
    usable_dfs = (
        valid_coordinates(df, drop_origin=True) for df in (buildings, addresses)
    )
    matches = greedy_matches(
        *usable_dfs, "building_id", "address_id", BUILDING_MATCH_RADIUS_M
    )
    status = (
        F.when(F.isnull("address_id"), "survey_only")
        .when(F.isnull("building_id"), "register_only")
        .otherwise("matched")
    )
    unmatched_addresses = addresses.select("address_id").join(
        matches, "address_id", "anti"
    )
    return (
        buildings.select("building_id")
        .join(matches, "building_id", "left")
        .unionByName(unmatched_addresses, allowMissingColumns=True)
        .select("building_id", "address_id", status.alias("status"), "distance_m")
    )


def site_report(spark: SparkSession, raw_dir: str, target: str) -> DataFrame:
    """Convert reports and sites to Parquet and summarise the distances between them.

    The result of :func:`distance_to_site` is written to ``<target>/site_report``.
    """
    conversions = build_conversions(raw_dir, target, ["reports", "sites"])
    convert_datasets(spark, conversions)
    reports, sites = (
        conversion.read_table(spark) for conversion in conversions.values()
    )
    return write_atomically(distance_to_site(reports, sites), f"{target}/site_report")


def distance_to_site(reports: DataFrame, sites: DataFrame) -> DataFrame:
    """Aggregate the geodesic distance from each report to its site, by site and year.

    If several sites share a code, each report uses the nearest one.
    """
    group_cols = ["site_code", "occurred_year"]
    reports = reports.withColumn("occurred_year", F.year("occurred_at"))
    positions = weighted_positions(
        valid_coordinates(reports, drop_origin=True), LAT_LON, group_cols
    )
    sites = (
        valid_coordinates(sites, drop_origin=True)
        .select("site_code", *LAT_LON)
        .distinct()
    )
    return (
        distance_join(
            positions, sites, "site_code", LAT_LON, LAT_LON, metric="geodesic"
        )
        .groupBy(*positions.columns)
        .agg(F.min("distance_m").alias("distance_m"))
        .groupBy(*group_cols)
        .agg(
            F.sum("weight").alias("n_reports"),
            F.min("distance_m").alias("min_m"),
            weighted_mean("distance_m", "weight").alias("mean_m"),
            F.max("distance_m").alias("max_m"),
        )
    )
