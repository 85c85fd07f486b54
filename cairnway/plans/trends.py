"""Incident trends by time, category and location."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cairnway.functions.values import non_negative_count, null_if_empty, tidy_label
from cairnway.operators.ranking import top_n_per_group
from cairnway.plans.tables import load

N_BUSIEST_MONTHS = 3

# Start hour of each day part; the last one wraps past midnight.
DAY_PARTS = {"morning": 6, "afternoon": 12, "evening": 18, "night": 22}


def busiest_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year's top three months by incident count, breaking ties by earliest month."""
    year = F.year("occurred_at")
    month = F.month("occurred_at")
    counts_df = (
        _load_dated_incidents(spark, data_dir)
        .groupBy(year.alias("occurred_year"), month.alias("occurred_month"))
        .agg(F.count("*").alias("n_incidents"))
    )
    order_by = [F.desc("n_incidents"), F.asc("occurred_month")]
    return top_n_per_group(
        counts_df, ["occurred_year"], order_by, N_BUSIEST_MONTHS, "busy_rank"
    )


def incidents_by_day_part(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's incident distribution by day part (UTC), for shift planning."""
    day_part = F.lit(next(reversed(DAY_PARTS)))
    for name, start_hour in DAY_PARTS.items():
        day_part = F.when(F.hour("occurred_at") >= start_hour, name).otherwise(day_part)
    category_total = F.sum("n_incidents").over(Window.partitionBy("category"))
    return (
        _load_dated_incidents(spark, data_dir, "category")
        .groupBy(
            tidy_label(F.col("category")).alias("category"), day_part.alias("day_part")
        )
        .agg(F.count("*").alias("n_incidents"))
        .withColumn("category_share", F.col("n_incidents") / category_total)
    )


def postal_code_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incidents per 1,000 residents for each postal code in the addresses table."""
    postal_code = null_if_empty(F.col("postal_code")).alias("postal_code")
    incidents = (
        load(spark, data_dir, "incidents").select(postal_code, "incident_id").distinct()
    )
    residents = non_negative_count(F.col("residents")).alias("residents")
    return (
        load(spark, data_dir, "addresses")
        .select(postal_code, residents)
        .unionByName(incidents, allowMissingColumns=True)
        .groupBy("postal_code")
        .agg(
            F.count("incident_id").alias("n_incidents"),
            F.sum("residents").alias("n_residents"),
        )
        .dropna()
        .withColumn(
            "per_thousand", F.try_divide(1000 * F.col("n_incidents"), "n_residents")
        )
    )


def _load_dated_incidents(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    incidents = load(spark, data_dir, "incidents").filter("occurred_at is not null")
    return incidents.select("incident_id", "occurred_at", *columns).distinct()
