"""Write incidents partitioned by month or area, and query them with predicate pushdown."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairnway.functions.clock import timestamp_ntz_literal, in_year
from cairnway.functions.coordinates import LAT_LON, in_bounding_box
from cairnway.operators.ranking import top_n_per_group
from cairnway.plans.tables import load
from cairnway.session import checkpoint, new_scratch_path
from cairnway.sources.parquet import write_atomically, read_back, replace_partitions
from cairnway.sources.spatial import AREA_COLUMN, SpatialTable

LATE_DELIVERY_CUTOFF = "2024-07-01"


def store_by_month(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write all incident rows to a new table partitioned by year and month.

    Rows with a null ``occurred_at`` go to the null partition. Returns per-partition statistics.
    """
    partition_cols = {
        "occurred_year": F.year("occurred_at"),
        "occurred_month": F.month("occurred_at"),
    }
    incidents = load(spark, data_dir, "incidents").withColumns(partition_cols)
    return (
        write_atomically(
            incidents,
            target or new_scratch_path(spark, "incidents"),
            list(partition_cols),
        )
        .groupBy(*partition_cols)
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("incident_id").alias("n_incidents"),
            F.min("occurred_at").alias("first_at"),
            F.max("occurred_at").alias("last_at"),
            F.sum(F.coalesce(F.length("note"), F.lit(0))).alias("note_chars"),
        )
    )


def add_late_delivery(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    delivery_from: str = LATE_DELIVERY_CUTOFF,
) -> DataFrame:
    """Write incidents received before ``delivery_from``, then merge in the late-arriving rows.

    The table is partitioned by month. Returns each partition's row count before and after the
    merge, and whether it was ``rewritten``.
    """
    target = target or new_scratch_path(spark, "incidents")
    month_start = F.trunc(F.col("occurred_at").cast("date"), "month")
    incidents = load(spark, data_dir, "incidents").withColumn(
        "month_start", month_start
    )
    is_late = F.col("received_at") >= timestamp_ntz_literal(delivery_from)

    def count_rows_by_month(output_col: str) -> DataFrame:
        return (
            read_back(incidents, target)
            .groupBy("month_start")
            .agg(F.count("*").alias(output_col))
        )

    def deduplicate(df: DataFrame) -> DataFrame:
        return top_n_per_group(df, ["incident_id"], ["received_at"])

    write_atomically(deduplicate(incidents.filter(~is_late)), target, ["month_start"])
    counts_before = checkpoint(count_rows_by_month("n_before"))
    late_incidents = checkpoint(deduplicate(incidents.filter(is_late)))
    rewritten_partitions = replace_partitions(
        late_incidents, target, "incident_id", ["month_start"]
    )
    return (
        counts_before.unionByName(
            count_rows_by_month("n_after"), allowMissingColumns=True
        )
        .unionByName(
            rewritten_partitions.withColumn("rewritten", F.lit(True)),
            allowMissingColumns=True,
        )
        .groupBy("month_start")
        .agg(
            *(F.max(name).alias(name) for name in ("n_before", "n_after", "rewritten"))
        )
        .fillna({"n_before": 0, "rewritten": False})
    )


def store_by_area(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write all incident rows to a new table with 256 balanced spatial partitions.

    Returns each row with its partition ID and that partition's bounds.
    """
    incidents = load(spark, data_dir, "incidents")
    table = SpatialTable.write(
        incidents, target or new_scratch_path(spark, "incidents")
    )
    df = table.read().select("incident_id", *LAT_LON, AREA_COLUMN)
    index = table.index()
    return df.join(F.broadcast(index), AREA_COLUMN, "left").select(
        *df.columns, *index.columns[1:]
    )


def incidents_in_window(
    spark: SparkSession,
    data_dir: str,
    year: int = 2023,
    south_west: tuple[float, float] = (-22.0, 179.0),
    north_east: tuple[float, float] = (-20.0, -179.0),
) -> DataFrame:
    """Filter incident rows by year and bounding box; all predicates are pushed down to Parquet."""
    return (
        load(spark, data_dir, "incidents")
        .filter(
            in_year(F.col("occurred_at"), year)
            & in_bounding_box(LAT_LON, south_west, north_east)
        )
        .select("incident_id", "occurred_at", "category", *LAT_LON)
    )
