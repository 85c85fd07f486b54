"""Vehicle trajectory analysis based on reported position fixes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairnway.functions.clock import seconds_between
from cairnway.functions.coordinates import LAT_LON
from cairnway.operators.distance import great_circle_distance
from cairnway.operators.nearest import nearest_join, downsample_sites
from cairnway.operators.sequence import with_lag_columns
from cairnway.operators.stays import stays
from cairnway.plans.tables import load, load_usable_addresses, load_usable_fixes
from cairnway.session import checkpoint

ADDRESS_TOLERANCE_M = 10
MAX_SPEED_M_PER_S = 70
POSITION_NOISE_M = 100
STOP_RADIUS_M = 100
MAX_FIX_GAP_S = 1_800
MIN_STOP_DURATION_S = 60

_PREVIOUS_POSITION = ("previous_lat", "previous_lon")


def track_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vehicle's daily distance by summing the legs between consecutive fixes."""
    day = F.col("fixed_at").cast("date").alias("fixed_on")
    fixes = load_usable_fixes(spark, data_dir, "vehicle_id", "fixed_at", day)
    raw_df = load(spark, data_dir, "vehicle_fixes").select("vehicle_id", day)
    legs = with_lag_columns(
        fixes, raw_df.columns, ["fixed_at", "fix_id"], LAT_LON, sized_by=raw_df
    )
    return (
        great_circle_distance(legs, _PREVIOUS_POSITION, LAT_LON, "leg_m")
        .fillna({"leg_m": 0.0})
        .groupBy("vehicle_id", "fixed_on")
        .agg(
            F.count("*").alias("n_fixes"),
            F.sum("leg_m").alias("length_m"),
            F.max("leg_m").alias("longest_leg_m"),
        )
    )


def position_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fixes that imply an implausible speed and therefore inflate track length."""
    fixes = load_usable_fixes(spark, data_dir, "vehicle_id", "fixed_at")
    order_by = ["fixed_at", "fix_id"]
    raw_df = load(spark, data_dir, "vehicle_fixes")
    legs = with_lag_columns(
        fixes, ["vehicle_id"], order_by, [*order_by, *LAT_LON], sized_by=raw_df
    )
    return (
        great_circle_distance(legs, _PREVIOUS_POSITION, LAT_LON, "leg_m")
        .withColumn(
            "gap_s", seconds_between(F.col("previous_fixed_at"), F.col("fixed_at"))
        )
        .filter(F.col("leg_m") > MAX_SPEED_M_PER_S * F.col("gap_s") + POSITION_NOISE_M)
        .select("fix_id", "vehicle_id", "fixed_at", "previous_fix_id", "leg_m", "gap_s")
    )


def vehicle_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect vehicle stops of at least one minute and match them to addresses.

    A stop continues while the vehicle stays within 100 m of the stop's first fix, with no gap over
    30 minutes between fixes. It is matched to the nearest address within 100 m of that fix, if any.
    """
    fixes = load_usable_fixes(spark, data_dir, "vehicle_id", "fixed_at")
    thresholds = STOP_RADIUS_M, MAX_FIX_GAP_S
    stays_df = stays(fixes, "vehicle_id", "fixed_at", "fix_id", LAT_LON, *thresholds)
    stops = stays_df.filter(
        seconds_between(F.col("started_at"), F.col("ended_at")) >= MIN_STOP_DURATION_S
    )
    addresses = load_usable_addresses(spark, data_dir)
    return nearest_join(
        checkpoint(stops),
        addresses,
        "address_id",
        how="left",
        max_distance_m=STOP_RADIUS_M,
    ).select("vehicle_id", "fix_id", "started_at", "ended_at", "n_fixes", "address_id")


def nearest_address_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each fix to an address at most 10 m farther away than the nearest one.

    Downsampling to one address per 10 m cell bounds the search cost in dense areas.
    """
    addresses = load_usable_addresses(spark, data_dir)
    sampled_df = checkpoint(
        downsample_sites(addresses, "address_id", LAT_LON, ADDRESS_TOLERANCE_M)
    )
    matched_df = nearest_join(
        load_usable_fixes(spark, data_dir), sampled_df, "address_id"
    )
    return matched_df.select("fix_id", "address_id", "distance_m")
