"""Count the events near each place without materializing all place-event pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cairnway.functions.coordinates import LAT_LON, Position, lat_lon_columns, is_valid
from cairnway.functions.grid import cube_centre, to_grid_cube, cube_side_for_distance
from cairnway.functions.sphere import unit_vector
from cairnway.functions.values import weighted_mean
from cairnway.operators.distance import weighted_positions
from cairnway.operators.joins import balanced_join
from cairnway.operators.radius import grid_join
from cairnway.operators.range_sum import sum_weights_within_radius
from cairnway.session import checkpoint


def approximate_counts(
    places: DataFrame,
    events: DataFrame,
    place_position: Position,
    event_position: Position,
    radius_m: float,
    tolerance_m: float,
) -> DataFrame:
    """Add ``n_nearby``, the approximate event count within ``radius_m``, to each valid place.

    The count includes every event within ``radius_m - tolerance_m``, and none beyond
    ``radius_m + tolerance_m``. Places and events are both snapped to the centres of grid cubes,
    and events are pre-aggregated per cube. Each cube has a fixed number of others within the
    radius, so the cost depends on the area covered rather than on point density.
    """
    if not tolerance_m > 0:
        raise ValueError(f"tolerance_m must be positive, not {tolerance_m}")
    cube_side = cube_side_for_distance(tolerance_m)
    centre_cols = dict(zip(LAT_LON, cube_centre(F.col("_cube"))))
    places = places.filter(is_valid(place_position)).withColumn(
        "_cube", to_grid_cube(unit_vector(place_position), cube_side)
    )
    place_cubes = checkpoint(places.select("_cube").distinct().withColumns(centre_cols))
    event_cubes = checkpoint(
        events.filter(is_valid(event_position))
        .groupBy(to_grid_cube(unit_vector(event_position), cube_side).alias("_cube"))
        .agg(F.count("*").alias("weight"))
        .withColumns(centre_cols)
        .drop("_cube")
    )
    cube_counts = checkpoint(
        grid_join(event_cubes, place_cubes, LAT_LON, LAT_LON, radius_m)
        .groupBy("_cube")
        .agg(F.sum("weight").alias("n_nearby"))
    )
    return (
        balanced_join(places, cube_counts, "_cube", "left")
        .drop("_cube")
        .fillna({"n_nearby": 0})
    )


def busiest_places(
    places: DataFrame,
    events: DataFrame,
    place_id: str,
    place_position: Position,
    event_position: Position,
    radius_m: float,
    n: int,
) -> DataFrame:
    """Find the top ``n`` places by exact event count within ``radius_m``, omitting zero counts.

    Returns ``busy_rank`` (from 1; ties go to the smaller id), ``place_id``, ``n_events`` and
    their mean distance ``mean_m``. Only the top ``n`` places are joined to their events.
    """
    places = (
        places.filter(is_valid(place_position))
        .select(place_id, *lat_lon_columns(place_position))
        .toDF(place_id, *LAT_LON)
    )
    weighted_events = checkpoint(weighted_positions(events, event_position))
    counts = checkpoint(
        sum_weights_within_radius(
            places.select(*LAT_LON).distinct(), weighted_events, radius_m
        )
    )
    ranked = balanced_join(places, counts, LAT_LON).orderBy(F.desc("weight"), place_id)
    top_places = checkpoint(ranked.limit(n).drop("weight"))

    mean_m = weighted_mean("distance_m", "weight")
    sort_order = [F.desc("n_events"), F.asc(place_id)]
    return (
        grid_join(weighted_events, top_places, LAT_LON, LAT_LON, radius_m)
        .groupBy(place_id)
        .agg(F.sum("weight").alias("n_events"), mean_m.alias("mean_m"))
        .orderBy(*sort_order)
        .limit(n)
        .select(
            F.row_number().over(Window.orderBy(*sort_order)).alias("busy_rank"), "*"
        )
    )
