"""Exact k-nearest-neighbour joins, with no limit on distance or on the size of either table."""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from cairnway.functions.coordinates import LAT_LON, Position, lat_lon_columns, is_valid
from cairnway.functions.grid import to_grid_cube, cube_side_for_distance
from cairnway.functions.metrics import get_metric
from cairnway.functions.sphere import unit_vector
from cairnway.functions.values import column_named
from cairnway.operators.joins import (
    SALT,
    fits_broadcast,
    require_unused_columns,
    resolve_right_names,
    salted_join,
    salt_skewed_keys,
)
from cairnway.operators.ranking import top_n_per_group
from cairnway.operators.site_index import SearchParams, SiteIndex, ValidAt
from cairnway.operators.tiles import TILE, partition_into_tiles
from cairnway.session import checkpoint, ship_package

MAX_BROADCAST_SITES = 200_000
VISITS_PER_LANE = 100_000

_STRATEGIES = ("auto", "broadcast", "grid")


def nearest_join(
    left: DataFrame,
    right: DataFrame,
    right_id: str,
    a: Position = LAT_LON,
    b: Position = LAT_LON,
    *,
    how: str = "inner",
    **search_options: object,
) -> DataFrame:
    """Join each left row to its nearest right rows; ``search_options`` go to :func:`with_nearest`.

    The result has the columns of both sides plus ``distance_m`` and ``nearest_rank`` (1-based).
    Conflicting right column names get the suffix ``_right``. With ``how="left"``, an unmatched row
    is kept once, with nulls.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"how must be inner or left, not {how!r}")
    require_unused_columns(["distance_m", "nearest_rank"], left, right)
    explode_fn = F.posexplode_outer if how == "left" else F.posexplode
    match = F.col("_match")
    return (
        with_nearest(left, right, right_id, a, b, out="_matches", **search_options)
        .select("*", explode_fn("_matches").alias("_place", "_match"))
        .select(
            *map(column_named, left.columns),
            *(
                match[name].alias(alias)
                for name, alias in resolve_right_names(left, right).items()
            ),
            match["distance_m"].alias("distance_m"),
            (F.col("_place") + 1).alias("nearest_rank"),
        )
    )


def with_nearest(
    left: DataFrame,
    right: DataFrame,
    right_id: str,
    a: Position = LAT_LON,
    b: Position = LAT_LON,
    *,
    k: int = 1,
    metric: str = "great_circle",
    strategy: str = "auto",
    max_distance_m: float = math.inf,
    resolution_m: float = 0.0,
    valid_at: ValidAt | None = None,
    out: str = "nearest",
) -> DataFrame:
    """Add an array column of each left row's ``k`` nearest right rows (*sites*), nearest first.

    Each element has the site's columns and ``distance_m``. Ties are broken by the smaller
    ``right_id``, and rows with invalid positions never match.

    Args:
        right_id: The column that uniquely identifies a site.
        a: The position columns in ``left``.
        b: The position columns in ``right``.
        metric: ``great_circle`` or ``geodesic``.
        strategy: ``broadcast`` sends all sites to every executor and avoids a shuffle; it raises
            an error if they do not fit. ``grid`` partitions the sites into tiles and shuffles each
            position to the few tiles that may contain its neighbours. ``auto`` chooses based on
            the size of the sites table.
        max_distance_m: Sites farther away than this do not match.
        resolution_m: If set, distances are rounded half up to a multiple of this before ranking.
        valid_at: Restricts each row's matches to the sites that were valid at its timestamp.
    """
    if k < 1 or not max_distance_m >= 0 or not resolution_m >= 0:
        raise ValueError("k must be at least 1, and distances cannot be negative")
    if strategy not in _STRATEGIES:
        raise ValueError(f"strategy must be one of {_STRATEGIES}, not {strategy!r}")
    require_unused_columns(["distance_m"], right)
    params = SearchParams(
        right_id, b, k, get_metric(metric), max_distance_m, resolution_m, valid_at
    )
    sites = right.filter(is_valid(b))
    probe_cols = [F.when(is_valid(a), col) for col in lat_lon_columns(a)]
    if valid_at:
        probe_cols.append(F.col(valid_at.time))

    ship_package(left.sparkSession)
    if strategy != "grid" and fits_broadcast(sites, MAX_BROADCAST_SITES):
        return left.withColumn(out, _search_broadcast(sites, params, probe_cols))
    if strategy == "broadcast":
        raise ValueError(
            "the right side is too large to broadcast; use strategy auto or grid"
        )
    # Deduplicate so each position is searched once; the other left columns never leave the JVM.
    probe_fields = (col.alias(f"_probe{i}") for i, col in enumerate(probe_cols))
    keyed_left = left.withColumn("_probe", F.when(is_valid(a), F.struct(*probe_fields)))
    probe_matches = _search_tiles(
        keyed_left.select("_probe").dropna().distinct(), sites, params
    )
    matches = F.coalesce("_found", F.array().cast(_matches_type(sites)))
    joined = salted_join(keyed_left, probe_matches, "_probe", "left")
    return joined.withColumn(out, matches).drop("_probe", "_found")


def downsample_sites(
    sites: DataFrame, site_id: str, position: Position, tolerance_m: float
) -> DataFrame:
    """Keep the site with the smallest ID in each grid cell at most ``tolerance_m`` across.

    The nearest remaining site is at most ``tolerance_m`` farther than the true nearest site, and
    the output size is bounded by the area covered rather than by the input row count.
    """
    cube = to_grid_cube(unit_vector(position), cube_side_for_distance(tolerance_m))
    return top_n_per_group(sites.filter(is_valid(position)), [cube], [site_id])


def find_isolated_points(
    points: DataFrame, point_id: str, position: Position, radius_m: float
) -> DataFrame:
    """Find the points that have no neighbour within ``radius_m``.

    Returns ``point_id`` with the nearest ``neighbour_id`` and ``distance_m``, which are null if no
    other point exists. Only points that are alone in a small grid cell can be isolated, so only
    those are queried.
    """
    points = points.filter(is_valid(position)).select(point_id, *position)
    candidates = (
        points.groupBy(
            to_grid_cube(unit_vector(position), cube_side_for_distance(radius_m))
        )
        .agg(
            F.count("*").alias("_n"),
            *(F.min(name).alias(name) for name in points.columns),
        )
        .filter("_n = 1")
        .select(points.columns)
    )
    neighbour = F.get("nearest", 1)
    return (
        with_nearest(candidates, points, point_id, position, position, k=2)
        .select(point_id, neighbour[point_id], neighbour["distance_m"])
        .toDF(point_id, "neighbour_id", "distance_m")
        .filter(F.isnull("distance_m") | (F.col("distance_m") > radius_m))
    )


def _matches_type(sites: DataFrame) -> ArrayType:
    fields = [StructField(field.name, field.dataType) for field in sites.schema]
    return ArrayType(StructType(fields).add("distance_m", DoubleType()))


def _search_broadcast(
    sites: DataFrame, params: SearchParams, probe_cols: list[Column]
) -> Column:
    """Return a column of each left row's matches, using a broadcast index of the sites."""
    index = sites.sparkSession.sparkContext.broadcast(
        SiteIndex(sites.toArrow(), params)
    )

    @F.arrow_udf(_matches_type(sites))
    def nearest_sites(*columns: pa.Array) -> pa.Array:
        return index.value.nearest_sites(*columns)

    # Mark the UDF nondeterministic so Catalyst does not copy it into filters and evaluate it twice.
    return nearest_sites.asNondeterministic()(*probe_cols)


def _search_tiles(
    probes: DataFrame, sites: DataFrame, params: SearchParams
) -> DataFrame:
    """Return each ``_probe`` that has a candidate tile, with its matches in ``_found``."""
    probe_cols = [
        F.col("_probe")[name] for name in probes.schema["_probe"].dataType.names
    ]
    tiled_sites, candidate_tiles = partition_into_tiles(sites, params, probe_cols)
    tiled_probes = checkpoint(
        probes.withColumn("_tiles", candidate_tiles).select(
            "_probe",
            (F.size("_tiles") == 1).alias("_is_only"),
            F.explode("_tiles").alias(TILE),
        )
    )
    schema = tiled_probes.drop(TILE).schema.add("_found", _matches_type(sites))
    tiled_probes, tiled_sites = salt_skewed_keys(
        tiled_probes, tiled_sites, [TILE], VISITS_PER_LANE
    )
    site_columns = sites.columns

    def search_tile(probe_table: pa.Table, site_table: pa.Table) -> pa.Table:
        sites_to_index = site_table if len(probe_table) else site_table[:0]
        index = SiteIndex(sites_to_index.select(site_columns), params)
        matches = index.nearest_sites(*probe_table["_probe"].flatten())
        return probe_table.select(["_probe", "_is_only"]).append_column(
            "_found", matches
        )

    cogrouped = tiled_probes.groupBy(TILE, SALT).cogroup(
        tiled_sites.groupBy(TILE, SALT)
    )
    tile_matches = checkpoint(cogrouped.applyInArrow(search_tile, schema))
    top_k = _merge_top_k_matches(F.collect_list("_found"), params)
    merged = tile_matches.filter("NOT _is_only").groupBy("_probe").agg(top_k)
    return tile_matches.filter("_is_only").drop("_is_only").union(merged)


def _merge_top_k_matches(tile_matches: Column, params: SearchParams) -> Column:
    def compare(first: Column, second: Column) -> Column:
        a, b = (F.struct(m["distance_m"], m[params.site_id]) for m in (first, second))
        return F.when(a < b, -1).when(a > b, 1).otherwise(0)

    return F.slice(F.array_sort(F.flatten(tile_matches), compare), 1, params.k)
