"""Exact grid-based spatial clustering that avoids enumerating all neighbour pairs.

Grid cubes are small enough that all positions in a cube are neighbours. A dense cube therefore
needs no pairwise comparisons, and clusters are connected components of cubes rather than rows. See
J. Gan and Y. Tao, "DBSCAN Revisited: Mis-Claim, Un-Fixability, and Approximation" (2015).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cairnway.functions.coordinates import LAT_LON, Position, lat_lon_columns, is_valid
from cairnway.functions.grid import (
    Box,
    bounding_box,
    cube_centre,
    to_grid_cube,
    cube_side_for_distance,
    squared_box_distance,
)
from cairnway.functions.sphere import (
    great_circle_m,
    chord_lower_bound,
    chord_upper_bound,
    pack,
    squared_distance,
    unit_vector,
    unpack,
)
from cairnway.operators.components import connected_components
from cairnway.operators.joins import balanced_join
from cairnway.operators.radius import grid_join
from cairnway.operators.ranking import top_n_per_group
from cairnway.session import checkpoint, checkpoint_with_count_bounds

CHEAP_COMPARISONS = 10_000


def linked_groups(
    points: DataFrame, point_id: str, position: Position, radius_m: float
) -> DataFrame:
    """Cluster the valid points by single linkage, connecting those at most ``radius_m`` apart.

    Returns each ``point_id`` with ``cluster_id``, the smallest id in its cluster, and ``n_points``,
    the cluster size.
    """
    points = _assign_cubes(points, point_id, position, radius_m)
    positions, joiner = _deduplicate_positions(points, radius_m)
    cubes = _cluster_cubes(positions, joiner)
    sizes = cubes.groupBy("cluster_id").agg(F.sum("weight").alias("n_points"))
    labels = joiner.join(cubes.drop("weight"), sizes, "cluster_id")
    return joiner.join(points, labels, "cube").select(
        F.col("id").alias(point_id), "cluster_id", "n_points"
    )


def density_clusters(
    points: DataFrame,
    point_id: str,
    position: Position,
    radius_m: float,
    min_points: int,
) -> DataFrame:
    """Run DBSCAN, assigning each valid ``point_id`` a ``point_role`` and a ``cluster_id``.

    A point with at least ``min_points`` within ``radius_m``, itself included, is ``core``.
    Connected core points form a cluster, labelled with their smallest id. A non-core point within
    ``radius_m`` of a core point is ``border`` and takes the smallest neighbouring ``cluster_id``.
    All other points are ``noise``.
    """
    points = _assign_cubes(points, point_id, position, radius_m)
    positions, joiner = _deduplicate_positions(points, radius_m)
    flagged = _with_core_flag(positions, joiner, min_points)
    positions, _, n_non_core = checkpoint_with_count_bounds(flagged, ~F.col("is_core"))
    core = positions.filter("is_core")
    core = joiner.join(core, _cluster_cubes(core, joiner), "cube").select(
        *LAT_LON, "cluster_id"
    )
    border = _find_border_positions(
        positions.filter("not is_core"), core, joiner.of(n_non_core)
    )
    roles = core.withColumn("point_role", F.lit("core")).unionByName(
        border.withColumn("point_role", F.lit("border"))
    )
    return (
        joiner.join(points.drop("cube"), roles, LAT_LON, "left")
        .fillna({"point_role": "noise"})
        .select(F.col("id").alias(point_id), "point_role", "cluster_id")
    )


def _assign_cubes(
    points: DataFrame, point_id: str, position: Position, radius_m: float
) -> DataFrame:
    valid_df = (
        points.filter(is_valid(position))
        .select(point_id, *lat_lon_columns(position))
        .toDF("id", *LAT_LON)
    )
    return valid_df.withColumn(
        "cube", to_grid_cube(unit_vector(LAT_LON), cube_side_for_distance(radius_m))
    )


@dataclass(frozen=True)
class _GridJoiner:
    """Joins that skip sizing the right side, which is known to have at most ``n_rows`` rows."""

    radius_m: float
    n_rows: int

    def of(self, n_rows: int) -> _GridJoiner:
        return _GridJoiner(self.radius_m, n_rows)

    def join(
        self,
        left: DataFrame,
        right: DataFrame,
        on: str | Sequence[str],
        how: str = "inner",
    ) -> DataFrame:
        return balanced_join(left, right, on, how, self.n_rows)

    def neighbours(
        self, left: DataFrame, right: DataFrame, n_radii: int = 1
    ) -> DataFrame:
        search_radius_m = n_radii * self.radius_m
        return grid_join(
            left, right, LAT_LON, LAT_LON, search_radius_m, right_at_most=self.n_rows
        )


def _deduplicate_positions(
    points: DataFrame, radius_m: float
) -> tuple[DataFrame, _GridJoiner]:
    """Deduplicate by position, keeping the point count as ``weight`` and the smallest ``id``."""
    grouped = points.groupBy(*LAT_LON, "cube")
    positions, n_positions = checkpoint_with_count_bounds(
        grouped.agg(F.count("*").alias("weight"), F.min("id").alias("id"))
    )
    return positions, _GridJoiner(radius_m, n_positions)


def _with_core_flag(
    positions: DataFrame, joiner: _GridJoiner, min_points: int
) -> DataFrame:
    """Add ``is_core``. Only positions in cubes below ``min_points`` need a neighbour count."""
    below_min_points = F.col("n_points") < min_points
    sparse_positions = (
        top_n_per_group(positions, ["cube"], ["id"], min_points)
        .withColumn("n_points", F.sum("weight").over(Window.partitionBy("cube")))
        .filter(below_min_points)
    )
    non_core = (
        joiner.neighbours(
            sparse_positions.select(*LAT_LON), positions.select(*LAT_LON, "weight")
        )
        .groupBy(*LAT_LON)
        .agg(F.sum("weight").alias("n_points"))
        .filter(below_min_points)
    )
    flagged = positions.join(non_core.hint("shuffle_hash"), list(LAT_LON), "left")
    return flagged.withColumn("is_core", F.isnull("n_points")).drop("n_points")


def _find_border_positions(
    non_core: DataFrame, core: DataFrame, joiner: _GridJoiner
) -> DataFrame:
    """Return the non-core positions that neighbour a core position.

    The join fan-out is small because a non-core position has few neighbours by definition.
    """
    return (
        joiner.neighbours(core, non_core.select(*LAT_LON))
        .groupBy(F.col("lat_right").alias("lat"), F.col("lon_right").alias("lon"))
        .agg(F.min("cluster_id").alias("cluster_id"))
    )


def _cluster_cubes(positions: DataFrame, joiner: _GridJoiner) -> DataFrame:
    """Return each non-empty ``cube`` with its ``weight`` and ``cluster_id``.

    Each cube is a graph ``node`` identified by its smallest id. Two cubes share an edge if any of
    their positions are neighbours. Bounding boxes and outlines decide this for nearly every pair.
    """
    cubes, n_cubes = checkpoint_with_count_bounds(_compute_cube_bounds(positions))
    is_cheap = ~F.col("certain") & (F.col("comparisons") <= CHEAP_COMPARISONS)
    is_expensive = ~F.col("certain") & ~is_cheap
    candidates = _find_candidate_cube_pairs(cubes, joiner.of(n_cubes))
    pairs, n_pairs, n_cheap, n_expensive = checkpoint_with_count_bounds(
        candidates, is_cheap, is_expensive
    )
    edges = pairs.filter("certain").select("node", "other", "cube.*")
    if n_cheap:
        edges = edges.union(
            _verify_candidate_pairs(
                pairs.filter(is_cheap), positions, joiner.of(2 * n_cheap)
            )
        )
    components = connected_components(edges, n_pairs)

    # Two dense cubes are almost always connected transitively, in which case we skip the comparison.
    if n_expensive:
        unconnected_pairs = _filter_unconnected_pairs(
            pairs.filter(is_expensive), components
        )
        new_edges = _verify_candidate_pairs(
            unconnected_pairs, positions, joiner.of(2 * n_expensive)
        )
        new_edges, n_new_edges = checkpoint_with_count_bounds(new_edges)
        if n_new_edges:
            components = connected_components(edges.union(new_edges), n_pairs)

    cluster_id = F.coalesce("component", "node").alias("cluster_id")
    return checkpoint(
        cubes.join(components, "node", "left").select("cube", "weight", cluster_id)
    )


def _compute_cube_bounds(positions: DataFrame) -> DataFrame:
    """Compute the bounding box and ``outline`` (per-axis extreme points) of each cube's positions."""
    vector = F.col("vector")
    extremes = [
        agg(vector, coord) for coord in unpack(vector) for agg in (F.min_by, F.max_by)
    ]
    return (
        positions.withColumn("vector", pack(unit_vector(LAT_LON)))
        .groupBy("cube")
        .agg(
            F.min("id").alias("node"),
            F.sum("weight").alias("weight"),
            F.count("*").alias("n_positions"),
            F.array_distinct(F.array(*extremes)).alias("outline"),
            *bounding_box(unpack(vector)),
        )
        .withColumns(dict(zip(LAT_LON, cube_centre(F.col("cube")))))
    )


def _find_candidate_cube_pairs(cubes: DataFrame, joiner: _GridJoiner) -> DataFrame:
    """Return cube pairs whose boxes are within the radius; ``certain`` if their outlines are too."""
    radius_m = joiner.radius_m

    def is_near_right_outline(point: Column) -> Column:
        return F.exists(
            "outline_right",
            lambda other: squared_distance(unpack(point), unpack(other))
            < chord_lower_bound(radius_m) ** 2,
        )

    return (
        joiner.neighbours(cubes, cubes, n_radii=2)
        .filter("node < node_right")
        .filter(
            squared_box_distance(_box(), _box("_right"))
            <= chord_upper_bound(radius_m) ** 2
        )
        .select(
            "node",
            F.col("node_right").alias("other"),
            *(
                name + suffix
                for name in ("cube", "low", "high")
                for suffix in ("", "_right")
            ),
            (F.col("n_positions").cast("double") * F.col("n_positions_right")).alias(
                "comparisons"
            ),
            F.exists("outline", is_near_right_outline).alias("certain"),
        )
    )


def _verify_candidate_pairs(
    pairs: DataFrame, positions: DataFrame, joiner: _GridJoiner
) -> DataFrame:
    """Return the edges among the candidate ``pairs``, verified by exact position distances.

    Each pair is exploded into two sides, each matching one cube's members with the other cube's
    bounding box. Only members within the radius of that box are compared.
    """
    side_structs = [
        F.struct(
            F.col("cube" + suffix).alias("member_of"),
            *(F.col(corner + other_suffix).alias(corner) for corner in ("low", "high")),
        )
        for suffix, other_suffix in (("", "_right"), ("_right", ""))
    ]
    sides = pairs.select("node", "other", "cube", F.inline(F.array(*side_structs)))
    members = positions.select(F.col("cube").alias("member_of"), *LAT_LON)
    vector = unit_vector(LAT_LON)
    radius_m = joiner.radius_m
    candidates, n_candidates = checkpoint_with_count_bounds(
        joiner.join(members, sides, "member_of")
        .filter(
            squared_box_distance((vector, vector), _box())
            <= chord_upper_bound(radius_m) ** 2
        )
        .select(
            "node",
            "other",
            *LAT_LON,
            "cube",
            F.expr("member_of = cube").alias("is_first"),
        )
    )
    right = candidates.filter("not is_first").selectExpr(
        "node", "other", "lat to_lat", "lon to_lon"
    )
    return (
        joiner.of(n_candidates)
        .join(candidates.filter("is_first"), right, ["node", "other"])
        .filter(great_circle_m(LAT_LON, ("to_lat", "to_lon")) <= radius_m)
        .select("node", "other", "cube.*")
        .distinct()
    )


def _filter_unconnected_pairs(pairs: DataFrame, components: DataFrame) -> DataFrame:
    for endpoint in ("node", "other"):
        pairs = pairs.join(
            components.toDF(endpoint, f"{endpoint}_component"), endpoint, "left"
        )
    return pairs.filter(
        "coalesce(node_component, node) != coalesce(other_component, other)"
    )


def _box(suffix: str = "") -> Box:
    return unpack(F.col("low" + suffix)), unpack(F.col("high" + suffix))
