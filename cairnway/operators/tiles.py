"""Partition a large table of sites into balanced tiles and route rows to their candidate tiles.

Area boundaries come from a bounded sample, as in Spark's range partitioning, so dense regions get
many small areas and sparse regions few. An area that still has too many sites is hash-partitioned
into several tiles, which keeps tiles small at any table size. Sampling never affects the results.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairnway.functions.coordinates import normalize_position
from cairnway.functions.grid import bounding_box
from cairnway.functions.sphere import unit_vector
from cairnway.operators.kdtree import BoundingBoxTree, lengths, index_within_group
from cairnway.operators.ranking import top_n_per_group
from cairnway.operators.site_index import (
    SearchParams,
    SiteIndex,
    to_lat_lon_array,
    to_unit_vectors,
)
from cairnway.session import checkpoint, choose_num_groups

TILE = "_tile"
SITES_PER_TILE = 100_000
MAX_AREAS = 2**16
SAMPLES_PER_TILE = 512
MAX_SAMPLES = 1_000_000

_AREA = "_area"


def partition_into_tiles(
    sites: DataFrame, params: SearchParams, probe_cols: Sequence[Column]
) -> tuple[DataFrame, Column]:
    """Return the eligible ``sites`` with their ``TILE``, and a column of candidate tiles per row.

    ``probe_cols`` holds the left row's latitude, longitude and, if the search needs it, time.
    """
    sc = sites.sparkSession.sparkContext
    n_sites = sites.count()
    n_areas = min(
        choose_num_groups(sites.sparkSession, n_sites, SITES_PER_TILE), MAX_AREAS
    )
    sample_index = _build_sample_index(
        sites, n_sites, min(n_areas * SAMPLES_PER_TILE, MAX_SAMPLES), params
    )
    level = (
        min((n_areas - 1).bit_length(), sample_index.tree.depth)
        if sample_index.tree
        else 0
    )
    broadcast_index = sc.broadcast(sample_index)

    @F.arrow_udf("int")
    def assign_area(lat: pa.Array, lon: pa.Array) -> pa.Array:
        points = to_unit_vectors(to_lat_lon_array(lat, lon))
        return pa.array(broadcast_index.value.tree.node_of(points, level), pa.int32())

    # Among sites with the same position and validity period, only the first k can match.
    dedup_keys = [*normalize_position(params.site_at), *params.period]
    sites = top_n_per_group(sites, dedup_keys, [params.site_id], params.k)
    sites = checkpoint(
        sites.withColumn(_AREA, assign_area(*params.site_at) if level else F.lit(0))
    )
    area_bounds, n_tiles = _compute_area_bounds(sites, params, 2**level)

    first_tile = np.cumsum(n_tiles) - n_tiles
    areas = sites.sparkSession.createDataFrame(
        pa.table(
            {_AREA: np.arange(2**level), "_first_tile": first_tile, "_n_tiles": n_tiles}
        )
    )
    hash_bucket = F.pmod(F.xxhash64(params.site_id, *params.site_at), "_n_tiles")
    tiled = sites.join(F.broadcast(areas), _AREA).withColumn(
        TILE, F.col("_first_tile") + hash_bucket
    )
    candidate_tiles = _candidate_tiles(
        broadcast_index, sc.broadcast((area_bounds, first_tile, n_tiles)), probe_cols
    )
    return tiled.drop(*areas.columns), candidate_tiles


def _build_sample_index(
    sites: DataFrame, n_sites: int, n_samples: int, params: SearchParams
) -> SiteIndex:
    sample = (
        sites.sample(fraction=min(n_samples / max(n_sites, 1), 1.0), seed=0)
        .select(F.lit(0).alias(params.site_id), *params.site_at, *params.period)
        .limit(2 * n_samples)
    )
    return SiteIndex(sample.toArrow(), params)


def _compute_area_bounds(
    sites: DataFrame, params: SearchParams, n_areas: int
) -> tuple[BoundingBoxTree, np.ndarray]:
    """Return each area's bounding box and tile count. Tight boxes let searches skip empty space."""
    low = np.full((n_areas, 3), np.inf)
    high = np.full((n_areas, 3), -np.inf)
    n_tiles = np.zeros(n_areas, np.int64)
    agg_exprs = (*bounding_box(unit_vector(params.site_at)), F.count("*"))
    for area, low_corner, high_corner, n_sites in (
        sites.groupBy(_AREA).agg(*agg_exprs).collect()
    ):
        low[area], high[area] = tuple(low_corner), tuple(high_corner)
        n_tiles[area] = max(round(n_sites / SITES_PER_TILE), 1)
    return BoundingBoxTree(low, high), n_tiles


def _candidate_tiles(
    broadcast_index: Broadcast[SiteIndex],
    broadcast_areas: Broadcast[tuple],
    probe_cols: Sequence[Column],
) -> Column:
    """Return the tiles within each row's search radius, bounded by its k nearest sampled sites."""

    @F.arrow_udf("array<long>")
    def find_tiles_within_radius(*columns: pa.Array) -> pa.Array:
        sample_index = broadcast_index.value
        params = broadcast_index.value.search
        lat_lon = to_lat_lon_array(*columns[:2])
        points = to_unit_vectors(lat_lon)
        matches = sample_index.matches(lat_lon, columns[2] if params.valid_at else None)
        max_chords = np.zeros(len(points))
        deltas = points[matches.row] - to_unit_vectors(
            sample_index.lat_lon[:, matches.site]
        )
        np.maximum.at(max_chords, matches.row, lengths(deltas))
        max_chords[np.bincount(matches.row, minlength=len(points)) < params.k] = np.inf
        radius = np.minimum(
            params.widen(max_chords), params.reach(params.max_distance_m)
        )
        area_bounds, first_tile, n_tiles = broadcast_areas.value
        row_idx, area_idx = map(
            np.concatenate, zip(*area_bounds.leaves_within(points, radius))
        )
        pair_idx = np.repeat(np.arange(len(area_idx)), n_tiles[area_idx])
        offsets = np.searchsorted(row_idx[pair_idx], np.arange(len(points) + 1))
        tiles = first_tile[area_idx[pair_idx]] + index_within_group(pair_idx)
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), tiles)

    return find_tiles_within_radius(*probe_cols)
