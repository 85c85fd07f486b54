"""Find all fingerprint pairs within a Hamming distance threshold using pivot-based filtering.

The *pivot table* holds each fingerprint's Hamming distance to a fixed set of pivot fingerprints.
By the triangle inequality, the largest absolute difference between two rows is a lower bound on
the distance between their fingerprints. Pairs are pruned using only this bound, and exact
distances are computed for the remaining candidates.

The table also determines how rows are partitioned. Pivots form ``max_distance + 1`` families, each
varying only in its own block of bits. A matching pair is identical in at least one block, so its
two rows differ by a constant across that family. Rows with the same *signature* in a family (their
distances minus the first distance) form a cell. Cells are searched independently, and oversized
cells are split into several tiles.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise, starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairnway.llm.batches import concatenated_ranges, lengths_to_run_ids, run_bounds
from cairnway.llm.components import EDGES_SCHEMA, UnionFind
from cairnway.operators.joins import balanced_join
from cairnway.session import checkpoint, choose_num_groups, ship_package

PIVOTS_PER_FAMILY = 16
ROWS_PER_LANE = 20_000
ROWS_PER_TASK = 200_000

_INDEXED_PIVOTS = 12
_PAIRS_AT_ONCE = 2**17


def pivot_families(max_distance: int) -> np.ndarray:
    """Generate the pivots as an array with one row per family."""
    n_families = max_distance + 1
    block_masks = [
        sum(1 << bit for bit in range(offset, 64, n_families))
        for offset in range(n_families)
    ]
    shape = (n_families, 1 + PIVOTS_PER_FAMILY)
    random_bits = np.random.default_rng(0).integers(2**64, size=shape, dtype=np.uint64)
    return random_bits[:, :1] ^ (
        random_bits[:, 1:] & np.array(block_masks, np.uint64)[:, None]
    )


def hamming_links(nodes: DataFrame, max_distance: int) -> DataFrame:
    """Return ``node, other`` edges that connect fingerprints within ``max_distance`` bits.

    The edges form the same connected components as the full set of matching pairs. ``nodes`` must
    have non-null ``node`` and ``fingerprint`` columns, and is scanned several times.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be from 0 to 63 bits")
    families = pivot_families(max_distance)
    cells_df = nodes.withColumn(
        "cell", F.explode(F.array(*map(_pivot_signature, families)))
    )
    n_tasks = choose_num_groups(
        nodes.sparkSession, nodes.count() * len(families), ROWS_PER_TASK
    )
    ship_package(nodes.sparkSession)
    pivots = families.T.ravel()
    return (
        _assign_tiles(cells_df)
        .groupBy(F.pmod("tile", F.lit(n_tasks)))
        .applyInArrow(
            lambda tiles: _search_tiles(tiles, pivots, max_distance), EDGES_SCHEMA
        )
    )


def pivot_distances(fingerprints: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return the Hamming distance from each unsigned fingerprint (rows) to each pivot (columns)."""
    return np.column_stack(
        [np.bitwise_count(fingerprints ^ pivot) for pivot in pivots]
    ).view("i1")


def find_candidate_pairs(
    tiles: np.ndarray, pivot_table: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs of same-tile rows that differ by at most ``max_distance`` in every column.

    Rows are sorted so that those sharing a column prefix form a contiguous run. The search proceeds
    column by column, pruning entire runs that are out of range for each row.
    """
    order = np.lexsort([*pivot_table[:, :_INDEXED_PIVOTS].T[::-1], tiles])
    pivot_table = pivot_table[order]
    run_ids = tile_ids = lengths_to_run_ids(np.diff(run_bounds(tiles[order])))
    levels = []
    for distances in pivot_table[:, :_INDEXED_PIVOTS].T:
        keys = run_ids * 256 + distances
        bounds = run_bounds(keys)
        levels.append((keys[bounds[:-1]], bounds))
        run_ids = lengths_to_run_ids(np.diff(bounds))

    def search_level(rows: np.ndarray, runs: np.ndarray, depth: int) -> Iterator[tuple]:
        keys, bounds = levels[depth]
        query_keys = runs * 256 + pivot_table[rows, depth]
        run_ranges = keys.searchsorted(query_keys - max_distance), keys.searchsorted(
            query_keys + max_distance + 1
        )
        for row, run in _expand_ranges(rows, *run_ranges):
            has_later_rows = bounds[run + 1] > row + 1
            row = row[has_later_rows]
            run = run[has_later_rows]
            if depth + 1 < len(levels):
                yield from search_level(row, run, depth + 1)
            else:
                yield from _expand_ranges(
                    row, np.maximum(bounds[run], row + 1), bounds[run + 1]
                )

    for left, right in search_level(np.arange(len(pivot_table)), tile_ids, 0):
        is_candidate = (
            np.abs(pivot_table[left] - pivot_table[right]).max(axis=1, initial=0)
            <= max_distance
        )
        yield order[left[is_candidate]], order[right[is_candidate]]


def _expand_ranges(
    rows: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> Iterator[tuple]:
    """Pair each row with every index in its range, yielding batches of bounded size."""
    lengths = stops - starts
    for chunk in starmap(
        slice, pairwise(run_bounds(np.cumsum(lengths) // _PAIRS_AT_ONCE))
    ):
        yield np.repeat(rows[chunk], lengths[chunk]), concatenated_ranges(
            starts[chunk], lengths[chunk]
        )


def _pivot_signature(family: np.ndarray) -> Column:
    pivots = [F.lit(pivot).cast("long") for pivot in family.view(np.int64).tolist()]
    first, *others = (
        F.bit_count(F.col("fingerprint").bitwiseXOR(pivot)) for pivot in pivots
    )
    return F.xxhash64(pivots[0], *(distance - first for distance in others))


def _assign_tiles(cells_df: DataFrame) -> DataFrame:
    """Split oversized cells into hash buckets (lanes) and assign a tile to each pair of lanes."""
    n_lanes = F.ceil(F.count("*") / ROWS_PER_LANE).alias("n_lanes")
    oversized_cells = checkpoint(
        cells_df.groupBy("cell").agg(n_lanes).filter("n_lanes > 1")
    )
    row_lane = F.pmod(F.xxhash64("fingerprint"), "n_lanes")
    other_lane = F.col("lane")
    tile = F.xxhash64(
        "cell", F.least(row_lane, other_lane), F.greatest(row_lane, other_lane)
    )
    return (
        balanced_join(cells_df, oversized_cells, "cell", "left")
        .withColumn("lane", F.explode_outer(F.sequence(F.lit(0), F.col("n_lanes") - 1)))
        .filter(other_lane.isNull() | (row_lane != other_lane))
        .select(tile.alias("tile"), "node", "fingerprint")
    )


def _search_tiles(rows: pa.Table, pivots: np.ndarray, max_distance: int) -> pa.Table:
    nodes = rows["node"].to_numpy()
    fingerprints = rows["fingerprint"].to_numpy().view(np.uint64)
    pivot_table = pivot_distances(fingerprints, pivots)
    union_find = UnionFind()
    for left, right in find_candidate_pairs(
        rows["tile"].to_numpy(), pivot_table, max_distance
    ):
        is_match = (
            np.bitwise_count(fingerprints[left] ^ fingerprints[right]) <= max_distance
        )
        union_find.add(nodes[left[is_match]], nodes[right[is_match]])
    return pa.table(union_find.links())
