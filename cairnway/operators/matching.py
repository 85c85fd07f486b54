"""Greedy one-to-one matching between two tables of positions, nearest pairs first.

Greedy matching is sequential, but only nearby pairs affect each other. Space is therefore
partitioned into blocks, and each block emits the matches that do not depend on any other block. The
few unresolved rows near block boundaries are matched in later passes, on a shifted grid. Rows at
the same position are grouped into a ``stack``, and candidates are pairs of stacks, which avoids a
cross join between rows with duplicate positions.
"""

from __future__ import annotations

import heapq
import random
from collections import defaultdict
from functools import reduce
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairnway.functions.coordinates import LAT_LON, Position, lat_lon_columns, is_valid
from cairnway.functions.sphere import chord_length, unit_vector
from cairnway.operators.joins import balanced_join
from cairnway.operators.radius import grid_join
from cairnway.session import checkpoint, checkpoint_with_count_bounds, ship_package

BLOCK_IN_RADII = 300

_MATCHES_SCHEMA = pa.schema(
    {"left": pa.int64(), "right": pa.int64(), "distance_m": pa.float64()}
)


def greedy_matches(
    left: DataFrame,
    right: DataFrame,
    left_id: str,
    right_id: str,
    radius_m: float,
    a: Position = LAT_LON,
    b: Position = LAT_LON,
) -> DataFrame:
    """Return the greedy one-to-one matches as ``left_id``, ``right_id`` and ``distance_m``.

    Pairs within ``radius_m`` are ordered by distance rounded to millimetres, then by the two IDs,
    and accepted if both rows are still unmatched. IDs must be unique integers. Rows with invalid
    positions never match.
    """
    ship_package(left.sparkSession)
    unmatched = [
        df.filter(is_valid(position))
        .select(F.col(id_col).cast("long"), *lat_lon_columns(position))
        .toDF("id", *LAT_LON)
        for df, id_col, position in ((left, left_id, a), (right, right_id, b))
    ]
    pass_results = []
    for pass_number in count():
        block = _block_id(radius_m, pass_number)
        distinct_positions = (
            df.groupBy(*LAT_LON, block).agg(F.min("id").alias("stack"))
            for df in unmatched
        )
        pairs, n_pairs = checkpoint_with_count_bounds(
            grid_join(*distinct_positions, LAT_LON, LAT_LON, radius_m)
        )
        if pass_results and not n_pairs:
            return reduce(DataFrame.union, pass_results).toDF(
                left_id, right_id, "distance_m"
            )

        members = checkpoint(
            _get_candidate_rows(unmatched[0], pairs, 0).union(
                _get_candidate_rows(unmatched[1], pairs, 1)
            )
        )
        blocks = F.explode(F.array_distinct(F.array("block", "block_right")))
        matches = checkpoint(
            pairs.select(blocks.alias("block"), "stack", "stack_right", "distance_m")
            .groupBy("block")
            .cogroup(members.groupBy("block"))
            .applyInArrow(_match_block, "left long, right long, distance_m double")
        )
        pass_results.append(matches)
        unmatched = [
            members.filter(F.col("side") == side).join(
                matches, F.col("id") == F.col(id_col), "anti"
            )
            for side, id_col in enumerate(("left", "right"))
        ]


def _block_id(radius_m: float, pass_number: int) -> Column:
    block_size = chord_length(BLOCK_IN_RADII * max(radius_m, 1))
    rng = random.Random(pass_number)
    block_coords = (
        F.floor(coord / block_size + rng.random()) for coord in unit_vector(LAT_LON)
    )
    return F.xxhash64(*block_coords).alias("block")


def _get_candidate_rows(df: DataFrame, pairs: DataFrame, side: int) -> DataFrame:
    """Return one side's rows that have a candidate match, with their ``stack`` and ``block``."""
    columns = [*LAT_LON, "stack", "block"]
    positions = (
        pairs.select([name + "_right" * side for name in columns])
        .toDF(*columns)
        .distinct()
    )
    return balanced_join(
        df.select("id", *LAT_LON, F.lit(side).alias("side")), positions, LAT_LON
    )


def _match_block(pairs: pa.Table, members: pa.Table) -> pa.Table:
    """Greedily match one block, deferring any stack that a cross-block pair may have affected."""
    unmatched_ids = defaultdict(list)
    sorted_members = members.sort_by([("id", "descending")]).select(
        ["side", "stack", "id"]
    )
    for side, stack_id, row_id in zip(*sorted_members.to_pydict().values()):
        unmatched_ids[side, stack_id].append(row_id)

    # A stack's ID is its smallest row ID, so a pair's initial heap key is a lower bound on its
    # true key and the pair is never popped too late.
    queue = [
        (
            int(distance_m * 1000 + 0.5),
            (left, right),
            ((0, left), (1, right)),
            distance_m,
        )
        for _, left, right, distance_m in zip(*pairs.to_pydict().values())
    ]
    heapq.heapify(queue)
    resolvable, matches = set(unmatched_ids), []
    while queue:
        distance_mm, queued_ids, stack_keys, distance_m = heapq.heappop(queue)
        if any(key in unmatched_ids and not unmatched_ids[key] for key in stack_keys):
            continue
        if not resolvable.issuperset(stack_keys):
            resolvable.difference_update(stack_keys)
            continue
        current_ids = tuple(unmatched_ids[key][-1] for key in stack_keys)
        if current_ids == queued_ids:
            matches.append(
                dict(
                    zip(
                        _MATCHES_SCHEMA.names,
                        [*(unmatched_ids[key].pop() for key in stack_keys), distance_m],
                    )
                )
            )
        heapq.heappush(queue, (distance_mm, current_ids, stack_keys, distance_m))
    return pa.Table.from_pylist(matches, _MATCHES_SCHEMA)
