"""Connected components of a graph whose edges connect nearby grid cubes.

Space is partitioned into blocks of cubes, and one task computes each block's local components. The
block's area bounds its edge count. A node that appears in several blocks connects their
components. These few boundary edges form a smaller graph of the same kind, which is solved
recursively on coarser blocks. Even a path around the globe therefore needs at most one pass per
block size, about four in total.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cairnway.functions.sphere import AXES
from cairnway.operators.joins import balanced_join
from cairnway.session import checkpoint, checkpoint_with_count_bounds, ship_package

BLOCK_WIDTH_IN_CUBES = 256
BLOCK_GROWTH = 32
LINKS_PER_TASK = 1_000_000

_WHOLE_GLOBE = 2**62


def connected_components(links: DataFrame, n_links: float = math.inf) -> DataFrame:
    """Return each linked ``node`` with its ``component``, the smallest node reachable from it.

    ``links`` is an edge list with the columns ``node`` and ``other``, plus the integer cube
    coordinates ``x``, ``y`` and ``z`` of either endpoint. ``n_links`` is an upper bound on the edge
    count, if known.
    """
    ship_package(links.sparkSession)
    return _compute_components(
        links, BLOCK_WIDTH_IN_CUBES if n_links > LINKS_PER_TASK else _WHOLE_GLOBE
    )


def _compute_components(links: DataFrame, block_width: int) -> DataFrame:
    block_edges = links.selectExpr(
        "node", "other", *(f"{axis} div {block_width} {axis}" for axis in AXES)
    )
    local_roots = checkpoint(
        block_edges.groupBy(*AXES).applyInArrow(_link_to_roots, block_edges.schema)
    )
    if block_width == _WHOLE_GLOBE:
        return local_roots.select("node", F.col("other").alias("component"))

    roots = local_roots.groupBy("node").agg(F.min("other").alias("root"))
    boundary_edges, n_boundary = checkpoint_with_count_bounds(
        local_roots.withColumn("node", F.min("other").over(Window.partitionBy("node")))
        .filter("node != other")
        .distinct()
    )
    if n_boundary == 0:
        return roots.withColumnRenamed("root", "component")
    merged = _compute_components(
        boundary_edges, BLOCK_GROWTH if n_boundary > LINKS_PER_TASK else _WHOLE_GLOBE
    )
    joined = balanced_join(
        roots, merged.toDF("root", "component"), "root", "left", 2 * n_boundary
    )
    return joined.select("node", F.coalesce("component", "root").alias("component"))


def _link_to_roots(links: pa.Table) -> pa.Table:
    """Run union-find on one block, linking each node to the smallest node in its component."""
    endpoints = np.concatenate([links["node"].to_numpy(), links["other"].to_numpy()])
    nodes, node_indexes = np.unique(endpoints, return_inverse=True)
    parent = np.arange(len(nodes))
    edges = node_indexes.reshape(2, -1)
    while edges.size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while (parent != parent[parent]).any():
            parent = parent[parent]
        edges = parent[edges]
        edges = edges[:, edges[0] != edges[1]]
    nodes = pa.array(nodes, links["node"].type)
    block_cols = (pa.repeat(links[axis][0], len(nodes)) for axis in AXES)
    return pa.table([nodes, nodes.take(parent), *block_cols], links.column_names)
