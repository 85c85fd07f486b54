"""Compute connected components by contracting the graph until it fits in a single task.

In each iteration, every node selects the node with the lowest hash among itself and its neighbours.
For any graph, this is expected to merge at least a quarter of the nodes (Boegeholz, Brand and
Todor, "In-database connected component analysis", 2020), so even a long chain converges quickly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairnway.operators.joins import balanced_join, salted_join
from cairnway.session import checkpoint, ship_package

EDGES_SCHEMA = "node long, other long"
LINKS_PER_TASK = 1_000_000


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each node to the smallest node in its component, omitting that smallest node itself.

    ``edges_df`` has the columns ``node`` and ``other``; the result has ``node`` and ``component``.
    """
    ship_package(edges_df.sparkSession)
    return _compute_components(edges_df.select("node", "other"), 0).toDF(
        "node", "component"
    )


def propagate_component_min(
    nodes_df: DataFrame, edges_df: DataFrame, value: str
) -> DataFrame:
    """Replace each node's ``value`` with its component's minimum. ``node`` must be unique."""
    components_df = connected_components(edges_df)
    roots_df = components_df.selectExpr("component AS node", "component").distinct()
    members_df = checkpoint(
        nodes_df.join(components_df.union(roots_df), "node", "left")
    )
    by_component = members_df.dropna(subset="component").groupBy("component")
    min_df = checkpoint(by_component.agg(F.min(value).alias("least")))
    # Give isolated nodes their own component to avoid skew on a null join key.
    members_df = members_df.withColumn("component", F.coalesce("component", "node"))
    joined_df = balanced_join(members_df, min_df, "component", "left")
    return joined_df.withColumn(value, F.coalesce("least", value)).select(
        nodes_df.columns
    )


def star_edges(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce edges to a spanning forest linking each node to the smallest in its component."""
    node_ids, indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    root = np.arange(len(node_ids))
    pairs = indices.reshape(2, -1)
    while pairs.size:
        np.minimum.at(root, pairs.max(axis=0), pairs.min(axis=0))
        while (root != root[root]).any():
            root = root[root]
        pairs = root[pairs]
        pairs = pairs[:, pairs[0] != pairs[1]]
    has_parent = root != np.arange(len(node_ids))
    return node_ids[has_parent], node_ids[root[has_parent]]


class UnionFind:
    """Disjoint-set forest that accepts any number of edges and stores at most one per node."""

    def __init__(self) -> None:
        self.nodes = self.roots = np.empty(0, np.int64)

    def add(self, src: np.ndarray, dst: np.ndarray) -> None:
        """Union each node in ``src`` with the corresponding node in ``dst``."""
        if len(src):
            self.nodes, self.roots = star_edges(
                np.r_[self.nodes, src], np.r_[self.roots, dst]
            )

    def find(self, nodes: np.ndarray) -> np.ndarray:
        """Return each node's root: the smallest node in its component, possibly itself."""
        roots = nodes.copy()
        has_parent = np.isin(nodes, self.nodes)
        roots[has_parent] = self.roots[self.nodes.searchsorted(nodes[has_parent])]
        return roots

    def links(self) -> pa.RecordBatch:
        """Return the stored edges as a record batch matching ``EDGES_SCHEMA``."""
        return pa.record_batch({"node": self.nodes, "other": self.roots})


def _compute_components(edges_df: DataFrame, iteration: int) -> DataFrame:
    edges_df = checkpoint(edges_df)
    if edges_df.count() <= LINKS_PER_TASK:
        return checkpoint(
            edges_df.repartition(1).mapInArrow(_contract_partition, EDGES_SCHEMA)
        )

    merges_df = _find_merges(edges_df, iteration)
    contracted_df = _relabel_endpoint(
        checkpoint(_relabel_endpoint(edges_df, "node", merges_df)), "other", merges_df
    )
    contracted_df = (
        contracted_df.filter("node != other")
        .distinct()
        .mapInArrow(_contract_partition, EDGES_SCHEMA)
    )
    components_df = _compute_components(contracted_df, iteration + 1)
    return checkpoint(
        _relabel_endpoint(merges_df, "other", components_df).unionByName(components_df)
    )


def _find_merges(edges_df: DataFrame, iteration: int) -> DataFrame:
    """Group nodes by their lowest-hash neighbour (or self) and map each to its group's minimum."""
    hashes = [F.xxhash64(endpoint, F.lit(iteration)) for endpoint in ("node", "other")]
    min_hash_node = F.when(hashes[0] <= hashes[1], F.col("node")).otherwise(
        F.col("other")
    )
    assignments_df = checkpoint(
        edges_df.withColumn("end", F.explode(F.array("node", "other")))
        .groupBy("end")
        .agg(F.min_by(min_hash_node, F.least(*hashes)).alias("choice"))
    )
    roots_df = assignments_df.groupBy("choice").agg(F.min("end").alias("other"))
    merges_df = salted_join(assignments_df, roots_df, "choice").selectExpr(
        "end AS node", "other"
    )
    return checkpoint(merges_df.filter("node != other"))


def _relabel_endpoint(edges_df: DataFrame, end: str, merges_df: DataFrame) -> DataFrame:
    """Replace each node in the endpoint column ``end`` with the node it was merged into, if any."""
    mapping_df = merges_df.select(
        F.col("node").alias(end), F.col("other").alias("merged")
    )
    relabelled_df = salted_join(edges_df, mapping_df, end, "left").withColumn(
        end, F.coalesce("merged", end)
    )
    return relabelled_df.select("node", "other")


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        if buffer and sum(map(len, buffer)) + len(batch) > LINKS_PER_TASK:
            yield _contract_batches(buffer)
            buffer = []
        buffer.append(batch)
    if buffer:
        yield _contract_batches(buffer)


def _contract_batches(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    forest = UnionFind()
    forest.add(
        *(column.to_numpy() for column in pa.Table.from_batches(batches).columns)
    )
    return forest.links()
