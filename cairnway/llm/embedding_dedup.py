"""Find near-duplicate embeddings using one HNSW graph per shard of each label.

Exact duplicates are searched once. Each label is sharded according to its size, and every vector
queries every shard of its label. A task takes two shards and searches each for the other's vectors.
It returns match counts and a spanning forest, which avoids shuffling every pair in a dense cluster.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairnway.functions.values import column_named
from cairnway.llm.archive import from_archive, to_archive
from cairnway.llm.components import UnionFind, propagate_component_min
from cairnway.llm.graph_search import AuditedSearch, GraphSettings
from cairnway.llm.hnsw import HnswGraph
from cairnway.llm.vectors import as_matrix, explode_range, is_usable, normalize_rows
from cairnway.operators.joins import balanced_join, salted_join
from cairnway.session import checkpoint, ship_package

_ROWS_PER_BATCH = 64


def embedding_components(
    vectors: DataFrame,
    threshold: float = 0.93,
    label_column: str | None = "label",
    settings: GraphSettings = GraphSettings(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Find connected components of same-label vectors with cosine similarity >= ``threshold``.

    Returns one row per input row: ``vec_id``; ``n_links``, the number of other rows it matches
    directly; ``component_id``, the smallest id in its component; and ``kept``, whether that id is
    its own. There are no false positives and few false negatives (see :class:`GraphSettings`). If
    ``label_column`` is None, all vectors are compared.

    A row has no matches if its id or label is null, or if its vector is null, zero or contains a
    null or non-finite element. Vectors of different dimensions never match. Duplicate rows match
    each other like any identical vectors, but a shared id alone is not a match. Other columns are
    ignored, and empty input returns no rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    ship_package(vectors.sparkSession)
    keyed_df = _with_dedup_key(vectors, id_column, vector_column, label_column)
    distinct_df = checkpoint(
        keyed_df.dropna(subset="key")
        .groupBy("key", "label", "vector")
        .agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    matches_df = checkpoint(
        _search_shard_pairs(
            _build_shard_graphs(distinct_df, threshold, settings), threshold, settings
        )
    )
    matched_nodes_df = (
        distinct_df.join(
            matches_df.groupBy("node").agg(F.sum("n_links").alias("n_links")),
            "node",
            "left",
        )
        .selectExpr(
            "node", "key", "first", "coalesce(n_links, 0) + copies - 1 AS n_links"
        )
        .filter("n_links > 0")
    )
    components_df = propagate_component_min(
        matched_nodes_df, matches_df.filter("node != other"), "first"
    )
    component_id = F.coalesce("first", "vec_id")
    return salted_join(
        keyed_df.select("vec_id", "key"), components_df, "key", "left"
    ).select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def _with_dedup_key(
    vectors: DataFrame, id_column: str, vector_column: str, label_column: str | None
) -> DataFrame:
    """Add a hash ``key`` shared by exact duplicates, or null for rows that cannot be matched."""
    df = vectors.select(
        column_named(id_column).cast("long").alias("vec_id"),
        column_named(vector_column).alias("vector"),
        (column_named(label_column) if label_column else F.lit(0)).alias("label"),
    )
    is_valid = F.isnotnull("vec_id") & F.isnotnull("label") & is_usable(F.col("vector"))
    hashes = (
        F.xxhash64(F.lit(half), "label", "vector").alias(half)
        for half in ("high", "low")
    )
    return df.withColumn("key", F.when(is_valid, F.struct(*hashes)))


def _build_shard_graphs(
    distinct_df: DataFrame, threshold: float, settings: GraphSettings
) -> DataFrame:
    """Build one HNSW graph row per ``shard`` of each ``family`` (label and vector dimension)."""
    df = distinct_df.withColumn(
        "family", F.to_json(F.struct("label", F.size("vector")))
    )
    n_shards = F.ceil(F.count("*") / settings.shard_size).alias("n_shards")
    group_columns = ("family", "n_shards", "shard")

    def build_shard(key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by("order")
        unit_vectors = normalize_rows(as_matrix(table["vector"]))
        graph = HnswGraph.build(
            unit_vectors, settings.degree, settings.beam, threshold, settings.seed
        )
        nodes = table["node"].to_numpy()
        copies = table["copies"].to_numpy()
        content = to_archive(
            _Shard(nodes, copies, unit_vectors, graph.edges, graph.hosts)._asdict()
        )
        return pa.Table.from_pylist(
            [{**dict(zip(group_columns, key)), "content": content}]
        )

    return (
        balanced_join(df, checkpoint(df.groupBy("family").agg(n_shards)), "family")
        .withColumns(
            {"shard": F.pmod("key.high", "n_shards"), "order": F.col("key.low")}
        )
        .select(*group_columns, "order", "node", "copies", "vector")
        .groupBy(*group_columns)
        .applyInArrow(
            build_shard, "family string, n_shards long, shard long, content binary"
        )
    )


def _search_shard_pairs(
    graphs_df: DataFrame, threshold: float, settings: GraphSettings
) -> DataFrame:
    """For each shard pair, return every matched ``node``, its ``n_links`` and root (``other``)."""

    def search_pair(pair: pa.Table) -> pa.Table:
        shards = [
            _Shard(**from_archive(content))
            for content in pair.sort_by("shard")["content"]
        ]
        return _summarise_matches(
            shards[0],
            shards[-1],
            _match_shards(shards[0], shards[-1], threshold, settings),
        )

    return (
        graphs_df.withColumn("partner", explode_range(F.col("n_shards")))
        .groupBy("family", F.least("shard", "partner"), F.greatest("shard", "partner"))
        .applyInArrow(search_pair, "node long, n_links long, other long")
    )


class _Shard(NamedTuple):
    nodes: np.ndarray
    copies: np.ndarray
    units: np.ndarray
    edges: np.ndarray
    hosts: np.ndarray

    def search(self, threshold: float, settings: GraphSettings) -> AuditedSearch:
        graph = HnswGraph(self.units.astype(np.float32), self.edges, self.hosts)
        return AuditedSearch(graph, self.units, threshold, settings)


def _match_shards(
    left: _Shard, right: _Shard, threshold: float, settings: GraphSettings
) -> np.ndarray:
    """Return a boolean matrix of the (left, right) pairs matched in either search direction."""
    matches = np.zeros((len(left.nodes), len(right.nodes)), bool)
    for query_idx, vector_idx, verified in right.search(threshold, settings).links(
        left.units
    ):
        matches[np.ix_(query_idx, vector_idx)] |= verified
        if left is right:
            matches[np.ix_(vector_idx, query_idx)] |= verified.T
            matches[query_idx, query_idx] = False
    if left is not right:
        for query_idx, vector_idx, verified in left.search(threshold, settings).links(
            right.units
        ):
            matches[np.ix_(vector_idx, query_idx)] |= verified.T
    return matches


def _summarise_matches(left: _Shard, right: _Shard, matches: np.ndarray) -> pa.Table:
    left_counts = np.zeros_like(left.copies)
    right_counts = np.zeros_like(right.copies)
    forest = UnionFind()
    matched_rows = np.flatnonzero(matches.any(axis=1))
    for start in range(0, len(matched_rows), _ROWS_PER_BATCH):
        rows = matched_rows[start : start + _ROWS_PER_BATCH]
        columns = np.flatnonzero(matches[rows].any(axis=0))
        block, node_ids = (
            matches[rows].take(columns, axis=1).astype(float),
            left.nodes[rows],
        )
        left_counts[rows] = block @ right.copies[columns]
        if left is not right:
            right_counts[columns] += np.int64(left.copies[rows] @ block)
        # For connectivity, it suffices to union each column with one of its matching rows,
        # then union rows that share a column.
        forest.add(node_ids[block.argmax(axis=0)], right.nodes[columns])
        forest.add(*(node_ids[endpoints] for endpoints in np.nonzero(block @ block.T)))
    n_links = np.r_[left_counts, right_counts]
    nodes = np.r_[left.nodes, right.nodes][n_links > 0]
    return pa.table(
        {"node": nodes, "n_links": n_links[n_links > 0], "other": forest.find(nodes)}
    )
