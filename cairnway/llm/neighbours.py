"""Approximate nearest neighbour search by inner product: scan one-bit codes, rerank candidates.

Vectors are hash-partitioned by id into shards, and queries into blocks. Each task searches one
shard for one block, so neither side is broadcast and dense clusters of vectors cannot cause skew.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cairnway.functions.values import column_named
from cairnway.llm.archive import from_archive, to_archive
from cairnway.llm.bit_codes import BitCodes, random_rotation
from cairnway.llm.vectors import (
    as_matrix,
    explode_range,
    inner_products,
    is_usable,
    rank_within_groups,
    normalize_rows,
)
from cairnway.session import checkpoint, ship_package

VECTORS_PER_SHARD = 8192
QUERIES_PER_BLOCK = 8192

_ESTIMATES_PER_BATCH = 2**17
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class BitCodeIndex:
    """An index of valid vectors. ``shards`` holds their bit codes and, for reranking, originals."""

    shards: DataFrame
    n_shards: int
    least_bits: int
    seed: int


def build_bit_code_index(
    vectors: DataFrame,
    least_bits: int = 256,
    seed: int = 0,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> BitCodeIndex:
    """Build an index of vectors quantized to one bit per dimension, at least ``least_bits`` each.

    Rows are skipped if the id is null, or if the vector is null, zero or has a null or non-finite
    component. Other columns are ignored, and empty input produces an empty index.
    """
    ship_package(vectors.sparkSession)
    n_shards = max(math.ceil(vectors.count() / VECTORS_PER_SHARD), 1)

    def encode_shard(key: tuple, table: pa.Table) -> pa.Table:
        values = as_matrix(table["vector"])
        codes = BitCodes.encode(
            values, random_rotation(values.shape[1], least_bits, seed)
        )
        originals = to_archive({"ids": table["id"].to_numpy(), "values": values})
        row = {"length": key[0], "shard": key[1], "codes": to_archive(vars(codes))}
        return pa.Table.from_pylist([{**row, "originals": originals}])

    shards = (
        _prepare_vectors(vectors, id_column, vector_column, "shard", n_shards)
        .groupBy("length", "shard")
        .applyInArrow(
            encode_shard, "length int, shard long, codes binary, originals binary"
        )
    )
    return BitCodeIndex(checkpoint(shards), n_shards, least_bits, seed)


def nearest_neighbours(
    index: BitCodeIndex,
    queries: DataFrame,
    k: int = 20,
    confidence: float = 3.0,
    exclude_own_id: bool = True,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Find up to ``k`` approximate nearest neighbours of each query by inner product.

    Returns ``query_id``, ``rank`` (one-based), ``vec_id`` and ``score``, the exact inner product in
    double precision. Ties are broken by the smaller id. A vector is reranked unless its estimate is
    more than ``confidence`` standard deviations below the ``k``-th exact score in its shard. At the
    default of 3, even a borderline neighbour is missed only about 1 time in 700.

    Invalid queries (see :func:`build_bit_code_index`) return no rows. A query is compared only with
    vectors of the same dimension. Both sides are deduplicated by id, keeping the lexicographically
    greatest vector.
    """
    if k < 1 or confidence < 0:
        raise ValueError("k must be positive, and confidence not negative")
    n_blocks = max(math.ceil(queries.count() / QUERIES_PER_BLOCK), 1)
    shards = index.shards.withColumn("block", explode_range(F.lit(n_blocks)))
    blocks = _prepare_vectors(queries, id_column, vector_column, "block", n_blocks)
    search = _ShardSearch(k, confidence, exclude_own_id, index.least_bits, index.seed)
    keys = ("length", "shard", "block")
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        shards.groupBy(*keys)
        .cogroup(
            blocks.withColumn("shard", explode_range(F.lit(index.n_shards))).groupBy(
                *keys
            )
        )
        .applyInArrow(
            lambda shard, block: search(shard, block),
            "query_id long, vec_id long, score double",
        )
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .filter(F.col("rank") <= k)
    )


def neighbour_recall(
    index: BitCodeIndex, queries: DataFrame, confidence: float = 3.0, **kwargs: object
) -> float:
    """Return the recall of :func:`nearest_neighbours` on ``queries``.

    The ground truth is computed by brute force, so pass a sample of queries. Returns 1 if there
    are no true neighbours.
    """
    approximate, exact = (
        nearest_neighbours(index, queries, confidence=level, **kwargs).select(
            "query_id", "vec_id"
        )
        for level in (confidence, math.inf)
    )
    joined = exact.join(
        approximate.withColumn("is_found", F.lit(1)), exact.columns, "left"
    )
    n_found, n_true = joined.agg(F.count("is_found"), F.count("*")).first()
    return n_found / n_true if n_true else 1.0


def _prepare_vectors(
    df: DataFrame,
    id_column: str,
    vector_column: str,
    bucket_column: str,
    n_buckets: int,
) -> DataFrame:
    """Drop invalid vectors, deduplicate by ``id``, and add the ``length`` and a hash bucket."""
    vec_id = column_named(id_column).cast("long")
    vector = column_named(vector_column)
    return (
        df.filter(vec_id.isNotNull() & is_usable(vector))
        .groupBy(vec_id.alias("id"))
        .agg(F.max(vector).alias("vector"))
        .withColumns(
            {
                "length": F.size("vector"),
                bucket_column: F.pmod(F.xxhash64("id"), F.lit(n_buckets)),
            }
        )
    )


@dataclass(frozen=True)
class _ShardSearch:
    k: int
    confidence: float
    exclude_own_id: bool
    least_bits: int
    seed: int

    def __call__(self, shard: pa.Table, block: pa.Table) -> pa.Table:
        if not (len(shard) and len(block)):
            return _RESULT_SCHEMA.empty_table()
        codes = BitCodes(**from_archive(shard["codes"][0]))
        ids, values = from_archive(shard["originals"][0]).values()
        batches = block.to_batches(max(_ESTIMATES_PER_BATCH // len(ids), 1))
        return pa.Table.from_batches(
            self._nearest(codes, ids, values, batch) for batch in batches
        )

    def _nearest(
        self,
        codes: BitCodes,
        ids: np.ndarray,
        values: np.ndarray,
        batch: pa.RecordBatch,
    ) -> pa.RecordBatch:
        query_ids = batch["id"].to_numpy()
        queries = as_matrix(batch["vector"])
        query_idx, vector_idx = np.nonzero(
            self._contenders(codes, values, normalize_rows(queries))
        )
        if self.exclude_own_id:
            not_self_match = query_ids[query_idx] != ids[vector_idx]
            query_idx = query_idx[not_self_match]
            vector_idx = vector_idx[not_self_match]
        scores = inner_products(queries, query_idx, values, vector_idx)
        order = np.lexsort([ids[vector_idx], -scores, query_idx])
        top_k = order[rank_within_groups(query_idx[order]) < self.k]
        return pa.record_batch(
            [query_ids[query_idx[top_k]], ids[vector_idx[top_k]], scores[top_k]],
            _RESULT_SCHEMA,
        )

    def _contenders(
        self, codes: BitCodes, values: np.ndarray, unit_queries: np.ndarray
    ) -> np.ndarray:
        """Return a mask of vectors whose upper bound reaches a lower bound on the k-th score."""
        if self.confidence == math.inf:
            return np.ones((len(unit_queries), len(values)), bool)
        n_needed = min(self.k + self.exclude_own_id, len(values))
        shortlist_size = min(2 * n_needed, len(values))
        rotation = random_rotation(values.shape[1], self.least_bits, self.seed)
        estimate, stddev = codes.estimate(unit_queries, rotation)
        shortlist = np.argpartition(estimate, -shortlist_size, axis=1)[
            :, -shortlist_size:
        ]
        query_idx = np.repeat(np.arange(len(unit_queries)), shortlist_size)
        exact = inner_products(
            unit_queries, query_idx, values, shortlist.ravel()
        ).reshape(shortlist.shape)
        threshold = np.sort(exact, axis=1)[:, [-n_needed]]
        is_candidate = estimate + self.confidence * stddev >= threshold - 1e-9 * np.abs(
            threshold
        )
        np.put_along_axis(is_candidate, shortlist, True, axis=1)
        return is_candidate
