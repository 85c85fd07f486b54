"""Shared helpers for embedding operators: vector validation, conversion and arithmetic."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

_PAIRS_AT_ONCE = 2**11


def is_usable(vector: Column) -> Column:
    """Return whether a vector is non-null, non-zero and has only finite components."""
    is_finite = F.forall(vector, lambda component: F.abs(component) < float("inf"))
    return F.coalesce(
        is_finite & F.exists(vector, lambda component: component != 0), F.lit(False)
    )


def explode_range(count: Column) -> Column:
    """Replicate a row ``count`` times, indexed from 0, to pair it with each shard or block."""
    return F.explode(F.sequence(F.lit(0).cast("long"), count - 1))


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert one or more valid, equal-length vectors to the rows of a float64 matrix."""
    return (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale non-zero rows to unit L2 norm, avoiding intermediate overflow and underflow."""
    scaled = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def rank_within_groups(group_ids: np.ndarray) -> np.ndarray:
    """Return each item's zero-based rank within its group. ``group_ids`` must be sorted."""
    return np.arange(len(group_ids)) - group_ids.searchsorted(group_ids)


def inner_products(
    left: np.ndarray,
    left_indices: np.ndarray,
    right: np.ndarray,
    right_indices: np.ndarray,
) -> np.ndarray:
    """Compute dot products of the given row pairs, summing in a fixed order so equal vectors tie."""
    products = np.empty(len(left_indices))
    for start in range(0, len(products), _PAIRS_AT_ONCE):
        batch = slice(start, start + _PAIRS_AT_ONCE)
        products[batch] = (left[left_indices[batch]] * right[right_indices[batch]]).sum(
            axis=1
        )
    return products
