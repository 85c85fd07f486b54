"""Assign grid cells to rows as join keys, so that a proximity join becomes an equi-join.

One side is keyed by its containing cell and the other is replicated to every cell within its
search radius, so a nearby pair shares exactly one cell.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairnway.functions.coordinates import Position, is_valid
from cairnway.functions.sphere import vector_from_columns, unit_vector, vector_columns

CELL = "_cell"

# Unit vector column prefixes for the single-cell side and the replicated side of the join.
OWN, REACHING = "_own_", "_reaching_"


def with_grid_cell(
    df: DataFrame,
    position: Position,
    cell_size: float,
    extra_keys: Sequence[Column] = (),
) -> DataFrame:
    """Return the valid rows with their containing ``CELL``; ``extra_keys`` adds grid dimensions."""
    cell = F.xxhash64(
        *(F.floor(coord / cell_size) for coord in vector_from_columns(OWN)), *extra_keys
    )
    with_vectors = df.filter(is_valid(position)).withColumns(
        vector_columns(OWN, unit_vector(position))
    )
    return with_vectors.withColumn(CELL, cell)


def explode_to_nearby_cells(
    df: DataFrame,
    position: Position,
    cell_size: float,
    radius: float,
    extra_key_arrays: Sequence[Column] = (),
) -> DataFrame:
    """Explode each valid row to every ``CELL`` within ``radius``, given as a chord length.

    Each column in ``extra_key_arrays`` is exploded as an additional grid dimension.
    """

    def get_index_range(coord: Column) -> Column:
        # A spherical cap is nearly flat, so it has little extent along an axis close to its normal.
        extent = radius * F.least(F.sqrt(1.0001 - coord * coord) + radius, F.lit(1.0))
        return F.sequence(
            F.floor((coord - extent) / cell_size), F.floor((coord + extent) / cell_size)
        )

    index_ranges = [
        *map(get_index_range, vector_from_columns(REACHING)),
        *extra_key_arrays,
    ]
    index_cols = [f"_index{i}" for i in range(len(index_ranges))]
    df = df.filter(is_valid(position)).withColumns(
        vector_columns(REACHING, unit_vector(position))
    )
    for index_col, index_range in zip(index_cols, index_ranges):
        df = df.withColumn(index_col, F.explode(index_range))
    return df.withColumn(CELL, F.xxhash64(*index_cols)).drop(*index_cols)
