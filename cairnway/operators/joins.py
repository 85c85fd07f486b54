"""Equi-joins that handle data skew by broadcasting a small side or salting hot keys."""

from __future__ import annotations

import math
from collections.abc import Callable, Collection, Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

from cairnway.functions.values import column_named
from cairnway.session import checkpoint, checkpoint_with_count_bounds

BROADCAST_LIMIT_SETTING = "spark.cairnway.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 1024 * 1024

SALT = "_lane"
ROWS_PER_LANE = 10_000
BROADCAST_HOT_KEYS = 2**17

_SAMPLES_PER_SALT = 100
_SALT_COUNT_COLUMNS = ("_left_lanes", "_right_lanes")
_NESTED_TYPES = (ArrayType, MapType, VariantType)


def fits_broadcast(
    df: DataFrame, max_rows: int | None = None, at_most: float = math.inf
) -> bool:
    """Check whether ``df`` fits within ``spark.cairnway.broadcastBytes`` and ``max_rows``.

    The scan stops once the row limit is exceeded, so a large table is not read in full. The row
    count is skipped if ``at_most``, a known upper bound on it, is already within the limit.
    """
    max_bytes = int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )
    fields = list(_flatten_fields(df.schema))
    fixed_bytes = 8 * (len(fields) + 1)
    row_limit = min(max_bytes // fixed_bytes, max_rows or max_bytes)
    if row_limit <= 0 or (
        at_most > row_limit and df.select().offset(row_limit).take(1)
    ):
        return False
    var_width_cols = [
        F.to_json(col) if isinstance(data_type, _NESTED_TYPES) else col
        for col, data_type in fields
        if isinstance(data_type, (StringType, BinaryType, *_NESTED_TYPES))
    ]
    if not var_width_cols:
        return True
    row_bytes = sum(
        (F.coalesce(F.octet_length(col), F.lit(0)) for col in var_width_cols),
        fixed_bytes,
    )
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= max_bytes


def _flatten_fields(
    schema: StructType, get_column: Callable[[str], Column] = column_named
) -> Iterator[tuple[Column, DataType]]:
    """Yield the column and data type of each field, recursively flattening structs."""
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield from _flatten_fields(field.dataType, get_column(field.name).getField)
        else:
            yield get_column(field.name), field.dataType


def resolve_right_names(
    left: DataFrame, right: DataFrame, keys: Collection[str] = ()
) -> dict[str, str]:
    """Map each right column to its name after a join, appending ``_right`` on a conflict."""
    reserved_names = {name.lower() for name in left.columns} - {
        key.lower() for key in keys
    }
    used_names = {name.lower() for name in left.columns + right.columns}
    right_names = {}
    for name in right.columns:
        right_names[name] = name
        while (
            name.lower() in reserved_names and right_names[name].lower() in used_names
        ):
            right_names[name] += "_right"
        used_names.add(right_names[name].lower())
    return right_names


def require_unused_columns(names: Collection[str], *tables: DataFrame) -> None:
    """Raise ``ValueError`` if any table already has a column that the join will add."""
    if conflicts := set(names) & {
        name.lower() for table in tables for name in table.columns
    }:
        raise ValueError(
            f"rename {sorted(conflicts)} first: the join adds columns of that name"
        )


def balanced_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    right_at_most: float = math.inf,
) -> DataFrame:
    """Equi-join two tables without sending all rows of a hot key to one task.

    Broadcasts the right side if it fits, and otherwise falls back to :func:`salted_join`. Both
    sides are read more than once, so checkpoint any input that is expensive to compute. ``how`` is
    ``inner``, ``left``, ``semi`` or ``anti``. Passing ``right_at_most``, a known upper bound on the
    right row count, can avoid a scan.
    """
    keys = _join_keys(on, how)
    if fits_broadcast(right, at_most=right_at_most):
        return left.join(F.broadcast(right), keys, how)
    return salted_join(left, right, keys, how)


def salted_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join two large tables, salting hot keys with :func:`salt_skewed_keys`."""
    keys = _join_keys(on, how)
    if how in ("semi", "anti"):
        right = right.select(*keys).distinct()
    right_per_lane = ROWS_PER_LANE if how == "inner" else None
    left, right = salt_skewed_keys(left, right, keys, ROWS_PER_LANE, right_per_lane)
    # Catalyst's size estimates ignore the rows that explode adds, so it must not broadcast here.
    return left.join(right.hint("merge"), [*keys, SALT], how).drop(SALT)


def _join_keys(on: str | Sequence[str], how: str) -> list[str]:
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"how must be inner, left, semi or anti, not {how!r}")
    return [on] if isinstance(on, str) else list(on)


def salt_skewed_keys(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_per_lane: int,
    right_per_lane: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Add ``SALT`` to both sides so that each matching pair shares exactly one salt bucket (lane).

    If a key has more than ``left_per_lane`` left rows, they are distributed across salt buckets and
    its right rows are replicated to each bucket. Setting ``right_per_lane`` also does the same in
    the other direction. All other keys use a single bucket and are not replicated.
    """
    key_load = _sample_key_load(left, keys, left_per_lane, "_left_lanes").unionByName(
        _sample_key_load(right, keys, right_per_lane, "_right_lanes"),
        allowMissingColumns=True,
    )
    hot_keys, n_hot_keys = checkpoint_with_count_bounds(_find_hot_keys(key_load, keys))
    if n_hot_keys == 0:
        return left.withColumn(SALT, F.lit(0)), right.withColumn(SALT, F.lit(0))

    def add_salt(df: DataFrame, salt_col: str, other_salt_col: str) -> DataFrame:
        n_salts, n_other_salts = (
            F.coalesce(f"{name}s", F.lit(1)) for name in (salt_col, other_salt_col)
        )
        return (
            _with_salt_counts(
                df.withColumn("_salt", _row_hash(df)), keys, hot_keys, n_hot_keys
            )
            .withColumn(salt_col, F.pmod("_salt", n_salts))
            .withColumn(
                other_salt_col, F.explode(F.sequence(F.lit(0), n_other_salts - 1))
            )
            .withColumn(SALT, F.shiftleft("_left_lane", 32) + F.col("_right_lane"))
            .select(*map(column_named, df.columns), SALT)
        )

    return add_salt(left, "_left_lane", "_right_lane"), add_salt(
        right, "_right_lane", "_left_lane"
    )


def _sample_key_load(
    df: DataFrame, keys: Sequence[str], rows_per_salt: int | None, load_col: str
) -> DataFrame:
    """Sample the rows' keys, weighting each by the fraction of a salt bucket it represents."""
    if rows_per_salt is None:
        return df.select(*keys, F.lit(0.0).alias(load_col)).limit(0)
    n_samples = min(_SAMPLES_PER_SALT, rows_per_salt)
    weighted_keys = df.select(*keys, F.lit(1 / n_samples).alias(load_col))
    return weighted_keys.sample(fraction=n_samples / rows_per_salt, seed=0)


def _find_hot_keys(key_load: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the hot keys and the number of salt buckets each side needs.

    The counts are estimated from a sample. They affect only partitioning, never the join result.
    """
    salt_counts = (
        F.greatest(F.ceil(F.sum(name)), F.lit(1)).alias(name)
        for name in _SALT_COUNT_COLUMNS
    )
    counts_by_key = key_load.groupBy(
        *(F.col(key).alias(f"_hot_{key}") for key in keys)
    ).agg(*salt_counts)
    return counts_by_key.filter(F.greatest(*_SALT_COUNT_COLUMNS) > 1)


def _with_salt_counts(
    df: DataFrame, keys: Sequence[str], hot_keys: DataFrame, n_hot_keys: int
) -> DataFrame:
    """Look up the salt counts for each row's key without skewing the lookup join itself.

    If there are too many hot keys, only the hottest are broadcast, and their rows are distributed
    by row hash in the shuffle join that looks up the rest. The remaining keys need no more buckets
    than the smallest salt count among the broadcast keys.
    """
    join_condition = [F.col(key).eqNullSafe(F.col(f"_hot_{key}")) for key in keys]
    if n_hot_keys <= BROADCAST_HOT_KEYS:
        return df.join(F.broadcast(hot_keys), join_condition, "left")

    salt_count = F.greatest(*_SALT_COUNT_COLUMNS)
    hottest_keys = checkpoint(
        hot_keys.orderBy(salt_count.desc()).limit(BROADCAST_HOT_KEYS)
    )
    n_buckets = hottest_keys.agg(F.min(salt_count)).first()[0]
    lookup_salt = F.when(
        salt_count.isNull(), F.pmod("_salt", F.lit(n_buckets))
    ).otherwise(F.col("_salt"))
    replicated_keys = hot_keys.withColumn(
        "_hot_way", F.explode(F.sequence(F.lit(0), F.lit(n_buckets - 1)))
    )
    return (
        df.join(F.broadcast(hottest_keys), join_condition, "left")
        .withColumns({"_way": lookup_salt, "_known": F.struct(*_SALT_COUNT_COLUMNS)})
        .drop(*hot_keys.columns)
        .join(
            replicated_keys.hint("merge"),
            [*join_condition, F.col("_way") == F.col("_hot_way")],
            "left",
        )
        .withColumns(
            {name: F.coalesce(f"_known.{name}", name) for name in _SALT_COUNT_COLUMNS}
        )
    )


def _row_hash(df: DataFrame) -> Column:
    """Hash each row with its partition ID, which spreads duplicates and is stable across retries.

    A random salt would depend on the order in which a retried task happens to fetch its rows.
    """
    fields = _flatten_fields(df.schema)
    scalar_cols = (
        col for col, data_type in fields if not isinstance(data_type, _NESTED_TYPES)
    )
    return F.xxhash64(F.spark_partition_id(), *scalar_cols)
