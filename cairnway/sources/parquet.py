"""Read and write Parquet tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cairnway import filesystem
from cairnway.filesystem import Paths, literal_pattern, to_path_list
from cairnway.functions.values import column_named
from cairnway.operators.joins import balanced_join
from cairnway.session import create_local_df

WRITE_MODES = ("create", "errorifexists", "append", "ignore", "overwrite")


def parquet_scan(
    spark: SparkSession,
    paths: Paths,
    merge_schema: bool = False,
    schema: StructType | str | None = None,
) -> DataFrame:
    """Read Parquet files, directories or glob patterns into a single DataFrame.

    With ``merge_schema``, the schemas of all files are merged by column name.
    An explicit ``schema`` skips inference, and gives an empty DataFrame if ``paths`` is empty.
    """
    if not paths and schema is not None:
        return create_local_df(spark, [], schema)
    reader = spark.read.option("mergeSchema", merge_schema)
    return (reader if schema is None else reader.schema(schema)).parquet(
        *to_path_list(paths)
    )


def read_back(df: DataFrame, path: str) -> DataFrame:
    """Read the Parquet table at ``path`` using the schema and column order of ``df``."""
    stored_df = parquet_scan(df.sparkSession, literal_pattern(path), schema=df.schema)
    return stored_df.select(*map(column_named, df.columns))


def read_batches(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read all batches published under ``path``, or return an empty DataFrame if there are none."""
    if not filesystem.exists(spark, path):
        return create_local_df(spark, [], schema)
    return spark.read.schema(schema).parquet(
        literal_pattern(path), recursiveFileLookup=True
    )


def parquet_sink(
    df: DataFrame,
    path: str,
    mode: str = "create",
    partition_by: Sequence[str] = (),
    compression: str = "snappy",
) -> bool:
    """Write ``df`` as a Parquet table, and return whether anything was written.

    ``mode`` controls what happens if ``path`` exists: ``create`` (or ``errorifexists``) raises
    ``FileExistsError`` and ``ignore`` skips the write. ``append`` adds rows, but raises on a column
    type mismatch. ``overwrite`` writes to a staging directory and then swaps it in, so a failed
    write leaves the old table intact. The replaced table is kept alongside as ``_replaced-*``.
    """
    if mode not in WRITE_MODES:
        raise ValueError(f"mode must be one of {WRITE_MODES}, not {mode!r}")
    spark = df.sparkSession
    writer = partitioned_writer(df, partition_by, compression)
    if not filesystem.exists(spark, path):
        writer.parquet(path)
    elif mode == "overwrite":
        with filesystem.staged(spark, path, replace=True) as staging_path:
            writer.parquet(staging_path)
    elif mode == "append":
        _validate_column_types(df, path)
        writer.mode("append").parquet(path)
    elif mode == "ignore":
        return False
    else:
        raise FileExistsError(path)
    return True


def stored_schema(spark: SparkSession, path: str) -> StructType | None:
    """Return the schema of a data file in the table at ``path``, or ``None`` if it has no files."""
    try:
        return spark.read.parquet(
            literal_pattern(path), recursiveFileLookup=True
        ).schema
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return None


def write_atomically(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a new table atomically and return a DataFrame that reads from it."""
    with filesystem.staged(df.sparkSession, path) as staging_path:
        parquet_sink(df, staging_path, partition_by=partition_by)
    return read_back(df, path)


def replace_partitions(
    updates_df: DataFrame,
    path: str,
    key: str | Sequence[str],
    partition_by: Sequence[str],
    compression: str = "snappy",
) -> DataFrame:
    """Upsert ``updates_df`` into the table at ``path`` and return the rewritten partitions.

    ``key`` must uniquely identify a row and determine its partition. Incoming rows replace existing
    rows with the same key, so the upsert is idempotent. Files in other partitions are neither read
    nor modified. Partitions are swapped in one at a time, and the old ones are kept alongside the
    table as ``_replaced-*``; use a ``VersionedTable`` to replace them all atomically.
    """
    partition_id = F.to_json(F.struct(*partition_by))
    partitions_df = updates_df.select(*partition_by)
    affected_partitions = dict(
        partitions_df.distinct().select(partition_id, F.struct("*")).collect()
    )
    # Filter on literal values, one per partition directory, to enable partition pruning.
    existing_df = read_back(updates_df, path).filter(
        partition_id.isin(list(affected_partitions))
    )
    keys_df = updates_df.select([key] if isinstance(key, str) else list(key))
    merged_df = updates_df.unionByName(balanced_join(existing_df, keys_df, key, "anti"))
    spark = updates_df.sparkSession
    parent_dir = filesystem.parent_path(updates_df.sparkSession, path)
    with filesystem.temporary_folder(spark, parent_dir, "_staging") as temp_dir:
        partitioned_writer(merged_df, partition_by, compression).parquet(
            staging_path := f"{temp_dir}/draft"
        )
        for partition_path in filesystem.matches(
            spark, literal_pattern(staging_path) + "/*=*" * len(partition_by)
        ):
            filesystem.replace_path(
                spark,
                partition_path,
                path + partition_path.removeprefix(staging_path),
                parent_dir,
            )
    return create_local_df(spark, affected_partitions.values(), partitions_df.schema)


def partitioned_writer(
    df: DataFrame, partition_by: Sequence[str], compression: str = "snappy"
) -> DataFrameWriter:
    """Return a writer that emits one file per small partition and splits large ones over tasks."""
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    return df.write.partitionBy(*partition_by).option("compression", compression)


def _validate_column_types(df: DataFrame, path: str) -> None:
    incoming_types = {name.lower(): data_type for name, data_type in df.dtypes}
    for column in stored_schema(df.sparkSession, path) or ():
        stored_type = column.dataType.simpleString()
        if (
            incoming_type := incoming_types.get(column.name.lower(), stored_type)
        ) != stored_type:
            raise ValueError(
                f"column {column.name} is stored as {stored_type}, not as {incoming_type}"
            )
