"""Compact a Parquet table's small files into larger ones without changing its data.

New files are staged and verified, then committed with a single rename to a *journal* directory
next to the table. Each partition directory is then swapped for its replacement. After a crash, the
next run completes pending swaps first. Replaced files are moved to ``_replaced-*``, never deleted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cairnway import filesystem
from cairnway.filesystem import literal_pattern
from cairnway.functions.values import column_named
from cairnway.operators.joins import balanced_join
from cairnway.session import checkpoint
from cairnway.sources.csv_files import relative_file_path
from cairnway.sources.parquet import stored_schema

ROWS_PER_FILE = 1_000_000

_SWAP_TARGET = "swap_for"


def compact_table(
    spark: SparkSession, path: str, rows_per_file: int = ROWS_PER_FILE
) -> list[str]:
    """Compact each partition into the fewest files of at most ``rows_per_file`` rows each.

    Returns the rewritten directories, relative to ``path``. Already compact partitions are skipped.
    Concurrent writes are not supported, but files added after an interrupted run are preserved.
    """
    if rows_per_file < 1:
        raise ValueError("a file must be allowed at least one row")
    path = filesystem.qualify_path(spark, path)
    if filesystem.exists(spark, f"{path}/_spark_metadata"):
        raise ValueError(
            f"the files of {path} are listed in a sink's log, and must stay"
        )
    journal = (
        f"{filesystem.parent_path(spark, path)}/_compacted-{path.rpartition('/')[2]}"
    )
    recovered = _commit_compacted_partitions(spark, path, journal)
    if stored_schema(spark, path) is None:
        return recovered

    df = _read(spark, path)
    files = checkpoint(_find_files_to_compact(df, path, rows_per_file))
    folders = [
        f"{path}/{row.folder}" for row in files.select("folder").distinct().collect()
    ]
    if folders:
        with filesystem.staged(spark, journal) as staging_dir:
            _write_and_verify(_read(spark, *folders), files, staging_dir, rows_per_file)
    return sorted({*recovered, *_commit_compacted_partitions(spark, path, journal)})


def _read(spark: SparkSession, *folders: str) -> DataFrame:
    """Read each stored record as a ``row`` struct, with its ``file`` and in-file ``row_no``."""
    reader = spark.read.options(recursiveFileLookup=True, mergeSchema=True)
    return reader.parquet(*map(literal_pattern, folders)).select(
        F.struct("*").alias("row"),
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.row_index").alias("row_no"),
    )


def _find_files_to_compact(df: DataFrame, path: str, rows_per_file: int) -> DataFrame:
    """List files in uncompacted partitions, with their row offset in the partition (``before``)."""
    folder = F.regexp_replace(
        relative_file_path(df.sparkSession, F.col("file"), path), "/?[^/]*$", ""
    )
    window = Window.partitionBy("folder")
    n_files, n_rows, max_rows = (
        agg("count").over(window) for agg in (F.count, F.sum, F.max)
    )
    is_compact = (n_files == F.ceil(n_rows / rows_per_file)) & (
        max_rows <= rows_per_file
    ) | (max_rows == 0)
    row_offset = F.sum("count").over(window.orderBy("file")) - F.col("count")
    swap_target = F.concat_ws("-", n_files, F.hex("folder"))
    reader = df.sparkSession.read.format("binaryFile").option(
        "recursiveFileLookup", True
    )
    all_files = reader.load(literal_pattern(path)).select(
        "_metadata.file_path", F.lit(0)
    )
    return (
        df.select("file", F.lit(1).alias("count"))
        .union(all_files)
        .groupBy("file")
        .agg(F.sum("count").alias("count"))
        .withColumn("folder", folder)
        .withColumns(
            {"is_compact": is_compact, "before": row_offset, _SWAP_TARGET: swap_target}
        )
        .filter("NOT is_compact")
    )


def _write_and_verify(
    df: DataFrame, files: DataFrame, staging_dir: str, rows_per_file: int
) -> None:
    """Write full files plus any remainder per partition, then verify checksums against ``df``."""
    source_df = balanced_join(df, files.select("file", "before", _SWAP_TARGET), "file")
    output_df = source_df.repartition(
        _SWAP_TARGET, F.expr(f"(before + row_no) div {rows_per_file}")
    )
    writer = output_df.select("row.*", _SWAP_TARGET).write.option(
        "maxRecordsPerFile", rows_per_file
    )
    writer.partitionBy(_SWAP_TARGET).parquet(staging_dir)

    swap_target = F.regexp_extract("file", f"{_SWAP_TARGET}=([^/]*)/[^/]*$", 1)
    staged_df = _read(df.sparkSession, staging_dir).withColumn(
        _SWAP_TARGET, swap_target
    )
    if _compute_checksums(staged_df) != _compute_checksums(source_df):
        raise RuntimeError(
            "the compacted files do not hold the rows of those they would replace"
        )


def _compute_checksums(df: DataFrame) -> set[tuple]:
    flat_df = df.select("row.*", _SWAP_TARGET)
    values: list[Column] = [
        F.to_json(column_named(name)) if "map<" in dtype else column_named(name)
        for name, dtype in flat_df.dtypes
    ]
    row_hash = F.xxhash64(*values, *map(F.isnull, values)).cast("decimal(20)")
    return set(
        flat_df.groupBy(_SWAP_TARGET).agg(F.count("*"), F.sum(row_hash)).collect()
    )


def _commit_compacted_partitions(
    spark: SparkSession, path: str, journal: str
) -> list[str]:
    """Swap in each partition from the journal, skipping any whose live file count has changed."""
    if not filesystem.exists(spark, journal):
        return []
    swapped = []
    parent_dir = filesystem.parent_path(spark, path)
    for name in filesystem.list_child_names(spark, journal):
        n_files, folder = name.removeprefix(f"{_SWAP_TARGET}=").split("-")
        folder = bytes.fromhex(folder).decode()
        live_dir = f"{path}/{folder}"
        compacted_dir = f"{journal}/{name}"
        if filesystem.exists(spark, f"{journal}/_old/{name}"):
            for new_file in filesystem.list_child_names(spark, live_dir):
                filesystem.rename(
                    spark, f"{live_dir}/{new_file}", f"{compacted_dir}/{new_file}"
                )
            if filesystem.exists(spark, live_dir):
                filesystem.move_to_trash(spark, live_dir, parent_dir)
        elif len(filesystem.list_child_names(spark, live_dir)) == int(n_files):
            filesystem.rename(spark, live_dir, f"{journal}/_old/{name}")
        else:
            continue
        filesystem.rename(spark, compacted_dir, live_dir)
        swapped.append(folder)
    filesystem.move_to_trash(spark, journal, parent_dir)
    return swapped
