"""Read CSV files into a DataFrame of raw records, splitting large files across tasks.

A quoted field may contain line breaks, so a line is not always a record. Spark's ``multiLine``
option handles this by reading each file in a single task. This module instead reads every file
as lines in Spark's input splits (blocks), and each scan task assembles its own records.

This requires knowing whether a block starts inside a quoted field, so multi-block files get a
first pass that computes a small summary of each block. Only the text of records that cross a
block boundary needs to be shuffled for reassembly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from urllib.parse import unquote, urlsplit

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cairnway import filesystem
from cairnway.filesystem import Paths, to_path_list
from cairnway.operators.joins import fits_broadcast
from cairnway.session import checkpoint, ship_package
from cairnway.sources.errors import fail_as_malformed, malformed
from cairnway.sources.hidden import require_no_hidden_data
from cairnway.sources.lines import (
    PREMATURE_CLOSING_QUOTE,
    UNCLOSED_QUOTE,
    QUOTED_FIELD_TOO_LONG,
    RecordAssembler,
    QuoteTransitions,
    is_non_empty,
    multiline_record_pattern,
    iter_block_runs,
)

FILE = "_file"
RECORD_POSITION = "_place"
TEXT = "_text"

# Treat larger multiline records as malformed, so they cannot exhaust a task's memory.
MAX_RECORD_BYTES = 2**28

_RECORDS_SCHEMA = f"{FILE} string, {RECORD_POSITION} long, {TEXT} string"
_FRAGMENTS_SCHEMA = f"{_RECORDS_SCHEMA}, offset long"
_BLOCK_SUMMARY_SCHEMA = "block long, uri string, offset long, ends_inside array<boolean>, n_begun array<long>"


def read_records(
    spark: SparkSession,
    paths: Paths,
    root: str | None = None,
    delimiter: str = ",",
    listed: bool = False,
) -> DataFrame:
    """Return one row per UTF-8 CSV record in ``paths`` (files, directories or glob patterns).

    ``FILE`` is the source path, relative to ``root`` if given. ``RECORD_POSITION`` is the record's
    index in its file, with the header at 0. ``TEXT`` is the raw record without its line ending (LF,
    CRLF, or a CR at the end of the file). Empty lines and a file's byte order mark are dropped.

    The job fails on invalid UTF-8, and on a quoted field that is never closed, closes mid-field on
    a later line, or runs past ``MAX_RECORD_BYTES``. Hidden data files that Spark would skip also
    raise an error, unless ``listed`` indicates that ``paths`` came from a Spark file listing.
    """
    if not listed:
        require_no_hidden_data(spark, paths)
    ship_package(spark)
    prefix = (
        "" if root is None else filesystem.absolute_path(spark, root).rstrip("/") + "/"
    )
    reader = _BlockReader(delimiter, prefix, MAX_RECORD_BYTES)
    text_df = spark.read.option("recursiveFileLookup", True).text(
        to_path_list(paths), lineSep="\n"
    )

    # Spark pushes file size filters down to the listing and sizes blocks from the remaining files.
    is_small = F.col("_metadata.file_size") <= _min_block_size(spark)
    records = _with_block_metadata(text_df.filter(is_small)).mapInArrow(
        reader.whole_records, _RECORDS_SCHEMA
    )
    large_files_df = _with_block_metadata(text_df.filter(~is_small))
    return (
        records
        if large_files_df.isEmpty()
        else records.union(_read_multi_block_records(large_files_df, reader))
    )


def _read_multi_block_records(lines_df: DataFrame, reader: _BlockReader) -> DataFrame:
    """Read records from files that may span multiple blocks."""
    summaries_df = lines_df.filter("NOT is_whole").mapInArrow(
        reader.summarise, _BLOCK_SUMMARY_SCHEMA
    )
    states_df = checkpoint(_starts(summaries_df))
    records = _with_block_start_state(lines_df, states_df, "left").mapInArrow(
        reader.whole_records, _RECORDS_SCHEMA
    )
    fragment_blocks_df = states_df.filter("starts_inside OR ends_inside")
    if fragment_blocks_df.isEmpty():
        return records
    fragments_df = _with_block_start_state(
        lines_df, fragment_blocks_df, "inner"
    ).mapInArrow(reader.parts, _FRAGMENTS_SCHEMA)
    return records.union(_merge_fragments(fragments_df, reader.delimiter))


def _min_block_size(spark: SparkSession) -> int:
    sql_conf = spark._jsparkSession.sessionState().conf()
    return min(sql_conf.filesMaxPartitionBytes(), sql_conf.filesOpenCostInBytes())


def _with_block_metadata(text_df: DataFrame) -> DataFrame:
    uri, offset, length = (
        F.col(f"_metadata.file_{name}")
        for name in ("path", "block_start", "block_length")
    )
    return text_df.select(
        F.xxhash64(uri, offset, length).alias("block"),
        uri.alias("uri"),
        offset.alias("offset"),
        (length == F.col("_metadata.file_size")).alias("is_whole"),
        F.col("value").alias("line"),
    )


def _starts(summaries_df: DataFrame) -> DataFrame:
    """Compute each block's start and end quote states and the position of its first new record.

    A block either resets the quote state to a fixed value, preserves it, or flips it.
    """
    file_window = Window.partitionBy("uri").orderBy("offset")
    preceding_blocks = file_window.rowsBetween(Window.unboundedPreceding, -1)
    from_outside = F.col("ends_inside")[0]
    from_inside = F.col("ends_inside")[1]
    flips_state = from_outside & ~from_inside
    reset_value = F.when(
        from_outside == from_inside, from_outside.cast("int") + F.col("n_flips")
    )
    start_state = (
        F.coalesce(F.last(reset_value, True).over(preceding_blocks), F.lit(0))
        + F.col("n_flips")
    ) % 2
    ends_inside, n_record_starts = (
        F.get(name, "state") for name in ("ends_inside", "n_begun")
    )
    has_unclosed_quote = ends_inside & F.lead("offset").over(file_window).isNull()
    error_expr = fail_as_malformed(F.col("uri"), F.lit(UNCLOSED_QUOTE))
    return (
        summaries_df.withColumn(
            "n_flips", F.count_if(flips_state).over(preceding_blocks)
        )
        .withColumn("state", start_state.cast("int"))
        .select(
            "block",
            (F.col("state") == 1).alias("starts_inside"),
            F.when(has_unclosed_quote, error_expr)
            .otherwise(ends_inside)
            .alias("ends_inside"),
            F.coalesce(F.sum(n_record_starts).over(preceding_blocks), F.lit(0)).alias(
                "first_place"
            ),
        )
    )


def _with_block_start_state(
    lines_df: DataFrame, states_df: DataFrame, how: str
) -> DataFrame:
    """Join lines to their block's start state, keeping each block contiguous and in order."""
    if fits_broadcast(states_df):
        return lines_df.join(F.broadcast(states_df), "block", how)
    joined_df = lines_df.withColumn("order", F.monotonically_increasing_id()).join(
        states_df, "block", how
    )
    return (
        joined_df.repartition("block")
        .sortWithinPartitions("block", "order")
        .drop("order")
    )


def _merge_fragments(fragments_df: DataFrame, delimiter: str) -> DataFrame:
    sorted_fragments = F.sort_array(F.collect_list(F.struct("offset", TEXT)))[TEXT]
    record_text = F.regexp_replace(F.array_join(sorted_fragments, "\n"), r"\r\z", "")
    error_expr = fail_as_malformed(F.col(FILE), F.lit(PREMATURE_CLOSING_QUOTE))
    validated_text = F.when(
        F.col(TEXT).rlike(multiline_record_pattern(delimiter)), F.col(TEXT)
    )
    record_bytes = F.sum(F.octet_length(TEXT) + 1).over(
        Window.partitionBy(FILE, RECORD_POSITION)
    )
    size_check = F.when(
        record_bytes > MAX_RECORD_BYTES,
        fail_as_malformed(F.col(FILE), F.lit(QUOTED_FIELD_TOO_LONG)),
    )
    fragments_df = fragments_df.withColumn(TEXT, size_check.otherwise(F.col(TEXT)))
    merged_df = fragments_df.groupBy(FILE, RECORD_POSITION).agg(record_text.alias(TEXT))
    return merged_df.withColumn(TEXT, validated_text.otherwise(error_expr))


@dataclass(frozen=True)
class _BlockReader:
    delimiter: str
    prefix: str
    max_record_bytes: int

    def summarise(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each block's end quote state and number of new records, for both start states."""
        for block, runs in groupby(iter_block_runs(batches), itemgetter(0)):
            ends_inside = [False, True]
            n_record_starts = [0, 0]
            for _, lines in runs:
                transitions = QuoteTransitions.of(lines, self.delimiter)
                non_empty = is_non_empty(lines)
                for start_state, in_quotes in enumerate(
                    map(transitions.chained, ends_inside)
                ):
                    ends_inside[start_state] = bool(in_quotes[-1])
                    n_record_starts[start_state] += np.count_nonzero(
                        non_empty & ~in_quotes[:-1]
                    )
            metadata = {name: [block[name]] for name in ("block", "uri", "offset")}
            yield pa.record_batch(
                {**metadata, "ends_inside": [ends_inside], "n_begun": [n_record_starts]}
            )

    def whole_records(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield the records that are fully contained in a single block."""
        for block, runs in groupby(iter_block_runs(batches), itemgetter(0)):
            path, assembler = self._open(block)
            for _, lines in runs:
                records = assembler.records(lines)
                if assembler.longest_joined > self.max_record_bytes:
                    raise malformed(path, QUOTED_FIELD_TOO_LONG)
                positions = np.arange(
                    assembler.next_place - len(records), assembler.next_place
                )
                paths = pa.repeat(path, len(records))
                yield pa.record_batch(
                    {FILE: paths, RECORD_POSITION: positions, TEXT: records}
                )
            if assembler.tail and block["is_whole"]:
                raise malformed(path, UNCLOSED_QUOTE)

    def parts(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the fragments of records that cross block boundaries."""
        for block, runs in groupby(iter_block_runs(batches), itemgetter(0)):
            path, assembler = self._open(block)
            for _, lines in runs:
                assembler.records(lines)
            lines_by_position = {
                block["first_place"] - 1: assembler.head,
                assembler.next_place: assembler.tail,
            }
            for position, lines in filter(itemgetter(1), lines_by_position.items()):
                text = "\n".join(pa.concat_arrays(lines).to_pylist())
                fragment = {
                    FILE: path,
                    RECORD_POSITION: position,
                    TEXT: text,
                    "offset": block["offset"],
                }
                yield pa.RecordBatch.from_pylist([fragment])

    def _open(self, block: dict) -> tuple[str, RecordAssembler]:
        path = unquote(urlsplit(block["uri"]).path).removeprefix(self.prefix)
        if block["is_whole"]:
            return path, RecordAssembler(path, self.delimiter, False, 0)
        if block.get("first_place") is None:
            raise RuntimeError(f"two scans cut {path} into different blocks")
        return path, RecordAssembler(
            path, self.delimiter, block["starts_inside"], block["first_place"]
        )
