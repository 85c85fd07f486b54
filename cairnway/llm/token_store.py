"""Store a corpus as binary token files sorted by document id, with random access to every token.

A store is a directory. ``segments/`` holds the files, and no document spans two of them.
``manifest/`` is a Parquet table of each file's starting token offset in the corpus. The file
layout is little-endian::

    magic "TOKDAC01", segment number, n_documents, crc32 of the body   64 bits each
    doc ids, their non-null flags, then n_documents + 1 token offsets  signed 64-bit
    token ids, as described in :mod:`cairnway.llm.addressable`
    a trailing line feed, excluded from the checksum
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from cairnway import filesystem
from cairnway.functions.values import column_named
from cairnway.llm.addressable import AddressableIds, encode_ids
from cairnway.llm.batches import to_binary_array, lengths_to_offsets
from cairnway.llm.stages import limit_arrow_batch_bytes
from cairnway.llm.texts import decodable_text, select_id_and_text
from cairnway.llm.tokenizing import (
    TEXT_BYTES_PER_BATCH,
    DocumentTokenizer,
    TokenizedBatch,
)
from cairnway.operators.joins import balanced_join
from cairnway.session import checkpoint, ship_package

_MAGIC = b"TOKDAC01"
_HEADER = struct.Struct("<8sqqq")
# These low bits of a segment number hold its index in the partition; the rest hold the partition id.
_SEGMENT_BITS = 24
_TASKS_PER_RUNNING_SUM = 1024


class Segment:
    """A single token file, parsed from its bytes or a ``numpy.memmap``.

    The tokens of document ``n`` are ``ids.at(range(offsets[n], offsets[n + 1]))``.
    """

    def __init__(self, content: bytes | memoryview | np.ndarray):
        content = memoryview(content).cast("B")
        if content[: len(_MAGIC)] != _MAGIC:
            raise ValueError("this is not a token file")
        _, self.number, n_docs, self._checksum = _HEADER.unpack_from(content)
        self._body = content[_HEADER.size : -1]
        index = np.frombuffer(self._body, "<i8", 3 * n_docs + 1)
        self.doc_ids = pa.array(index[:n_docs], mask=index[n_docs : 2 * n_docs] == 0)
        self.offsets = index[2 * n_docs :]
        self.ids = AddressableIds(self._body[index.nbytes :])

    def verified(self) -> Segment:
        """Validate the checksum and return this segment. Reads the entire body."""
        if zlib.crc32(self._body) != self._checksum:
            raise ValueError(f"segment {self.number} is damaged")
        return self

    @staticmethod
    def content(segment_number: int, batches: list[TokenizedBatch]) -> bytes:
        """Serialise ``batches`` as a segment file, excluding the trailing line feed."""
        doc_ids = pa.concat_arrays([batch.doc_ids for batch in batches])
        offsets = lengths_to_offsets(
            np.concatenate([batch.lengths for batch in batches])
        )
        index = np.concatenate(
            [doc_ids.fill_null(0), doc_ids.is_valid(), offsets], dtype="<i8"
        )
        body = index.tobytes() + encode_ids(
            np.concatenate([batch.ids for batch in batches])
        )
        return (
            _HEADER.pack(_MAGIC, segment_number, len(doc_ids), zlib.crc32(body)) + body
        )


@dataclass(frozen=True)
class TokenStore:
    """Reader for the token files under ``path``, on any file system that Spark supports."""

    spark: SparkSession
    path: str

    def manifest(self) -> DataFrame:
        """Return each ``file`` with its ``segment``, ``n_documents``, ``n_tokens`` and ``start``."""
        return self.spark.read.parquet(
            filesystem.literal_pattern(f"{self.path}/manifest")
        )

    def documents(self) -> DataFrame:
        """Read all documents as ``doc_id``, ``start``, ``n_tokens`` and ``token_ids``.

        ``start`` is the document's token offset in the corpus, and ``token_ids`` are little-endian
        unsigned 32-bit integers. A corrupt file fails the job.
        """
        files = balanced_join(
            self._files(), self.manifest().select("file", "start"), "file"
        )
        schema = "doc_id long, start long, n_tokens long, token_ids binary"
        return files.mapInArrow(_read_documents, schema)

    def tokens_at(self, positions: DataFrame, column: str = "position") -> DataFrame:
        """Look up the ``token_id`` at each distinct corpus ``position`` in ``column``.

        Only the requested tokens are decoded. Null and out-of-range positions are dropped.
        """
        manifest = self.manifest()
        bucket_size = manifest.agg(F.max("n_tokens")).first()[0] or 1
        buckets = F.expr(
            f"sequence(start div {bucket_size}, (start + n_tokens - 1) div {bucket_size})"
        )
        requested = positions.select(
            column_named(column).cast("long").alias("position")
        ).distinct()
        file_positions = (
            requested.withColumn("span", F.expr(f"position div {bucket_size}"))
            .join(manifest.withColumn("span", F.explode(buckets)), "span")
            .filter("position >= start AND position < start + n_tokens")
            .select("file", "position", "start")
        )
        files = balanced_join(
            self._files(), file_positions.select("file").distinct(), "file", "semi"
        )
        return (
            files.groupBy("file")
            .cogroup(file_positions.groupBy("file"))
            .applyInArrow(_read_positions, "position long, token_id long")
        )

    def _files(self) -> DataFrame:
        ship_package(self.spark)
        segments_dir = filesystem.literal_pattern(f"{self.path}/segments")
        files = (
            self.spark.read.format("binaryFile").load(segments_dir).filter("length > 0")
        )
        return files.select(F.substring_index("path", "/", -1).alias("file"), "content")


def write_token_store(
    docs: DataFrame,
    tokenizer: DocumentTokenizer,
    path: str,
    tokens_per_file: int = 2**21,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> TokenStore:
    """Tokenize documents and write them in ascending id order to the new directory ``path``.

    The write is atomic. Files roll over soon after reaching ``tokens_per_file`` tokens. Null or
    empty text is stored as just the end token. Null ids sort first, and rows with duplicate ids
    are all stored, ordered by text hash. Other columns are ignored, and empty input produces an
    empty store.
    """
    spark = docs.sparkSession
    # Break ties on the input partition id so that exact duplicates can be split across partitions.
    sort_keys = ("doc_id", "text_hash", "origin")
    sorted_docs = (
        select_id_and_text(docs, id_column, text_column, decodable_text)
        .withColumns(
            {"text_hash": F.xxhash64("text"), "origin": F.spark_partition_id()}
        )
        .orderBy(*sort_keys)
        .select("doc_id", "text")
    )
    files = sorted_docs.mapInArrow(
        partial(_encode_segments, tokenizer, tokens_per_file), "content binary"
    )
    with filesystem.staged(spark, path) as staging_dir, limit_arrow_batch_bytes(
        spark, TEXT_BYTES_PER_BATCH
    ):
        # The text writer copies bytes verbatim and commits only one attempt of each task.
        writer = files.select(F.col("content").cast("string")).write
        writer.option("maxRecordsPerFile", 1).text(
            f"{staging_dir}/segments", "none", lineSep="\n"
        )
        _manifest(TokenStore(spark, staging_dir)._files()).write.parquet(
            f"{staging_dir}/manifest"
        )
    return TokenStore(spark, path)


def _encode_segments(
    tokenizer: DocumentTokenizer,
    tokens_per_file: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    first_segment = TaskContext.get().partitionId() << _SEGMENT_BITS
    for number, chunk in enumerate(
        _chunk_by_token_count(tokenizer.encode(batches), tokens_per_file), first_segment
    ):
        yield pa.record_batch({"content": [Segment.content(number, chunk)]})


def _chunk_by_token_count(
    batches: Iterable[TokenizedBatch], n_tokens: int
) -> Iterator[list[TokenizedBatch]]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(len(buffered.ids) for buffered in buffer) >= n_tokens:
            yield buffer
            buffer = []
    if buffer:
        yield buffer


def _manifest(files: DataFrame) -> DataFrame:
    """Build the manifest. Offsets use a two-level prefix sum so no single task gets every row."""
    schema = "file string, segment long, n_documents long, n_tokens long"
    group = F.floor(F.shiftright("segment", _SEGMENT_BITS) / _TASKS_PER_RUNNING_SUM)
    metadata = checkpoint(files.mapInArrow(_read_segment_metadata, schema)).withColumn(
        "group", group
    )

    def sum_preceding_tokens(window: WindowSpec) -> Column:
        return F.sum("n_tokens").over(window) - F.col("n_tokens")

    group_totals = metadata.groupBy("group").agg(F.sum("n_tokens").alias("n_tokens"))
    group_offsets = group_totals.select(
        "group", sum_preceding_tokens(Window.orderBy("group")).alias("base")
    )
    start = F.col("base") + sum_preceding_tokens(
        Window.partitionBy("group").orderBy("segment")
    )
    return (
        metadata.join(group_offsets, "group")
        .withColumn("start", start)
        .drop("group", "base")
    )


def _read_segment_metadata(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        segments = [
            Segment(content.as_buffer()).verified() for content in batch["content"]
        ]
        yield pa.record_batch(
            {
                "file": batch["file"],
                "segment": [segment.number for segment in segments],
                "n_documents": [len(segment.doc_ids) for segment in segments],
                "n_tokens": [len(segment.ids) for segment in segments],
            }
        )


def _read_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content, start in zip(batch["content"], batch["start"].to_pylist()):
            segment = Segment(content.as_py()).verified()
            yield pa.record_batch(
                {
                    "doc_id": segment.doc_ids,
                    "start": start + segment.offsets[:-1],
                    "n_tokens": np.diff(segment.offsets),
                    "token_ids": to_binary_array(
                        segment.ids.all(), segment.offsets
                    ).cast(pa.binary()),
                }
            )


def _read_positions(file: pa.Table, asked: pa.Table) -> pa.Table:
    local_offsets = asked["position"].to_numpy() - asked["start"].to_numpy()
    token_ids = Segment(file["content"][0].as_py()).ids.at(local_offsets)
    return pa.table(
        {"position": asked["position"], "token_id": token_ids.astype(np.int64)}
    )
