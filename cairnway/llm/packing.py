"""Pack tokenized documents into fixed-length training sequences using bounded memory.

Each scan task tokenizes and packs its partition in a streaming pass, so text is never shuffled.
Only the windows still open at the end of a task are shuffled, to be merged across tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cairnway.llm.stages import limit_arrow_batch_bytes, stored
from cairnway.llm.texts import decodable_text, select_id_and_text
from cairnway.llm.tokenizing import (
    TEXT_BYTES_PER_BATCH,
    TOKEN_ID_DTYPE,
    DocumentTokenizer,
)
from cairnway.llm.windows import OpenWindows, Piece, Window, merge_leftovers
from cairnway.session import new_scratch_path

TASKS_PER_MERGE = 8

# A sequence id has a per-partition counter in this many low bits, and the partition id above them.
_SEQUENCE_BITS = 32
_FIRST_MERGED_ID = 2**31
_TOKENS_PER_BATCH = 2**19
_PIECE_FIELDS = ("doc_id", "start", "length", "doc_tokens", "offset")
_SEQUENCE_SCHEMA = pa.schema(
    {
        "sequence_id": pa.int64(),
        "n_tokens": pa.int64(),
        "token_ids": pa.binary(),
        "pieces": pa.list_(pa.struct(dict.fromkeys(_PIECE_FIELDS, pa.int64()))),
        "is_open": pa.bool_(),
    }
)


def pack_documents(
    docs: DataFrame,
    tokenizer: DocumentTokenizer,
    capacity: int = 2048,
    open_windows: int = 64,
    max_padding: int = 8,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize documents and pack every token into one sequence of at most ``capacity`` tokens.

    A document is split if it exceeds ``capacity``, or if a sequence would otherwise need more than
    ``max_padding`` padding tokens; set ``max_padding`` to ``capacity - 1`` to disable the latter.
    At most one sequence per ``TASKS_PER_MERGE`` tasks can exceed the padding limit. Returns:

    - ``sequence_id``: unique, but not consecutive.
    - ``n_tokens`` and ``token_ids``, as little-endian unsigned 32-bit integers without padding.
    - ``pieces``, in order: each one's ``doc_id``, its ``start`` within that document's
      ``doc_tokens``, its ``length``, and its ``offset`` in the sequence.

    Null or empty text is encoded as just the end token. Every row is packed, including rows with
    null or duplicate ids. Best-fit ties go to the longest-waiting window. Other columns are
    ignored, and empty input returns no rows.
    """
    if open_windows < 1 or not 0 <= max_padding < capacity:
        raise ValueError(
            "open_windows must be positive, and max_padding from 0 to below capacity"
        )
    packer = _Packer(tokenizer, capacity, open_windows, max_padding)
    schema = from_arrow_schema(_SEQUENCE_SCHEMA)
    texts = select_id_and_text(docs, id_column, text_column, decodable_text)
    packed = texts.mapInArrow(packer.pack_partition, schema)
    # Materialize once: recomputing a lost task could produce different windows from those already
    # merged.
    with limit_arrow_batch_bytes(docs.sparkSession, TEXT_BYTES_PER_BATCH):
        packed = stored(packed, new_scratch_path(docs.sparkSession, "packed"))
    merged = (
        packed.where("is_open")
        .groupBy(F.floor(F.shiftright("sequence_id", _SEQUENCE_BITS) / TASKS_PER_MERGE))
        .applyInArrow(lambda open_sequences: packer.merge(open_sequences), schema)
    )
    return packed.where("NOT is_open").unionByName(merged).drop("is_open")


def packed_pieces(sequences: DataFrame) -> DataFrame:
    """Explode sequences into one row per piece, with its ``sequence_id`` and ``token_ids``."""
    start, size = (
        F.col(name).cast("int") * TOKEN_ID_DTYPE.itemsize
        for name in ("offset", "length")
    )
    return sequences.select("sequence_id", F.inline("pieces"), "token_ids").withColumn(
        "token_ids", F.substring("token_ids", start + 1, size)
    )


@dataclass(frozen=True)
class _Packer:
    tokenizer: DocumentTokenizer
    capacity: int
    open_windows: int
    max_padding: int

    def pack_partition(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        packer = OpenWindows(self.capacity, self.open_windows, self.max_padding)
        closed = (
            window
            for piece in self._documents(batches)
            for window in packer.place(piece)
        )
        sequence_ids = count(TaskContext.get().partitionId() << _SEQUENCE_BITS)
        yield from self._batches(closed, sequence_ids, is_open=False)
        yield from self._batches(packer.windows, sequence_ids, is_open=True)

    def merge(self, open_sequences: pa.Table) -> pa.Table:
        rows = open_sequences.sort_by("sequence_id").to_pylist()
        pieces = (piece for row in rows for piece in _row_to_pieces(row))
        windows = merge_leftovers(pieces, self.capacity, self.max_padding)
        sequence_ids = count(
            rows[0]["sequence_id"] >> _SEQUENCE_BITS << _SEQUENCE_BITS
            | _FIRST_MERGED_ID
        )
        return pa.Table.from_batches(
            self._batches(windows, sequence_ids, is_open=False), _SEQUENCE_SCHEMA
        )

    def _documents(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        for doc_ids, lengths, ids in self.tokenizer.encode(batches):
            for doc_id, tokens in zip(
                doc_ids.to_pylist(), np.split(ids, np.cumsum(lengths[:-1]))
            ):
                yield Piece(doc_id, len(tokens), 0, tokens)

    def _batches(
        self, windows: Iterable[Window], sequence_ids: Iterator[int], is_open: bool
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            _window_to_row(window, next(sequence_ids), is_open) for window in windows
        )
        while batch_rows := list(
            islice(rows, max(_TOKENS_PER_BATCH // self.capacity, 1))
        ):
            yield pa.RecordBatch.from_pylist(batch_rows, _SEQUENCE_SCHEMA)


def _window_to_row(window: Window, sequence_id: int, is_open: bool) -> dict:
    pieces, offset = [], 0
    for doc_id, doc_tokens, start, ids in window.pieces:
        pieces.append((doc_id, start, len(ids), doc_tokens, offset))
        offset += len(ids)
    token_ids = b"".join(piece.ids for piece in window.pieces)
    return dict(
        zip(_SEQUENCE_SCHEMA.names, (sequence_id, offset, token_ids, pieces, is_open))
    )


def _row_to_pieces(row: dict) -> Iterator[Piece]:
    ids = np.frombuffer(row["token_ids"], TOKEN_ID_DTYPE)
    for doc_id, start, length, doc_tokens, offset in map(dict.values, row["pieces"]):
        yield Piece(doc_id, doc_tokens, start, ids[offset : offset + length])
