"""Shared helpers for document operators: id and text column selection, and word splitting."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairnway.functions.values import column_named
from cairnway.llm.batches import to_binary_array, flatten_bytes, lengths_to_offsets

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def whole_text(name: str) -> Column:
    """Return the text column ``name`` with nulls replaced by empty strings."""
    return F.coalesce(column_named(name), F.lit(""))


def decodable_text(name: str) -> Column:
    """Return :func:`whole_text` with invalid UTF-8 replaced by U+FFFD, so tasks can decode it."""
    return F.make_valid_utf8(whole_text(name))


def select_id_and_text(
    docs: DataFrame,
    id_column: str,
    text_column: str,
    read_text: Callable[[str], Column] = whole_text,
) -> DataFrame:
    """Select only ``doc_id`` and ``text``, to avoid name collisions with other columns."""
    doc_id = column_named(id_column).cast("long").alias("doc_id")
    return docs.select(doc_id, read_text(text_column).alias("text"))


def is_white_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes that separate words."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


class Words(NamedTuple):
    """Dictionary-encoded words of a batch of texts, in order; ``numbers`` indexes ``distinct``."""

    distinct: pa.Array
    numbers: np.ndarray
    per_text: np.ndarray


def split_words(texts: pa.Array) -> Words:
    """Split non-null texts into words matching ``WORD_PATTERN``, with A-Z lowercased."""
    data, offsets = flatten_bytes(pc.ascii_lower(texts))
    is_word_byte = ~is_white_space(data)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
    continues_word[offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
    words = to_binary_array(
        data[is_word_byte], lengths_to_offsets(ends - starts)
    ).dictionary_encode()
    return Words(
        words.dictionary,
        words.indices.to_numpy(),
        np.diff(starts.searchsorted(offsets)),
    )
