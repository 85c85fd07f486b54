"""Document-level statistics for text quality filtering, for any space-delimited language."""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from cairnway.llm.batches import (
    MEBIBYTE,
    flatten_bytes,
    lengths_to_run_ids,
    split_text_batches,
)
from cairnway.llm.texts import split_words, whole_text

# Each class produces one statistic, based on the fraction of a text's bytes that belong to it.
_BYTE_CLASSES = {
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "line_breaks": b"\n",
    "punctuation": b".,;:'\"()-?",
    "symbols": b"!#$%&*+/<=>@[\\]^_`{|}~",
    "non_ascii": bytes(range(0x80, 0x100)),
}

STATISTICS = (
    *_BYTE_CLASSES,
    "byte_entropy",
    "log_words",
    "log_word_length",
    "short_words",
    "distinct_words",
    "commonest_word",
    "doubled_words",
    "repeated_word_pairs",
    "repeated_lines",
)


def document_statistics(text_column: str) -> Column:
    """Return each document's ``STATISTICS`` as an array. All are zero for null or empty text."""

    @F.arrow_udf("array<double>")
    def compute_statistics(texts: pa.Array) -> pa.Array:
        batches = split_text_batches([pa.record_batch({"text": texts})], MEBIBYTE)
        values = np.concatenate(
            [[], *(compute_text_statistics(batch["text"]).ravel() for batch in batches)]
        )
        return pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * len(STATISTICS), values
        )

    return compute_statistics(whole_text(text_column))


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute one row of ``STATISTICS`` for each non-null text.

    Fractions that are typically small in prose are square-root transformed to stabilise variance.
    """
    stats = dict(
        [*_byte_statistics(texts), *_word_statistics(texts), *_line_statistics(texts)]
    )
    return np.column_stack([stats[name] for name in STATISTICS])


def _byte_statistics(texts: pa.Array) -> Iterator[tuple[str, np.ndarray]]:
    data, offsets = flatten_bytes(texts)
    lengths = np.diff(offsets)
    counts = np.bincount(
        lengths_to_run_ids(lengths) * 256 + data, minlength=len(texts) * 256
    )
    freqs = counts.reshape(-1, 256) / np.maximum(lengths, 1)[:, None]
    for name, byte_values in _BYTE_CLASSES.items():
        yield name, np.sqrt(freqs[:, list(byte_values)].sum(axis=1))
    yield "byte_entropy", (freqs * np.log2(1 / np.where(freqs > 0, freqs, 1))).sum(
        axis=1
    )


def _word_statistics(texts: pa.Array) -> Iterator[tuple[str, np.ndarray]]:
    vocab, word_ids, n_words = split_words(texts)
    text_ids = lengths_to_run_ids(n_words)

    def mean_per_word(
        text_indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(text_indices, weights, len(texts)) / np.maximum(n_words, 1)

    lengths = pc.binary_length(vocab).to_numpy()[word_ids]
    yield "log_words", np.log1p(n_words)
    yield "log_word_length", np.log1p(mean_per_word(text_ids, lengths))
    yield "short_words", mean_per_word(text_ids[lengths <= 3])

    text_word_keys, counts = np.unique(
        text_ids * len(vocab) + word_ids, return_counts=True
    )
    max_repeats = np.zeros(len(texts), np.int64)
    np.maximum.at(max_repeats, text_word_keys // len(vocab), counts - 1)
    yield "distinct_words", mean_per_word(text_word_keys // len(vocab))
    yield "commonest_word", np.sqrt(max_repeats / np.maximum(n_words, 1))

    bigram_starts = np.flatnonzero(text_ids[1:] == text_ids[:-1])
    text_ids = text_ids[bigram_starts]
    first = word_ids[bigram_starts]
    second = word_ids[bigram_starts + 1]
    bigram_keys = np.sort((text_ids * len(vocab) + first) * len(vocab) + second)
    duplicate_bigrams = bigram_keys[1:][bigram_keys[1:] == bigram_keys[:-1]]
    yield "doubled_words", np.sqrt(mean_per_word(text_ids[first == second]))
    yield "repeated_word_pairs", mean_per_word(duplicate_bigrams // len(vocab) ** 2)


def _line_statistics(texts: pa.Array) -> Iterator[tuple[str, np.ndarray]]:
    def duplicate_line_fraction(text: bytes) -> float:
        lines = text.splitlines()
        return (sum(map(len, lines)) - sum(map(len, set(lines)))) / max(len(text), 1)

    fractions = map(duplicate_line_fraction, texts.cast(pa.large_binary()).to_pylist())
    yield "repeated_lines", np.fromiter(fractions, float)
