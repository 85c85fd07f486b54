"""Executor-side CSV reading: find record boundaries in the lines of a single file block.

A quote opens a quoted field only at the start of the field; elsewhere it is a literal character.
Whether a line ends inside a quoted field therefore depends only on the line and its starting
quote state. Transitions from both states are computed for a whole batch of lines, then chained.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cairnway.sources.errors import malformed

QUOTED_FIELD_TOO_LONG = "a quoted field runs on for too long, so a quote is astray"
UNCLOSED_QUOTE = "a quote is never closed"
PREMATURE_CLOSING_QUOTE = (
    "a quoted field with line breaks is closed before its end, so a quote is astray"
)


def multiline_record_pattern(delimiter: str) -> str:
    """Return a regex matching a record whose line breaks are all inside properly quoted fields."""
    sep = _escape_delimiter(delimiter)
    field = rf'(?:"(?:[^"]++|"")*+"|[^{sep}\n]*+)'
    return rf"\A(?:{field}(?:{sep}|\r?\z))*+\z"


class QuoteTransitions(NamedTuple):
    """Whether each line ends inside a quoted field, for both possible starting quote states."""

    from_outside: np.ndarray
    from_inside: np.ndarray

    @classmethod
    def of(cls, lines: pa.Array, delimiter: str) -> QuoteTransitions:
        """Compute the transitions, running the regexes only on lines that contain a quote."""
        sep = _escape_delimiter(delimiter)
        quoted_text = '(?:[^"]|"")*'
        field_end = f'(?:[^"{sep}][^{sep}]*)?{sep}'
        unclosed = f'(?:(?:"{quoted_text}")?{field_end})*"{quoted_text}'
        has_quote = pc.match_substring(lines, '"')
        lines_with_quotes = lines.filter(has_quote)
        indexes = np.flatnonzero(has_quote)
        transitions = cls(np.zeros(len(lines), bool), np.ones(len(lines), bool))
        for ends_inside, pattern in zip(
            transitions, (unclosed, f'{quoted_text}(?:"{field_end}{unclosed})?')
        ):
            ends_inside[indexes] = pc.match_substring_regex(
                lines_with_quotes, rf"\A{pattern}\z"
            )
        return transitions

    def chained(self, starts_inside: bool) -> np.ndarray:
        """Return the quote state (true if inside quotes) before each line and after the last."""
        flip_parity = (
            np.cumsum(np.r_[False, self.from_outside & ~self.from_inside]) % 2 == 1
        )
        resets_state = np.r_[True, self.from_outside == self.from_inside]
        last_reset = np.maximum.accumulate(np.arange(len(resets_state)) * resets_state)
        return (np.r_[starts_inside, self.from_outside] ^ flip_parity)[
            last_reset
        ] ^ flip_parity


def is_non_empty(lines: pa.Array) -> np.ndarray:
    """Return a boolean mask of the lines that contain more than a line ending."""
    return ~np.array(pc.is_in(lines, pa.array(["", "\r"], lines.type)))


class RecordAssembler:
    """Assembles the lines of one block into records, one batch at a time.

    Attributes:
        head: Leading lines that continue a record from an earlier block.
        tail: Trailing lines of a record that continues in a later block.
        next_place: Position within the file of the next record to be completed.
        longest_joined: Size in bytes of the largest multiline record seen, including line endings.
    """

    def __init__(
        self, file_path: str, delimiter: str, starts_inside: bool, first_position: int
    ):
        self._file_path = file_path
        self._delimiter = delimiter
        self._in_head = starts_inside
        self.head: list[pa.Array] = []
        self.tail: list[pa.Array] = []
        self.next_place = first_position
        self.longest_joined = 0

    def records(self, lines: pa.Array) -> pa.Array:
        """Return the non-empty records completed by ``lines``, without their line endings."""
        try:
            lines.validate(full=True)
        except pa.ArrowInvalid:
            raise malformed(self._file_path, "the text is not UTF-8") from None
        in_quotes = QuoteTransitions.of(lines, self._delimiter).chained(
            self._in_head or bool(self.tail)
        )
        record_ends = np.flatnonzero(~in_quotes[1:]) + 1
        if self._in_head:
            self._in_head, n_head_lines = not len(record_ends), (
                record_ends[0] if len(record_ends) else len(lines)
            )
            self.head.append(lines[:n_head_lines])
            lines = lines[n_head_lines:]
            record_ends = record_ends[1:] - n_head_lines
        tail_start = record_ends[-1] if len(record_ends) else 0
        records = (
            self._joined(lines[:tail_start], record_ends) if tail_start else lines[:0]
        )
        if tail_start < len(lines):
            self.tail.append(lines[tail_start:])
            self._note_length(sum(_line_lengths(chunk).sum() for chunk in self.tail))
        self.next_place += len(records)
        return records

    def _joined(self, lines: pa.Array, record_ends: np.ndarray) -> pa.Array:
        if self.tail or len(record_ends) < len(lines):
            offsets = np.r_[0, record_ends + sum(map(len, self.tail))]
            grouped_lines = pa.ListArray.from_arrays(
                offsets, pa.concat_arrays([*self.tail, lines])
            )
            lines, self.tail = (
                pc.binary_join(grouped_lines, pa.scalar("\n", lines.type)),
                [],
            )
            # Arrow's regex engine never backtracks, so it has no possessive quantifiers.
            pattern = (
                multiline_record_pattern(self._delimiter)
                .replace("*+", "*")
                .replace("++", "+")
            )
            multiline_records = lines.filter(np.diff(offsets) > 1)
            self._note_length(_line_lengths(multiline_records).max())
            if pc.match_substring_regex(multiline_records, pattern).false_count:
                raise malformed(self._file_path, PREMATURE_CLOSING_QUOTE)
        lines = lines.filter(is_non_empty(lines))
        if (ends_with_cr := pc.ends_with(lines, "\r")).true_count:
            return pc.if_else(
                ends_with_cr, pc.utf8_slice_codeunits(lines, 0, -1), lines
            )
        return lines

    def _note_length(self, n_bytes: int) -> None:
        self.longest_joined = max(self.longest_joined, n_bytes)


def iter_block_runs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict, pa.Array]]:
    """Yield ``(block metadata, lines)`` for each run of rows in a batch with the same ``block``."""
    for batch in batches:
        start = 0
        for stop in pc.run_end_encode(batch["block"]).run_ends.to_pylist():
            [block] = batch.drop_columns("line").slice(start, 1).to_pylist()
            yield block, batch["line"][start:stop]
            start = stop


def _line_lengths(lines: pa.Array) -> np.ndarray:
    return pc.binary_length(lines).to_numpy() + 1


def _escape_delimiter(delimiter: str) -> str:
    return rf"\x{{{ord(delimiter):x}}}"
