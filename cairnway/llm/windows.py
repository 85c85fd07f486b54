"""Best-fit sequence packing with a bounded number of open windows (Csirik and Johnson, 2001)."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from operator import attrgetter
from typing import NamedTuple

import numpy as np

_ROOM_KEY = attrgetter("room")


class Piece(NamedTuple):
    """A contiguous slice of a document's token ``ids``, beginning at offset ``start``."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple[Piece, Piece]:
        """Split into the first ``length`` tokens and the remainder."""
        remainder = self._replace(start=self.start + length, ids=self.ids[length:])
        return self._replace(ids=self.ids[:length]), remainder


@dataclass
class Window:
    """The pieces of one training sequence; ``room`` is its remaining capacity in tokens."""

    room: int
    pieces: list[Piece] = field(default_factory=list)

    def add(self, piece: Piece) -> Piece:
        """Append as much of ``piece`` as fits, and return the remainder."""
        head, remainder = piece.cut(self.room)
        # Copy the slice: a view would keep the whole batch in memory while this window is open.
        self.pieces.append(head._replace(ids=head.ids.copy()))
        self.room -= len(head.ids)
        return remainder


class OpenWindows:
    """Best-fit packer with at most ``limit`` open windows of ``capacity`` tokens, fullest first."""

    def __init__(self, capacity: int, limit: int, max_padding: int):
        self._capacity = capacity
        self._limit = limit
        self._max_padding = max_padding
        self.windows: list[Window] = []

    def place(self, piece: Piece) -> Iterator[Window]:
        """Add a piece to the best-fitting window and yield any windows closed as a result.

        An oversized piece is first split into full windows. If the remainder does not fit and the
        open-window limit is reached, the fullest window is closed. That window is first filled
        from the piece if its padding would exceed ``max_padding``.
        """
        while length := len(piece.ids):
            best_fit_index = bisect_left(self.windows, length, key=_ROOM_KEY)
            if best_fit_index < len(self.windows):
                window = self.windows.pop(best_fit_index)
            elif length >= self._capacity or len(self.windows) < self._limit:
                window = Window(self._capacity)
            elif (window := self.windows.pop(0)).room <= self._max_padding:
                yield window
                continue
            piece = window.add(piece)
            if window.room:
                insort(self.windows, window, key=_ROOM_KEY)
            else:
                yield window


def merge_leftovers(
    pieces: Iterable[Piece], capacity: int, max_padding: int
) -> Iterator[Window]:
    """Repack a bounded number of pieces so that only the last window can exceed ``max_padding``.

    Uses best-fit decreasing, then fills the remaining gaps with pieces from the emptiest windows.
    """
    pieces = sorted(pieces, key=lambda piece: -len(piece.ids))
    packer = OpenWindows(capacity, len(pieces), max_padding)
    for piece in pieces:
        yield from packer.place(piece)
    windows, pending = packer.windows, []
    while windows or pending:
        window = windows.pop(0) if windows else Window(capacity)
        while window.room > max_padding and (pending or windows):
            pending = pending or windows.pop().pieces
            if len((remainder := window.add(pending.pop())).ids):
                pending.append(remainder)
        yield window
