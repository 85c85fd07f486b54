"""Directly addressable codes for unsigned 32-bit ids (Brisaboa, Ladra and Navarro, 2013).

Level 0 stores the lowest bits of every id. A continuation bitmap flags the ids that have more bits,
level 1 stores the next bits of only those ids, and so on. An id's position in the next level is the
number of set bits before its own, which a rank directory gives in constant time. Small ids
therefore take few bits, and any id can be read without decoding the others.

The layout is little-endian, and each section is padded to whole 64-bit words::

    n_levels, then width and n_chunks for each level        unsigned 64-bit
    for each level:
        chunks        `width` bits each, lowest bit first, plus one padding word
        bitmap        one continuation bit per chunk        (these three: not in the last level)
        block ranks   set bits before every 512th bit       unsigned 64-bit
        word ranks    set bits before words 1-7 in a block  seven 9-bit fields in 64 bits
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

WORD = np.dtype("<u8")

_WORDS_PER_BLOCK = 8
_RANK_FIELD_BITS = 9
# Per-chunk overhead of the continuation bitmap and its rank directory.
_BITS_PER_FLAG = 1.25
_CHUNKS_PER_BATCH = 2**16


def optimal_chunk_widths(ids: np.ndarray) -> list[int]:
    """Return the chunk widths, lowest bits first, that minimise the encoded size of ``ids``."""
    n_bits = max(int(ids.max(initial=0)).bit_length(), 1)
    n_ids_at = [
        len(ids),
        *(np.count_nonzero(ids >= 1 << bit) for bit in range(1, n_bits)),
    ]
    best = {n_bits: (0.0, [])}
    for low in reversed(range(n_bits)):
        best[low] = min(
            (
                n_ids_at[low] * (high - low + _BITS_PER_FLAG * (high < n_bits))
                + best[high][0],
                [high - low, *best[high][1]],
            )
            for high in range(low + 1, n_bits + 1)
        )
    return best[0][1]


def encode_ids(ids: np.ndarray) -> bytes:
    """Encode unsigned 32-bit ``ids`` using the optimal chunk widths."""
    widths = optimal_chunk_widths(ids)
    header, sections = [len(widths)], []
    for level, width in enumerate(widths, 1):
        header += [width, len(ids)]
        sections.append(_pack_chunks(ids, width))
        if level < len(widths):
            has_more_bits = ids >= 1 << width
            sections += _build_rank_bitmap(has_more_bits)
            ids = ids.compress(has_more_bits) >> width
    return b"".join([np.array(header, WORD), *sections])


class _Level(NamedTuple):
    width: int
    n_chunks: int
    chunks: np.ndarray
    bitmap: np.ndarray | None = None
    block_ranks: np.ndarray | None = None
    word_ranks: np.ndarray | None = None

    def chunks_at(self, positions: np.ndarray) -> np.ndarray:
        bit_offsets = positions * np.uint64(self.width)
        unaligned_words = np.ndarray(
            self.chunks.nbytes - 7, WORD, self.chunks, strides=1
        )
        return (
            unaligned_words[bit_offsets >> 3] >> (bit_offsets & 7)
            & (1 << self.width) - 1
        )

    def all_chunks(self) -> np.ndarray:
        lanes = np.empty((-(-self.n_chunks // 8), 8), "<u4")
        for lane in range(8 if self.n_chunks else 0):
            byte, shift = divmod(lane * self.width, 8)
            words = np.ndarray(len(lanes), WORD, self.chunks, byte, self.width)
            lanes[:, lane] = words >> shift & (1 << self.width) - 1
        return lanes.ravel()[: self.n_chunks]

    def goes_on(self, positions: np.ndarray) -> np.ndarray:
        return (self.bitmap[positions >> 6] >> (positions & 63) & 1).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        block, word = np.divmod(positions >> 6, _WORDS_PER_BLOCK)
        field = self.word_ranks[block] >> _RANK_FIELD_BITS * (np.maximum(word, 1) - 1)
        in_block = np.where(word > 0, field & (1 << _RANK_FIELD_BITS) - 1, 0)
        in_word = np.bitwise_count(
            self.bitmap[positions >> 6] & (np.uint64(1) << (positions & 63)) - 1
        )
        return self.block_ranks[block] + in_block + in_word


class AddressableIds:
    """Reader for encoded ids in any buffer, such as a memory-mapped file. Opening is zero-copy."""

    def __init__(self, buffer: bytes | memoryview | np.ndarray):
        words = np.frombuffer(buffer, WORD)
        offset = 1 + 2 * int(words[0])
        level_headers = words[1:offset].reshape(-1, 2).tolist()
        self._levels = []
        for level, (width, n_chunks) in enumerate(level_headers, 1):
            sizes = [_chunk_words(n_chunks, width)]
            if level < len(level_headers):
                n_blocks = _n_blocks(n_chunks)
                sizes += [n_blocks * _WORDS_PER_BLOCK, n_blocks, n_blocks]
            sections = np.split(words[offset:], np.cumsum(sizes))[:-1]
            self._levels.append(_Level(width, n_chunks, *sections))
            offset += sum(sizes)
        if offset != len(words):
            raise ValueError(f"the codes should take {offset} words, not {len(words)}")

    def __len__(self) -> int:
        return self._levels[0].n_chunks

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Decode the ids at ``positions``. Each lookup costs a few memory reads per level."""
        positions = np.asarray(positions, np.int64)
        if ((positions < 0) | (positions >= len(self))).any():
            raise IndexError(f"positions must be from 0 to below {len(self)}")
        ids = np.zeros(len(positions), np.uint64)
        rows = np.arange(len(ids))
        chunk_idx = positions.astype(np.uint64)
        shift = 0
        for level in self._levels:
            ids[rows] |= level.chunks_at(chunk_idx) << shift
            if level.bitmap is not None:
                has_more = level.goes_on(chunk_idx)
                rows = rows[has_more]
                chunk_idx = level.rank(chunk_idx[has_more])
                shift = shift + level.width
        return ids.astype("<u4")

    def all(self) -> np.ndarray:
        """Decode all ids in order. A full scan needs no rank lookups."""
        ids = self._levels[-1].all_chunks()
        for level in reversed(self._levels[:-1]):
            high_bits = ids << level.width
            ids = level.all_chunks()
            flags = np.unpackbits(
                level.bitmap.view(np.uint8), count=len(ids), bitorder="little"
            )
            ids[np.flatnonzero(flags.view(bool))] |= high_bits
        return ids


def _chunk_words(n_chunks: int, width: int) -> int:
    return -(-n_chunks // 64) * width + 1


def _n_blocks(n_chunks: int) -> int:
    return -(-n_chunks // (64 * _WORDS_PER_BLOCK))


def _pack_chunks(ids: np.ndarray, width: int) -> np.ndarray:
    """Bit-pack the lowest ``width`` bits of each id. Eight chunks fill exactly ``width`` bytes."""
    packed = np.zeros(_chunk_words(len(ids), width), WORD)
    for start in range(0, len(ids), _CHUNKS_PER_BATCH):
        chunks = ids[start : start + _CHUNKS_PER_BATCH].astype(WORD) & (1 << width) - 1
        lanes = np.pad(chunks, (0, -len(chunks) % 8)).reshape(-1, 8)
        groups = np.zeros((len(lanes), width + 8), np.uint8)
        for lane in range(8):
            byte, shift = divmod(lane * width, 8)
            groups[:, byte : byte + 8].view(WORD)[:, 0] |= lanes[:, lane] << shift
        batch_bytes = groups[:, :width].ravel()
        packed.view(np.uint8)[start // 8 * width :][: len(batch_bytes)] = batch_bytes
    return packed


def _build_rank_bitmap(flags: np.ndarray) -> list[np.ndarray]:
    bitmap = np.zeros((_n_blocks(len(flags)), _WORDS_PER_BLOCK), WORD)
    bitmap.ravel().view(np.uint8)[: -(-len(flags) // 8)] = np.packbits(
        flags, bitorder="little"
    )
    prefix_sums = np.bitwise_count(bitmap).cumsum(axis=1, dtype=WORD)
    block_ranks = prefix_sums[:, -1].cumsum() - prefix_sums[:, -1]
    shifts = _RANK_FIELD_BITS * np.arange(_WORDS_PER_BLOCK - 1, dtype=WORD)
    return [
        bitmap,
        block_ranks,
        np.bitwise_or.reduce(prefix_sums[:, :-1] << shifts, axis=1),
    ]
