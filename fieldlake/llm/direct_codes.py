"""Directly addressable codes for one segment of token ids (Brisaboa, Ladra and Navarro, 2013).

Each id is split into as few chunks as it needs, least significant bits first. Level k stores the
k-th chunk of every id that has one, plus a continuation bitmap marking ids with more chunks. The
rank of an id's bit (the number of set bits before it) is its index in the next level, and a rank
directory provides it in constant time. Random access takes at most three small reads per level.

All numbers are little-endian::

    segment  "DAC1", level count (uint32), (chunk width, chunk count) per level (uint32), levels
    level    packed chunks; on all but the last level, the bitmap in lines of 512 bits, and then for
             each line the number of set bits before it (uint32)
"""

import struct
from collections.abc import Callable
from functools import cache
from typing import NamedTuple

import numpy as np

MAGIC = b"DAC1"
CHUNK_BITS = (4, 8)
_LINE_BITS = 512
_LINE_BYTES = _LINE_BITS // 8
_ID_BITS = 32


def _optimal_chunk_widths(ids: np.ndarray) -> tuple[int, ...]:
    """Return the per-level chunk widths that minimize the encoded segment size."""

    @cache
    def find_min_cost(shift: int) -> tuple[float, tuple[int, ...]]:
        n_chunks = np.count_nonzero(ids >= 1 << shift) if shift else len(ids)
        candidates = []
        for width in CHUNK_BITS:
            if shift + width >= max_bit_length:
                candidates.append((n_chunks * width, (width,)))
            else:
                bits, widths = find_min_cost(shift + width)
                candidates.append(
                    (bits + n_chunks * (width + 1 + 32 / _LINE_BITS), (width, *widths))
                )
        return min(candidates)

    max_bit_length = int(ids.max(initial=0)).bit_length()
    return find_min_cost(0)[1]


def _pack(chunks: np.ndarray, width: int) -> np.ndarray:
    if width == 8:
        return chunks
    padded = np.pad(chunks & 0xF, (0, len(chunks) % 2))
    return padded[0::2] | padded[1::2] << 4


def _unpack(packed: np.ndarray, width: int) -> np.ndarray:
    return (
        packed if width == 8 else np.column_stack((packed & 0xF, packed >> 4)).ravel()
    )


def encode(ids: np.ndarray) -> bytes:
    """Encode an array of unsigned 32-bit ids as a segment."""
    widths = _optimal_chunk_widths(ids)
    header = [MAGIC, struct.pack("<I", len(widths))]
    parts = []
    for level, width in enumerate(widths, 1):
        header.append(struct.pack("<II", width, len(ids)))
        parts.append(_pack(ids.astype(np.uint8), width))
        if level < len(widths):
            has_next = ids >= 1 << width
            bitmap = np.packbits(has_next, bitorder="little")
            bitmap = np.pad(bitmap, (0, -len(bitmap) % _LINE_BYTES))
            popcounts = np.bitwise_count(bitmap).reshape(-1, _LINE_BYTES).sum(axis=1)
            parts += [bitmap, (popcounts.cumsum() - popcounts).astype("<u4")]
            ids = ids.compress(has_next) >> width
    return b"".join(header + parts)


class _Level(NamedTuple):
    shift: int
    width: int
    count: int
    chunks_at: int
    bitmap_at: int
    ranks_at: int


class Segment:
    """Segment reader backed by ``read(offset, size)``. Only the header is loaded eagerly."""

    def __init__(self, read: Callable[[int, int], bytes]):
        self._read = read
        magic, n_levels = struct.unpack("<4sI", read(0, 8))
        if magic != MAGIC or not 1 <= n_levels <= _ID_BITS:
            raise ValueError("Not a segment of directly addressable codes")
        self._levels = []
        shift = 0
        offset = 8 + 8 * n_levels
        for width, count in struct.iter_unpack("<II", read(8, 8 * n_levels)):
            n_lines = -(-count // _LINE_BITS)
            bitmap_offset = offset + -(-count * width // 8)
            ranks_offset = bitmap_offset + n_lines * _LINE_BYTES
            self._levels.append(
                _Level(shift, width, count, offset, bitmap_offset, ranks_offset)
            )
            shift = shift + width
            offset = ranks_offset + 4 * n_lines

    def __len__(self) -> int:
        return self._levels[0].count

    def _number(self, offset: int, size: int) -> int:
        return int.from_bytes(self._read(offset, size), "little")

    def __getitem__(self, place: int) -> int:
        """Return the id at index ``place`` without decoding the rest of the segment."""
        if not 0 <= place < len(self):
            raise IndexError(place)
        value = 0
        for level in self._levels:
            byte, bit = divmod(place * level.width, 8)
            chunk = (
                self._number(level.chunks_at + byte, 1) >> bit & (1 << level.width) - 1
            )
            value |= chunk << level.shift
            if level is self._levels[-1]:
                break
            line, bit = divmod(place, _LINE_BITS)
            flags = self._number(level.bitmap_at + line * _LINE_BYTES, _LINE_BYTES)
            if not flags >> bit & 1:
                break
            place = (
                self._number(level.ranks_at + 4 * line, 4)
                + (flags % (1 << bit)).bit_count()
            )
        return value

    def decode(self) -> np.ndarray:
        """Decode all ids at once, for sequential access."""

        def read_range(start: int, end: int) -> np.ndarray:
            return np.frombuffer(self._read(start, end - start), np.uint8, end - start)

        high_bits = None
        for level in reversed(self._levels):
            chunks = _unpack(read_range(level.chunks_at, level.bitmap_at), level.width)
            ids = chunks[: level.count].astype("<u4")
            if high_bits is not None:
                has_next = np.unpackbits(
                    read_range(level.bitmap_at, level.ranks_at), bitorder="little"
                )
                ids[np.flatnonzero(has_next.view(np.bool_))] |= high_bits << level.width
            high_bits = ids
        return high_bits
