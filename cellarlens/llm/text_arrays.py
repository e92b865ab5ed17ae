"""Word boundaries and word hashes of Arrow text columns, as numpy arrays.

Texts are handled as the UTF-8 bytes that Arrow holds, many documents at a time, so that no
Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; a longer document makes a slice of its own.
SLICE_BYTES = 1 << 19

_BYTE = np.arange(256, dtype=np.uint8)
#: Space, tab, line feed, vertical tab, form feed and carriage return.
SPACES = (_BYTE == 0x20) | ((_BYTE >= 0x09) & (_BYTE <= 0x0D))
#: Every ASCII character but digits and lower-case letters.
NOT_ALPHANUMERIC = (_BYTE < 0x80) & ~(
    ((_BYTE >= 0x30) & (_BYTE <= 0x39)) | ((_BYTE >= 0x61) & (_BYTE <= 0x7A))
)
LOWER = np.where((_BYTE >= 0x41) & (_BYTE <= 0x5A), _BYTE + 32, _BYTE).astype(np.uint8)

_BASE = 0x9E3779B97F4A7C15
_WINDOW_BASE = 0xD6E8FEB86659FD93


@dataclass
class TextSlice:
    """Neighbouring rows of a text column: their bytes end to end, and where each begins."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def text(self, row: int) -> bytes:
        return self.data[self.offsets[row] : self.offsets[row + 1]].tobytes()


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Cut a string column into slices of at most ``limit`` bytes, or one longer text. Null is empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    if not len(column):
        return
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1
        end = min(max(end, row + 1), len(column))
        yield TextSlice(row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row])
        row = end


@dataclass
class Words:
    """Byte spans of all words of a slice; row ``r`` has words ``first[r]`` to ``first[r + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def per_row(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def row(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.per_row)


def find_words(piece: TextSlice, separators: np.ndarray = SPACES) -> Words:
    inside = np.zeros(len(piece.data) + 1, bool)
    inside[:-1] = ~separators[piece.data]
    edge = np.zeros(len(piece.data) + 1, bool)
    edge[piece.offsets] = True
    before = np.zeros_like(inside)
    before[1:] = inside[:-1]
    starts = np.flatnonzero(inside & (edge | ~before))
    ends = np.flatnonzero(before & (edge | ~inside))
    return Words(starts, ends, np.searchsorted(starts, piece.offsets))


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse, modulo 2**64."""

    def run(x: int) -> np.ndarray:
        out = np.full(size, x, np.uint64)
        out[0] = 1
        return np.cumprod(out, dtype=np.uint64)

    return run(base), run(pow(base, -1, 1 << 64))


def _ranges(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """Polynomial hash of each range of ``values``, independent of where the range lies."""
    size = 1 << max(19, (len(values) - 1).bit_length())
    power, inverse = _powers(base, size)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * power[: len(values)], out=total[1:])
    return (total[ends] - total[starts]) * inverse[starts]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every bit of a 64-bit hash over all of it."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def hash_words(data: np.ndarray, words: Words) -> np.ndarray:
    """A 64-bit hash of each word's bytes."""
    return mixed(_ranges(data.astype(np.uint64) + np.uint64(1), words.starts, words.ends, _BASE))


def hash_windows(word_hashes: np.ndarray, words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and rolling hash of every run of ``length`` words inside one row."""
    first = np.arange(len(word_hashes))
    first = first[first + length <= np.repeat(words.first[1:], words.per_row)]
    return first, mixed(_ranges(word_hashes, first, first + length, _WINDOW_BASE))


def single_spaced(piece: TextSlice, words: Words) -> tuple[np.ndarray, Words]:
    """Lower-cased bytes with one space after each word that another follows, and the words in them."""
    data = np.append(LOWER[piece.data], np.uint8(0x20))
    keep = np.zeros(len(data), bool)
    keep[:-1] = ~SPACES[piece.data]
    followed = np.ones(len(words.ends), bool)
    followed[words.first[1:][words.per_row > 0] - 1] = False
    gaps = words.ends[followed]
    data[gaps], keep[gaps] = 0x20, True
    starts = (np.cumsum(keep) - 1)[words.starts]
    return data[keep], Words(starts, starts + words.ends - words.starts, words.first)


_P1, _P2, _P3, _P4, _P5 = (
    np.uint64(p)
    for p in (
        11400714785074694791,
        14029467366897019727,
        1609587929392839161,
        9650029242287828579,
        2870177450012600261,
    )
)


def _turned(x: np.ndarray, bits: int) -> np.ndarray:
    return (x << np.uint64(bits)) | (x >> np.uint64(64 - bits))


def _round(lane: np.ndarray, value: np.ndarray) -> np.ndarray:
    return _turned(lane + value * _P2, 31) * _P1


def xxh64(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 42) -> np.ndarray:
    """XXH64 of each span of bytes, as Spark's ``xxhash64`` gives it for a string."""
    eight = np.append(data, np.zeros(8, np.uint8)).astype(np.uint64)
    for step in (1, 2, 4):
        eight[:-step] |= eight[step:] << np.uint64(8 * step)
    at, left = starts.copy(), ends - starts
    length, seed = left.astype(np.uint64), np.uint64(seed)
    with np.errstate(over="ignore"):
        h = np.full(len(starts), seed + _P5, np.uint64)
        long = np.flatnonzero(left >= 32)
        if len(long):
            lanes = [np.full(len(long), x, np.uint64) for x in (seed + _P1 + _P2, seed + _P2, seed, seed - _P1)]
            going = np.arange(len(long))
            while len(going):
                place = at[long[going]]
                for k, lane in enumerate(lanes):
                    lane[going] = _round(lane[going], eight[place + 8 * k])
                at[long[going]] += 32
                left[long[going]] -= 32
                going = going[left[long[going]] >= 32]
            total = sum(_turned(lane, bits) for lane, bits in zip(lanes, (1, 7, 12, 18), strict=True))
            for lane in lanes:
                total = (total ^ _round(np.zeros_like(lane), lane)) * _P1 + _P4
            h[long] = total
        h += length
        for width in (8, 8, 8, 4, 1, 1, 1):
            some = np.flatnonzero(left >= width)
            value = eight[at[some]]
            if width == 8:
                h[some] = _turned(h[some] ^ _round(np.zeros_like(value), value), 27) * _P1 + _P4
            elif width == 4:
                h[some] = _turned(h[some] ^ ((value & np.uint64(0xFFFFFFFF)) * _P1), 23) * _P2 + _P3
            else:
                h[some] = _turned(h[some] ^ ((value & np.uint64(0xFF)) * _P5), 11) * _P1
            at[some] += width
            left[some] -= width
        h = (h ^ (h >> np.uint64(33))) * _P2
        h = (h ^ (h >> np.uint64(29))) * _P3
        return h ^ (h >> np.uint64(32))
