"""Word splitting and rolling hashes over the raw UTF-8 bytes of many texts at once.

The operators of this package that need words or byte strings of whole texts
work on Arrow columns inside Spark tasks.  A column's texts lie back to back in
one buffer, so words, word runs and byte strings of thousands of texts are cut
and hashed with a few array operations.  Slices of bounded size keep the memory
of a task independent of the batch size; only a single text longer than the
bound is handled whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

#: Odd multipliers of the byte-level and the word-level polynomial.
BYTE_BASE = 0x9E3779B97F4A7C15
WORD_BASE = 0xD1342543DE82EF95

_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)

#: A-Z mapped to a-z, every other byte kept.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Every byte kept as it is.
EXACT = np.arange(256, dtype=np.uint8)

#: Bytes of words made of digits, letters and everything beyond ASCII.
ALNUM = np.zeros(256, dtype=bool)
ALNUM[48:58] = ALNUM[65:91] = ALNUM[97:123] = ALNUM[128:] = True

#: Bytes of words separated by blanks, tabs and line ends only.
NON_SPACE = np.ones(256, dtype=bool)
NON_SPACE[[9, 10, 11, 12, 13, 32]] = False

_power_cache: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return base**i and base**-i modulo 2**64 for i = 0..n, reused between calls."""
    have = _power_cache.get(base)
    if have is None or len(have[0]) <= n:
        size = max(n + 1, SLICE_BYTES + 1)
        tables = []
        for factor in (base, pow(base, -1, 1 << 64)):
            table = np.full(size, factor, dtype=np.uint64)
            table[0] = 1
            tables.append(np.cumprod(table, dtype=np.uint64))
        have = (tables[0], tables[1])
        if size <= 4 * SLICE_BYTES:
            _power_cache[base] = have
    return have


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all input bits."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


class RangeHash:
    """Hashes of any ranges of a sequence, from one pass of prefix sums."""

    def __init__(self, values: np.ndarray, base: int):
        n = len(values)
        up, self.down = powers(base, n)
        self.prefix = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(values * up[:n], out=self.prefix[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of the ranges [start, end); equal content gives equal values at any place."""
        return mix((self.prefix[end] - self.prefix[start]) * self.down[start])


def byte_hash(data: np.ndarray) -> RangeHash:
    """Range hashes over bytes."""
    return RangeHash(_BYTE_VALUES[data], BYTE_BASE)


@dataclass
class Texts:
    """A slice of a text column: rows first..first+len(offsets)-2, their bytes back to back."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def slices(column: pa.Array, most: int = SLICE_BYTES) -> Iterator[Texts]:
    """Cut a string or binary column into slices of at most ``most`` bytes; a null counts as empty.

    A row longer than ``most`` bytes is a slice of its own.
    """
    if column.null_count:
        column = pc.fill_null(column, b"" if pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type) else "")
    if not len(column):
        return
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + most, side="right")) - 1)
        yield Texts(row, raw[bounds[row] : bounds[end]], bounds[row : end + 1] - bounds[row])
        row = end


@dataclass
class Words:
    """Words of a slice of texts: byte ranges, hashes, and the first word of each text."""

    start: np.ndarray
    end: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray

    def text_of(self) -> np.ndarray:
        """For each word, the text of the slice that holds it."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))

    def runs(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of k words that lie in one text, and the place of their first word."""
        n = len(self.start)
        if n < k:
            return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
        left = np.repeat(self.offsets[1:], np.diff(self.offsets)) - np.arange(n)
        at = np.flatnonzero(left >= k)
        return RangeHash(self.hashes, WORD_BASE).of(at, at + k), at


def words(texts: Texts, kind: np.ndarray, letters: np.ndarray = LOWER) -> Words:
    """Cut texts into maximal runs of the bytes marked in ``kind``; bytes count as what ``letters`` maps them to."""
    inside = np.zeros(len(texts.data) + 2, dtype=bool)
    inside[1:-1] = kind[texts.data]
    head = np.zeros(len(texts.data) + 1, dtype=bool)
    head[texts.offsets] = True
    start = np.flatnonzero(inside[1:-1] & (~inside[:-2] | head[:-1]))
    end = np.flatnonzero(inside[1:-1] & (~inside[2:] | head[1:])) + 1
    hashes = byte_hash(letters[texts.data]).of(start, end)
    return Words(start, end, hashes, np.searchsorted(start, texts.offsets))


def last_least(values: np.ndarray, width: int) -> np.ndarray:
    """Place of the least value in every run of ``width`` values; of equal ones the last counts.

    Only the upper 32 bits of the 64-bit values are compared.  Equal content
    gives equal relative places, wherever it stands.
    """
    n = len(values)
    if n < width:
        return np.zeros(0, dtype=np.int64)
    low = np.uint64(0xFFFFFFFF)
    size = -(-n // width) * width
    keyed = np.full(size, np.uint64(0xFFFFFFFFFFFFFFFF))
    keyed[:n] = (values & ~low) | (low - np.arange(n, dtype=np.uint64))
    blocks = keyed.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    least = np.minimum(back[: n - width + 1], ahead[width - 1 : n])
    return (low - (least & low)).astype(np.int64)
