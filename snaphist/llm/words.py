"""Words, shingles and their hashes for whole batches of texts.

The functions here work on the bytes of an Arrow column as numpy arrays, so no Python
object is made per word. A word is a run of bytes other than space and 0x09-0x0D; a
text's end also ends a word. Hashes have 64 bits and depend on the content alone.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

PIECE = 1 << 18
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
_random = np.random.default_rng(20240229)
VALUES = _random.integers(1, 1 << 63, 256, dtype=np.uint64)
FACTORS = _random.integers(1, 1 << 63, 16, dtype=np.uint64) | np.uint64(1)
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


def powers(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** n, modulo 2 ** 64."""
    out = np.full(n + 1, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


POWERS, INVERSES = powers(BASE, PIECE), powers(INVERSE, PIECE)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def row_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a binary column and the n + 1 offsets of its rows; null is empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    if data is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The same for the UTF-8 bytes of a text column."""
    return row_bytes(column.cast(pa.large_string()))


def packed(values: np.ndarray, borders: np.ndarray) -> pa.Array:
    """A binary column whose row k holds the bytes of ``values[borders[k] : borders[k + 1]]``."""
    at = (borders * values.itemsize).astype(np.int64)
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(borders) - 1, [None, pa.py_buffer(at), pa.py_buffer(np.ascontiguousarray(values))])


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each ``data[start:end]``, all within one array."""
    n = len(data)
    up, down = (POWERS, INVERSES) if n <= PIECE else (powers(BASE, n), powers(INVERSE, n))
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(VALUES[data] * up[:n], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def pieces(space: np.ndarray, offsets: np.ndarray):
    """Cut the bytes into ranges of about PIECE bytes that end where no word goes on."""
    lo, n = 0, len(space)
    while lo < n:
        hi = min(lo + PIECE, n)
        if hi < n:
            cut = offsets[np.searchsorted(offsets, hi, "right") - 1]
            gaps = np.flatnonzero(space[lo:hi])
            hi = max(int(cut), lo + int(gaps[-1]) + 1 if len(gaps) else 0)
            if hi <= lo:  # one word fills the piece: go on to its end
                after = np.flatnonzero(space[lo:])
                hi = min(int(offsets[np.searchsorted(offsets, lo, "right")]), lo + int(after[0]) + 1 if len(after) else n)
        yield lo, hi
        lo = hi


def words(data: np.ndarray, offsets: np.ndarray, fold: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, row, start and end of every word, in text order. fold: A-Z count as a-z."""
    space, out = SPACE[data], []
    for lo, hi in pieces(space, offsets):
        inside = ~space[lo:hi]
        firsts = offsets[np.searchsorted(offsets, lo) : np.searchsorted(offsets, hi)] - lo
        before = np.zeros(hi - lo, bool)
        before[1:] = inside[:-1]
        before[firsts] = False
        after = np.zeros(hi - lo, bool)
        after[:-1] = inside[1:]
        after[firsts[firsts > 0] - 1] = False
        starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
        part = data[lo:hi]
        out.append((range_hashes(LOWER[part] if fold else part, starts, ends), starts + lo, ends + lo))
    if not out:
        return np.zeros(0, np.uint64), *(np.zeros(0, np.int64) for _ in range(3))
    hashes, starts, ends = map(np.concatenate, zip(*out, strict=True))
    return hashes, np.searchsorted(offsets, starts, "right") - 1, starts, ends


def shingles(hashes: np.ndarray, rows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and position of the first word of every run of ``size`` words within one row."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total += hashes[k : k + n] * FACTORS[k]
    at = np.flatnonzero(rows[:n] == rows[size - 1 :])
    return mix(total[at]), at


def per_row(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many set flags each row's bytes hold."""
    sums = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=sums[1:])
    return sums[offsets[1:]] - sums[offsets[:-1]]
