"""Documents as flat numpy arrays: words, lines and hashes of any span.

A run of documents is one byte array plus offsets, exactly as Arrow holds it.
A polynomial prefix sum over it gives the 64-bit hash of any span in constant
time, so windows of every length over all documents of a run cost a few
vector operations and no loop over rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Odd, and 3 modulo 8, so that differences of its powers keep most low bits.
BASE = 0x9E3779B97F4A7C13
RUN_BYTES = 1 << 20

SPACES = np.zeros(256, bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True

#: One fixed random 64-bit value for each byte.
BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

#: Powers of BASE and of its inverse: of 0 to 65,535, and of the multiples of 65,536.
_STEP = 1 << 16


def _power_tables(base: int) -> tuple[np.ndarray, np.ndarray]:
    def powers(of: int) -> np.ndarray:
        factors = np.full(_STEP, of % (1 << 64), np.uint64)
        factors[0] = 1
        return np.cumprod(factors, dtype=np.uint64)

    return powers(base), powers(pow(base, _STEP, 1 << 64))


_POWERS, _INVERSE = _power_tables(BASE), _power_tables(pow(BASE, -1, 1 << 64))


def _first_powers(tables: tuple[np.ndarray, np.ndarray], n: int) -> np.ndarray:
    low, high = tables
    return (high[: -(-n // _STEP), None] * low).ravel()[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Sums over ``values[i] * BASE**i``; :func:`span_hash` reads spans off them."""
    sums = np.empty(len(values) + 1, np.uint64)
    sums[0] = 0
    np.multiply(values, _first_powers(_POWERS, len(values)), out=sums[1:])
    return np.cumsum(sums, out=sums)


def span_hash(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each span ``[start, end)``; equal content gives equal hashes."""
    low, high = _INVERSE
    return mix((sums[ends] - sums[starts]) * low[starts & (_STEP - 1)] * high[starts >> 16])


def window_hash(sums: np.ndarray, length: int) -> np.ndarray:
    """Hash of the window of ``length`` values at every start."""
    n = max(0, len(sums) - length)
    return mix((sums[length:] - sums[:n]) * _first_powers(_INVERSE, n)) if n else np.empty(0, np.uint64)


class Run:
    """Consecutive documents: ``data`` bytes, document ``i`` at ``at[i]:at[i+1]``."""

    def __init__(self, data: np.ndarray, at: np.ndarray):
        self.data, self.at = data, at
        self.rows = len(at) - 1

    def words(self, separators: np.ndarray = SPACES) -> Words:
        return Words(self, separators)

    def lengths(self) -> np.ndarray:
        return np.diff(self.at)


class Words:
    """Maximal runs of bytes that are no separator; none crosses a document.

    ``first[i]:first[i+1]`` are the words of document ``i``.
    """

    def __init__(self, run: Run, separators: np.ndarray):
        n = len(run.data)
        inside = ~separators[run.data]
        joined = inside[1:] & inside[:-1]
        cuts = run.at[(run.at > 0) & (run.at < n)] - 1
        joined[cuts] = False
        before = np.zeros(n, bool)
        after = np.zeros(n, bool)
        if n:
            before[1:] = joined
            after[:-1] = joined
        self.starts = np.flatnonzero(inside & ~before)
        self.ends = np.flatnonzero(inside & ~after) + 1
        self.first = np.searchsorted(self.starts, run.at)
        self.counts = np.diff(self.first)

    def __len__(self) -> int:
        return len(self.starts)

    def document(self) -> np.ndarray:
        """The document index of every word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self, sums: np.ndarray) -> np.ndarray:
        return span_hash(sums, self.starts, self.ends)

    def windows(self, length: int) -> np.ndarray:
        """Mask over words: does a window of ``length`` words of one document start here?"""
        return whole_windows(self.first, length)


def whole_windows(first: np.ndarray, length: int) -> np.ndarray:
    """Mask over items: does a window of ``length`` items that stays in one group start here?"""
    n = int(first[-1])
    left = np.repeat(first[1:], np.diff(first)) - np.arange(n)
    return left >= length


def repeated(keys: np.ndarray) -> np.ndarray:
    """Mask of the keys that occur more than once."""
    if len(keys) < 2:
        return np.zeros(len(keys), bool)
    bins = (keys & np.uint64((1 << max(10, (2 * len(keys)).bit_length())) - 1)).astype(np.int64)
    out = np.bincount(bins)[bins] > 1  # the rest can't repeat; most keys end here
    some = np.flatnonzero(out)
    order = some[np.argsort(keys[some], kind="stable")]
    same = keys[order[1:]] == keys[order[:-1]]
    out[:] = False
    out[order[1:][same]] = True
    out[order[:-1][same]] = True
    return out


def covered(starts: np.ndarray, length: int, n: int) -> np.ndarray:
    """Mask of ``n`` places that lie in a window of ``length`` at one of the distinct ``starts``."""
    steps = np.zeros(n + length + 1, np.int32)
    steps[starts] += 1
    steps[starts + length] -= 1
    return np.cumsum(steps[:n]) > 0


def as_run(column: pa.Array | pa.ChunkedArray) -> Run:
    """A binary Arrow column without copying its bytes; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        if isinstance(column, pa.ChunkedArray):  # no chunk at all
            column = pa.array([], pa.binary())
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, at, data = column.buffers()
    at = np.frombuffer(at, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data is not None else np.empty(0, np.uint8)
    return Run(data, at - at[0])


def binary_array(data: np.ndarray, at: np.ndarray) -> pa.Array:
    """An Arrow column of byte strings ``data[at[i]:at[i+1]]``."""
    data = np.ascontiguousarray(data)
    return pa.Array.from_buffers(pa.large_binary(), len(at) - 1, [None, pa.py_buffer(np.ascontiguousarray(at, np.int64)), pa.py_buffer(data)]).cast(pa.binary())


def runs(column: pa.Array, limit: int = RUN_BYTES) -> Iterator[tuple[int, int, Run]]:
    """``(first row, row after the last, run)``: runs of about ``limit`` bytes, at least one row each."""
    whole, row = as_run(column), 0
    while row < whole.rows:
        stop = max(row + 1, int(np.searchsorted(whole.at, whole.at[row] + limit, side="right")) - 1)
        yield row, stop, Run(whole.data[whole.at[row] : whole.at[stop]], whole.at[row : stop + 1] - whole.at[row])
        row = stop
