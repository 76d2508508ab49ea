"""Texts of an Arrow batch as one byte buffer, with word positions and hashes in numpy.

The operators on documents run inside Arrow tasks. Their working arrays take several
times the size of the text they cover, so a batch is cut into slices of about half a
megabyte first; one longer text makes a slice of its own and is never cut.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 19

_ODD = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0x5851F42D4C957F2D
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
#: A random 64-bit value for each byte; capital letters share that of their small ones.
BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
FOLDED_VALUES = BYTE_VALUES.copy()
FOLDED_VALUES[65:91] = BYTE_VALUES[97:123]

#: Bytes of a word between white space (space, tab to carriage return).
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[32, *range(9, 14)]] = False
#: Bytes of a word of digits, letters and everything outside ASCII.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: Where the C library can, it hands freed memory back to the system.
_TRIM = getattr(ctypes.CDLL(None), "malloc_trim", None)


def release_memory() -> None:
    """Give back what freed arrays held. Python workers stay after their task, and the next
    stages of a pipeline run beside them under the same memory limit."""
    pa.default_memory_pool().release_unused()
    if _TRIM is not None:
        _TRIM(0)


@dataclass
class Texts:
    """Texts ``first`` to ``first + len(starts)`` of a column; a null text has no bytes."""

    first: int
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)


def slices(column: pa.Array, most: int = SLICE_BYTES) -> Iterator[Texts]:
    """Cut a string column into runs of whole texts of about ``most`` bytes."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.type not in (pa.large_string(), pa.large_binary()):
        column = column.cast(pa.large_binary() if pa.types.is_binary(column.type) else pa.large_string())
    if column.null_count:
        column = column.fill_null(b"" if column.type == pa.large_binary() else "")
    n = len(column)
    if not n:
        return
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + n + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = max(first + 1, int(np.searchsorted(at, at[first] + most, "right")) - 1)
        ends = at[first : last + 1] - at[first]
        yield Texts(first, whole[at[first] : at[last]], ends[:-1], ends[1:])
        first = last
    if at[-1] - at[0] > most:
        release_memory()


@dataclass
class Words:
    """Words in text order: the text each lies in, its bytes' range and its hash."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    per_text: np.ndarray


_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, kept for the largest slice so far."""
    if len(_powers[0]) < n:
        for k, base in enumerate((_BASE, _BASE_INVERSE)):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers[0][:n], _powers[1][:n]


def range_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of ranges of 64-bit values, equal for equal values wherever they lie."""
    up, down = _power_tables(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:-1], out=sums[1:])
    return mix((sums[end] - sums[start]) * down[start] + (end - start).astype(np.uint64) * _ODD)


def words(texts: Texts, letters: np.ndarray, fold: bool = True) -> Words:
    """Maximal runs of ``letters`` within each text; ``fold`` hashes A-Z as a-z."""
    inside = letters[texts.data]
    before = np.zeros(len(inside) + 1, bool)
    before[1:] = inside
    before[texts.starts] = False
    start = np.flatnonzero(inside & ~before[:-1])
    after = np.zeros(len(inside) + 1, bool)
    after[:-1] = inside
    after[texts.ends] = False
    end = np.flatnonzero(inside & ~after[1:]) + 1
    text = np.searchsorted(texts.ends, start, "right")
    return Words(text, start, end, range_hashes((FOLDED_VALUES if fold else BYTE_VALUES)[texts.data], start, end), np.bincount(text, minlength=len(texts)))


def run_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of every ``n`` consecutive hashes, by the position of the first."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64)
    last = len(hashes) - n + 1
    out = hashes[:last] * _ODD + np.uint64(n)
    for k in range(1, n):
        out = (out ^ (out >> np.uint64(29))) * _ODD + hashes[k : k + last]
    return mix(out)
