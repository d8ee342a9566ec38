"""Vectorised word hashing over Arrow text columns.

The functions work on the UTF-8 bytes of a whole batch at once, so that a task spends
its time in numpy instead of a loop over words. Hashes have 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_MIX_1, _MIX_2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit mixing step (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * _MIX_1
    x = (x ^ (x >> np.uint64(27))) * _MIX_2
    return x ^ (x >> np.uint64(31))


_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _powers_up_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    size = 1 << max(16, n.bit_length())
    if size not in _powers:
        _powers.clear()
        one = np.ones(1, np.uint64)
        _powers[size] = tuple(
            np.multiply.accumulate(np.concatenate([one, np.full(size, base, np.uint64)]))
            for base in (_BASE, _INVERSE))
    return _powers[size]


def buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets (one more than rows) and bytes of a string column; null is empty."""
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset: column.offset + len(column) + 1]
    return offsets, np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)


def pieces(column: pa.Array, most: int = 1 << 18) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first row, offsets, bytes)`` of runs of whole rows of about ``most`` bytes each,
    which bounds the memory of the arrays derived from them (a longer row is a run alone)."""
    if not len(column):
        return
    offsets, data = buffers(column)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most, "right")) - 1)
        yield row, offsets[row: end + 1] - offsets[row], data[offsets[row]: offsets[end]]
        row = end


@dataclass
class Words:
    """Words of consecutive rows: hash, first byte and end of each; ``rows[i]:rows[i+1]``
    are the words of row ``i``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray


def words(offsets: np.ndarray, data: np.ndarray) -> Words:
    """Words between ASCII white space, hashed with A-Z in lower case."""
    inside = ~SPACE[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    first[edges] |= inside[edges]
    before = edges[edges > 0] - 1
    last[before] |= inside[before]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return Words(range_hashes(LOWER[data], starts, ends), starts, ends, np.searchsorted(starts, offsets))


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of ranges of ``values``, equal for equal values wherever they stand."""
    if values.dtype == np.uint8:
        values = _VALUES[values]
    power, inverse = _powers_up_to(len(values))
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * power[: len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every run of ``size`` words, or of the whole sequence if it is shorter."""
    size = min(size, len(hashes))
    if not size:
        return hashes
    total = np.zeros(len(hashes) - size + 1, np.uint64)
    for k in range(size):
        total = mix(total + np.uint64(k + 1)) * np.uint64(_BASE) + hashes[k: len(hashes) - size + 1 + k]
    return mix(total)
