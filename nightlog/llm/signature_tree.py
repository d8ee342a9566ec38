"""Signature trees: finding similar sets inside one block of rows.

A tree's leaves hold a few sets each. Every node carries the union (OR) of the bitmaps
below it, the smallest and largest set, and how many elements its bitmaps hide at most by
sharing a bit. Two nodes are compared from the root down, and a pair of nodes is left out
as soon as the largest overlap that its bitmaps allow is too small for any two sets below.
"""

from __future__ import annotations

import numpy as np

LEAF = 16
FAN = 4


class _Forest:
    """Which sets are linked already, directly or through others."""

    def __init__(self, roots: np.ndarray):
        self.roots = roots

    def join(self, a: int, b: int) -> None:
        keep, gone = sorted((self.roots[a], self.roots[b]))
        self.roots[self.roots == gone] = keep


def _bitmaps(sets: list[np.ndarray]) -> np.ndarray:
    bits = 1 << max(8, (8 * max(map(len, sets)) - 1).bit_length())
    rows = np.zeros((len(sets), bits // 8), np.uint8)
    for row, elements in zip(rows, sets, strict=True):
        one = np.zeros(bits, np.uint8)
        one[(elements & np.uint64(bits - 1)).astype(np.int64)] = 1
        row[:] = np.packbits(one)
    return rows.view(np.uint64)


def _levels(bitmaps: np.ndarray, sizes: np.ndarray) -> list[tuple[np.ndarray, ...]]:
    """From the sets up to the root: bitmaps, hidden elements, smallest and largest size."""
    level = (bitmaps, sizes - np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64), sizes, sizes)
    levels = [level]
    while len(level[0]) > 1 or len(levels) == 1:
        at = np.arange(0, len(level[0]), LEAF if len(levels) == 1 else FAN)
        level = (np.bitwise_or.reduceat(level[0], at), np.maximum.reduceat(level[1], at),
                 np.minimum.reduceat(level[2], at), np.maximum.reduceat(level[3], at))
        levels.append(level)
    return levels


def _possible(level: tuple[np.ndarray, ...], a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """Which pairs ``(a[i], b[i])`` of a level's nodes may hold sets similar enough."""
    bitmaps, hidden, least, most = level
    fits = (100 * most[a] >= percent * least[b]) & (100 * most[b] >= percent * least[a])
    kept = np.flatnonzero(fits)
    step = max(1, (1 << 20) // bitmaps.shape[1])
    for at in range(0, len(kept), step):
        i, j = a[kept[at: at + step]], b[kept[at: at + step]]
        overlap = np.bitwise_count(bitmaps[i] & bitmaps[j]).sum(axis=1, dtype=np.int64) + np.minimum(hidden[i], hidden[j])
        fits[kept[at: at + step]] = (100 + percent) * overlap >= percent * (least[i] + least[j])
    return fits


def links(sets: list[np.ndarray], percent: int, groups: np.ndarray | None = None,
          sides: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Pairs of sets with ``100 * |a & b| >= percent * |a | b|`` that connect all sets
    connected by such pairs: a spanning forest, not all pairs.

    ``sets`` are sorted arrays of distinct 64-bit hashes, none empty. Sets of equal
    ``groups`` count as connected from the start. With ``sides``, only sets on different
    sides are compared.
    """
    count = len(sets)
    if count < 2:
        return []
    sizes = np.array([len(s) for s in sets], np.int64)
    order = np.lexsort((np.array([s[0] for s in sets]), sizes))
    sets, sizes = [sets[i] for i in order], sizes[order]
    known = np.arange(count) if groups is None else np.unique(groups, return_inverse=True)[1][order]
    forest = _Forest(np.array(known))
    levels = _levels(_bitmaps(sets), sizes)
    found = []
    stack = [(len(levels) - 1, 0, 0)]
    while stack:
        depth, a, b = stack.pop()
        width = LEAF if depth == 1 else FAN
        below = levels[depth - 1]
        left = np.arange(a * width, min((a + 1) * width, len(below[0])))
        right = np.arange(b * width, min((b + 1) * width, len(below[0])))
        i, j = (x.ravel() for x in np.meshgrid(left, right, indexing="ij"))
        if depth > 1:
            keep = i <= j
            i, j = i[keep], j[keep]
            keep = _possible(below, i, j, percent)
            stack.extend((depth - 1, int(x), int(y)) for x, y in zip(i[keep], j[keep], strict=True))
            continue
        keep = (i < j) & (forest.roots[i] != forest.roots[j])
        if sides is not None:
            keep &= sides[order[i]] != sides[order[j]]
        i, j = i[keep], j[keep]
        keep = _possible(below, i, j, percent)
        for x, y in zip(i[keep].tolist(), j[keep].tolist(), strict=True):
            if forest.roots[x] == forest.roots[y]:
                continue
            common = len(np.intersect1d(sets[x], sets[y], assume_unique=True))
            if 100 * common >= percent * (sizes[x] + sizes[y] - common):
                forest.join(x, y)
                found.append((int(order[x]), int(order[y])))
    return found
